"""Test account linkage and fuzzy matching. All names, tax IDs and addresses are fictional."""

from __future__ import annotations

import itertools
import math
import random
import re
import string
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import awkward_shop
from tests.plain_graphs import compute_distances, find_nearest_sources, build_adjacency
from tests.support import (
    assert_rows_equal,
    make_customer,
    create_customers_df,
    run_duckdb_query,
    get_executed_plan,
)
from tillroll.functions.text import tax_id_key
from tillroll.plans.customers import matching, queries
from tillroll.sources import tables


def get_match_keys(data_dir: str) -> list[tuple[int, str]]:
    keys = []
    accounts_sql = "SELECT customer_id, tax_id, email FROM shop_customers WHERE customer_id IS NOT NULL"
    for customer_id, tax_id, email in run_duckdb_query(data_dir, accounts_sql):
        digits = re.sub("[^0-9]", "", tax_id or "")
        address = (email or "").strip(" ").lower()
        if len(digits) == 11 and int(digits):
            keys.append((customer_id, digits))
        if address.count("@") == 1 and all(address.split("@")):
            keys.append((customer_id, address))
    return keys


@pytest.mark.parametrize("shop", ["sample", "awkward"])
def test_fraud_link_distance_matches_reference_bfs(spark, data_root, tmp_path, shop):
    shop = (
        f"{data_root}/sf0.1"
        if shop == "sample"
        else awkward_shop.write_tables(tmp_path, 4)
    )
    flagged_sql = """SELECT DISTINCT customer_id
                 FROM shop_customers JOIN shop_orders USING (customer_id)
                 JOIN shop_payments USING (order_id) WHERE fraud_check.is_fraud"""
    sources = [row[0] for row in run_duckdb_query(shop, flagged_sql)]
    expected = find_nearest_sources(sources, build_adjacency(get_match_keys(shop)))
    assert any(hops > 0 for _, hops, _ in expected)
    assert_rows_equal(queries.fraud_link_distance(spark, shop), expected)


def matches(spark, accounts):
    matches_df = matching.find_similar_accounts(create_customers_df(spark, accounts))
    return matches_df.select("customer_id", "matched_id")


def test_similar_name_requires_second_matching_attribute(spark):
    accounts = [
        make_customer(1, "Márcia Teles", "1980-05-05", email="marcia.t80@one.example"),
        make_customer(2, " MARCIA  TELES", "1980-05-05"),
        make_customer(3, unicodedata.normalize("NFD", "Márcia Telles"), "1980-05-05"),
        make_customer(4, "Marcai Teles", None, email="Marcia_T80+shop@two.example"),
        make_customer(5, "Marcia Teles", "1980-05-05", email="marciat80@three.example"),
        make_customer(
            6, "Marcia Teles", "1991-01-02", email="marcia.teles@one.example"
        ),
        make_customer(
            7, "Marcia Teles", "1975-03-04", email="marcia.teles@two.example"
        ),
        make_customer(8, "Otto Brandt", "1980-05-05", email="marcia.t80@four.example"),
        make_customer(9, "Li Wu", "1970-01-02"),
        make_customer(10, "Li Xu", "1970-01-02"),
        make_customer(None, "Marcia Teles", "1980-05-05"),
        make_customer(11, None, "1980-05-05"),
        make_customer(12, " ", "1980-05-05"),
    ]
    assert_rows_equal(matches(spark, accounts * 2), [(2, 1), (3, 1), (4, 1), (5, 1)])


def test_same_name_account_with_lower_id_does_not_mask_match(spark):
    accounts = [
        make_customer(1, "Marcia Teles", "1955-11-23"),
        make_customer(2, "Marcia Teles", "1980-05-05"),
        make_customer(3, "Marcia Teles", "1980-06-05"),
        # Account 5 matches account 4, but account 6 matches only account 5.
        make_customer(4, "Otto Brandt", "1961-08-09"),
        make_customer(5, "Otto Brandt", "1961-08-20"),
        make_customer(6, "Otto Brandt", "1961-03-20"),
    ]
    assert_rows_equal(matches(spark, accounts), [(3, 2), (5, 4), (6, 5)])


def test_account_resolves_to_best_match_among_same_name_accounts(spark):
    accounts = [
        make_customer(1, "Marcia Teles", "1955-11-23", "111.222.333-44"),
        make_customer(2, "Marcia Teles", "1980-05-05"),
        make_customer(3, "Marcia Teles", "1980-06-05", "555.666.777-88"),
        make_customer(4, "Marcia Teles", "1980-06-05", "999.888.777-66"),
        make_customer(5, "Marcia Teles", "1980-05-05"),
    ]
    assert_rows_equal(
        matching.resolve_people(create_customers_df(spark, accounts)),
        [(1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 2, 3)],
    )


def test_duplicates_with_typos_score_higher_than_twin_siblings(spark):
    accounts = [
        make_customer(1, "Mariana Souza", email="mariana.souza84@a.example"),
        make_customer(2, "Mariana Sousa", email="mariana.sousa84@a.example"),
        make_customer(3, "Roberto Carvalho", "1971-02-03", email="beto71@a.example"),
        make_customer(4, "Robeto Carvalo", "1971-02-03", email="beto71@b.example"),
        make_customer(5, "Ana Luz", "1990-06-07", email="aluz90@a.example"),
        make_customer(6, "Ana Lus", "1990-06-07", email="aluz90@b.example"),
        make_customer(7, "Maria Silva", "1985-09-10", email="flor@a.example"),
        make_customer(8, "Mario Silva", "1985-09-10", email="zagueiro@b.example"),
    ]
    scored_pairs = matching.score_candidate_pairs(
        create_customers_df(spark, accounts)
    ).collect()
    scores = {(row.matched_id, row.customer_id): row.score for row in scored_pairs}
    assert min(scores[1, 2], scores[3, 4], scores[5, 6]) >= 3 > scores[7, 8]


def test_fuzzy_matching_excludes_pairs_sharing_a_match_key(spark):
    accounts = [
        make_customer(1, "Marcia Teles", "1980-05-05", "111.222.333-44"),
        make_customer(2, "Marcia Teles", "1980-05-05", "11122233344"),
    ]
    assert matches(spark, accounts).isEmpty()


def test_frequent_birth_dates_have_lower_match_weight(spark):
    common_date_accounts = [
        make_customer(n, f"{n:04}" * 4, "2006-01-01") for n in range(10, 2010)
    ]
    same_name_accounts = [
        make_customer(n, "Marcia Teles", "2006-01-01") for n in (1, 2)
    ]
    same_name_accounts += [
        make_customer(n, "Otto Brandt", "1961-08-09") for n in (3, 4)
    ]
    assert_rows_equal(
        matches(spark, common_date_accounts + same_name_accounts), [(4, 3)]
    )


def test_duplicate_profiles_produce_one_match_each(spark):
    single_df = create_customers_df(
        spark, [make_customer(0, "Marcia Teles", "1980-05-05")]
    )
    duplicates_df = single_df.withColumn(
        "customer_id", F.explode(F.sequence("customer_id", F.lit(19_999)))
    )
    assert_rows_equal(
        matching.find_similar_accounts(duplicates_df).groupBy("matched_id").count(),
        [(0, 19_999)],
    )


def random_word(rng: random.Random, length: int = 7) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=length))


def generate_unrelated_customers(count: int) -> list:
    rng = random.Random(count)
    return [
        make_customer(
            1000 + i,
            f"{random_word(rng)} {random_word(rng)}",
            f"{rng.randint(1940, 2000)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
            email="counter@shop.example",
        )
        for i in range(count)
    ]


def test_shared_email_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_join = matching.many_to_many_join
    pair_counts = []

    def join_spy(*args):
        pairs_df = original_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(matching, "many_to_many_join", join_spy)
    # With two typos and different birth dates, each pair shares only the email blocking key.
    near_duplicates = {
        (
            "Marcia Albuquerque Vasconcelos",
            "Marcia Albukerque Vasconcelos",
        ): "1980-05-07",
        ("Roberto Carvalho Figueiredo", "Roberto Carvalio Figueireda"): "1980-07-06",
        (
            "Mariana Cavalcanti Bittencourt",
            "Mariana Cavalcante Bittencourd",
        ): "1981-05-06",
        (
            "Gilberto Nascimento Guimaraes",
            "Gilberto Nassimento Guimarais",
        ): "1980-06-05",
    }
    accounts = generate_unrelated_customers(1500)
    for i, ((name, mistyped_name), mistyped_date) in enumerate(near_duplicates.items()):
        accounts.append(
            make_customer(2 * i, name, "1980-05-06", email="counter@shop.example")
        )
        accounts.append(
            make_customer(
                2 * i + 1, mistyped_name, mistyped_date, email="counter@shop.example"
            )
        )
    scored_df = matching.score_candidate_pairs(create_customers_df(spark, accounts), 0)
    assert_rows_equal(
        scored_df.select("customer_id", "matched_id"), [(1, 0), (3, 2), (5, 4), (7, 6)]
    )
    assert sum(pair_counts) < 20 * len(accounts)


def spy_on_row_counts(monkeypatch, function_name: str) -> list[int]:
    """Patch a ``matching`` function and return a list that records each call's output row count."""
    original = getattr(matching, function_name)
    counts = []

    def spy(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(matching, function_name, spy)
    return counts


def test_same_name_accounts_are_paired_once_despite_spelling_variants(
    spark, monkeypatch
):
    pair_counts = spy_on_row_counts(monkeypatch, "many_to_many_join")
    name = "Marcia Teles"
    rng = random.Random(5)
    accounts = [make_customer(100, name, "1900-01-13")]
    for n in range(100):
        birth_date = f"{1900 + n}-{n % 12 + 1:02}-{n // 12 + 13}"
        accounts.append(
            make_customer(
                n, name, birth_date, email=f"{random_word(rng, 12)}@a.example"
            )
        )
    accounts += [
        make_customer(200 + pos, f"{name[:pos]}x{name[pos + 1 :]}")
        for pos in range(len(name))
    ]
    scored_df = matching.score_candidate_pairs(create_customers_df(spark, accounts), 0)
    assert_rows_equal(
        scored_df.filter("customer_id < 200").select("customer_id", "matched_id"),
        [(100, 0)],
    )
    assert sum(pair_counts) < 2 * len(accounts) ** 2


def test_skips_pairs_where_both_accounts_have_tax_ids(spark, monkeypatch):
    pair_counts = spy_on_row_counts(monkeypatch, "many_to_many_join")
    name = "Marcia Teles"
    accounts = [
        make_customer(n, name, f"{1800 + n}-05-06", f"{n:011}") for n in range(1, 200)
    ]
    accounts.append(make_customer(200, name, "1980-05-06"))
    people_df = matching.resolve_people(create_customers_df(spark, accounts))
    assert_rows_equal(people_df.filter("accounts > 1"), [(180, 180, 2), (200, 180, 2)])
    assert sum(pair_counts) < 5 * len(accounts)


def test_long_name_is_not_compared_with_every_name_sharing_a_token(spark, monkeypatch):
    comparison_counts = spy_on_row_counts(monkeypatch, "_with_name_edits")
    rng = random.Random(3)
    surnames = [random_word(rng) for _ in range(40)]
    names = [f"{random_word(rng)} {surname}" for surname in surnames * 10]
    names += [f"Marcia {surnames[0]}", f"Marcia {' de '.join(surnames)}"]
    accounts = [make_customer(n, name, "2006-01-01") for n, name in enumerate(names)]
    assert_rows_equal(matches(spark, accounts), [(401, 400)])
    assert sum(comparison_counts) < len(accounts) / 10


def test_single_file_input_is_repartitioned_before_normalization(spark, tmp_path):
    create_customers_df(spark, [make_customer(1), make_customer(2)]).coalesce(
        1
    ).write.parquet(f"{tmp_path}/one")
    plan = get_executed_plan(
        matching._normalize_attributes(spark.read.parquet(f"{tmp_path}/one"))
    )
    downstream, exchange, upstream = plan.partition("RoundRobinPartitioning")
    assert exchange and "translate" in downstream and "translate" not in upstream


def test_score_threshold_keeps_all_pairs_above_it(spark):
    rng = random.Random(7)

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text) - 1)
        char = rng.choice("aeosz7ж李")
        prefix, (first, second), suffix = (
            text[:pos],
            text[pos : pos + 2],
            text[pos + 2 :],
        )
        return (
            prefix
            + rng.choice([second, second + first, char + second, first + char + second])
            + suffix
        )

    accounts = generate_unrelated_customers(100)
    for person in range(60):
        given_name = rng.choice(["ana", "marcia", "иван"])
        surname = random_word(rng, 3 + person % 9)
        name = f"{given_name} {surname}"
        local_part = f"{surname}.{random_word(rng, 5)}"
        names = [
            name,
            add_typo(name),
            add_typo(add_typo(name)),
            f"{surname} {given_name}",
            f"{given_name[0]} {surname}",
        ]
        names += [f"{name} de {random_word(rng)}", surname, None]
        dates = [
            f"{1940 + person}-{day}" for day in ("03-04", "04-03", "03-05", "11-28")
        ]
        local_parts = [
            local_part,
            add_typo(local_part),
            add_typo(add_typo(local_part)),
            f"{local_part}1984",
            "counter",
            "",
        ]
        for variant in range(8):
            birth_date = rng.choice([*dates, "1900-01-01", None])
            email = rng.choice(local_parts)
            row = rng.choice(names), birth_date, None, f"{email}@a.example"
            accounts.append(make_customer(8 * person + variant, *row))
    accounts_df = create_customers_df(spark, accounts)
    # Deduplicate profiles; otherwise the choice of representative would also depend on the threshold.
    min_ids_df = (
        matching._normalize_attributes(accounts_df)
        .groupBy(*matching._PROFILE_COLUMNS)
        .min("customer_id")
    )
    accounts_df = accounts_df.filter(
        F.col("customer_id").isin([row[-1] for row in min_ids_df.collect()])
    )
    all_pairs = matching.score_candidate_pairs(accounts_df).collect()
    for min_score in (0, 3):
        expected = [tuple(row) for row in all_pairs if row.score > min_score]
        assert len(expected) > 100
        assert_rows_equal(
            matching.score_candidate_pairs(accounts_df, min_score), expected
        )


def test_fuzzy_matching_recovers_links_when_match_keys_are_masked(spark, data_root):
    """Match on names and birth dates alone, using transitive shared-key links as ground truth."""
    data_dir = f"{data_root}/sf0.1"
    accounts_by_key = defaultdict(set)
    for account, key in get_match_keys(data_dir):
        accounts_by_key[key].add(account)
    personal_keys = [
        (customer_id, key)
        for key, ids in accounts_by_key.items()
        if len(ids) < 10
        for customer_id in ids
    ]
    true_adjacency = build_adjacency(personal_keys)

    masked_df = spark.read.parquet(f"{data_dir}/shop_customers.parquet").withColumns(
        {"tax_id": F.lit(""), "email": F.lit("")}
    )
    pairs = [
        tuple(row[:2]) for row in matching.find_similar_accounts(masked_df).collect()
    ]
    predicted_adjacency = build_adjacency(
        [(account, pair) for pair in pairs for account in pair]
    )

    def get_connected_pairs(adjacency) -> set[tuple[int, int]]:
        components = {
            frozenset(compute_distances(account, adjacency)) for account in adjacency
        }
        return {
            pair
            for component in components
            for pair in itertools.combinations(sorted(component), 2)
        }

    true_pairs = get_connected_pairs(true_adjacency)
    predicted_pairs = get_connected_pairs(predicted_adjacency)
    assert len(true_pairs & predicted_pairs) >= 0.85 * len(true_pairs)
    assert len(true_pairs & predicted_pairs) >= 0.75 * len(predicted_pairs)


def test_resolves_counter_accounts_with_masked_tax_ids(spark, data_root):
    """Use the masked tax IDs as ground truth, since tax IDs are never mistyped."""
    counter_df = tables.counter_customers(spark, f"{data_root}/sf0.1")
    accounts_df = counter_df.unionByName(
        tables.customers(spark, f"{data_root}/sf0.1"), True
    )
    masked_tax_id = F.when(F.col("customer_id") % 4 != 0, F.col("tax_id"))
    people_df = matching.resolve_people(accounts_df.withColumn("tax_id", masked_tax_id))
    ground_truth_df = (
        counter_df.select("customer_id", tax_id_key("tax_id").alias("tax_id"))
        .dropna()
        .distinct()
    )
    labeled_rows = ground_truth_df.join(people_df, "customer_id").collect()

    def count_pairs(*columns: str) -> int:
        """Count pairs that agree on ``columns`` and include at least one masked account."""
        group_sizes = Counter(
            tuple(row[name] for name in columns) for row in labeled_rows
        )
        unmasked_sizes = Counter(
            tuple(row[name] for name in columns) for row in labeled_rows if row[0] % 4
        )
        return sum(
            math.comb(group_sizes[key], 2) - math.comb(unmasked_sizes[key], 2)
            for key in group_sizes
        )

    true_positives = count_pairs("tax_id", "person_id")
    recall = true_positives / count_pairs("tax_id")
    precision = true_positives / count_pairs("person_id")
    # Many false negatives share only a name with the person's other accounts.
    assert recall >= 0.83 and precision >= 0.93, (recall, precision)


def test_tax_id_takes_precedence_over_other_attributes(spark):
    accounts = [
        make_customer(1, "Marcia Teles", "1980-05-05", "111.222.333-44"),
        make_customer(2, "M. Brandt", None, "11122233344", "family@a.example"),
        make_customer(3, "Teles, Marcia", "1980-05-05"),
        make_customer(4, "Marcia Teles", "1980-05-05", "555.666.777-88"),
        make_customer(5, "Otto Brandt", "1950-01-02", None, "family@a.example"),
    ]
    assert_rows_equal(
        matching.resolve_people(create_customers_df(spark, accounts)),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    )
