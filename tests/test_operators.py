"""Tests for the generic operators on multi-partition plans, checked against brute-force results."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.plain_graphs import compute_distances, find_nearest_sources, build_adjacency
from tests.support import (
    assert_rows_equal,
    count_shuffled_bytes,
    get_executed_plan,
    create_df,
    to_decimal,
)
from tillroll.functions.money import rounded_percent
from tillroll.operators import graphs, quantiles, ranking
from tillroll.operators.cooccurrence import frequent_pairs
from tillroll.operators.joins import many_to_many_join, salted_join, skew_join
from tillroll.session import session_options

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_skewed_groups() -> list[tuple]:
    rng = random.Random(1)
    groups = ["hot"] * 600 + [None] * 200 + [f"small{n % 40}" for n in range(90)]
    return [
        (group, serial, rng.randrange(-50, 50)) for serial, group in enumerate(groups)
    ]


def values_by_group(rows) -> dict:
    groups = defaultdict(list)
    for group, serial, value in sorted(rows, key=lambda row: (row[2], row[1])):
        groups[group].append((serial, value))
    return groups


def test_running_totals_for_groups_spanning_partitions(spark):
    rows = generate_skewed_groups()
    result = ranking.running_totals(
        create_df(spark, rows, "name string, serial int, value int"),
        [F.asc("value"), F.asc("serial")],
        {"running": F.col("value")},
        ["name"],
    )
    expected = [
        (
            name,
            serial,
            value,
            sum(v for _, v in members[:end]),
            sum(v for _, v in members),
        )
        for name, members in values_by_group(rows).items()
        for end, (serial, value) in enumerate(members, start=1)
    ]
    assert_rows_equal(result, expected)
    assert "SinglePartition" not in get_executed_plan(result)


def test_row_numbers_for_groups_spanning_partitions(spark):
    rows = generate_skewed_groups()
    df = create_df(spark, rows, "name string, serial int, value int")
    assert_rows_equal(
        ranking.with_row_number(df, [F.asc("value"), F.asc("serial")], ["name"]),
        [
            (name, *member, row_number)
            for name, members in values_by_group(rows).items()
            for row_number, member in enumerate(members, start=1)
        ],
    )


def nearest_rank_percentile(sorted_values: list[int], percent: int) -> int:
    return sorted_values[math.ceil(percent * len(sorted_values) / 100) - 1]


def test_exact_quantiles(spark):
    rows = generate_skewed_groups()
    df = create_df(
        spark, [*rows, ("nulls", 0, None)], "name string, serial int, value int"
    )
    groups = {
        name: [v for _, v in members] for name, members in values_by_group(rows).items()
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    assert_rows_equal(
        quantiles.exact_percentiles(df, ["name"], "value", percentiles),
        [
            (
                name,
                len(values),
                *(
                    nearest_rank_percentile(values, percent)
                    for percent in percentiles.values()
                ),
            )
            for name, values in groups.items()
        ],
    )
    assert_rows_equal(
        quantiles.exact_medians(df, ["name"], "value"),
        [
            (name, len(values), sum(values), float(statistics.median(values)))
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_rows_join_their_own_aggregate(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000).select(key.alias("key"), F.xxhash64("id").alias("payload"))
    counts = df.groupBy("key").count().filter("key % 2 = 0")
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }

    def checksum_by_key(joined):
        return joined.groupBy("key").agg(F.sum(F.hash(*joined.columns)))

    with session_options(spark, small_partition_conf):
        result = checksum_by_key(skew_join(df, counts, ["key"], how))
        baseline = checksum_by_key(df.join(counts, "key", how))
        assert "skew=true" in get_executed_plan(result)
        assert "skew=true" not in get_executed_plan(baseline)
        assert_rows_equal(result, baseline)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left = create_df(
        spark, [(k, 0) for k in [1, 9, None] * 40 + [2, 3, 4]], "key int, a int"
    )
    right = create_df(
        spark, [(k, 0) for k in [2, 8, None] * 40 + [1, 1, 3, 5]], "key int, b int"
    )
    salted = salted_join(left, right, ["key"], how)
    assert "_left_salt" in get_executed_plan(salted)
    assert_rows_equal(salted, left.join(right, "key", how))


def test_two_sided_salting_emits_each_pair_once(spark):
    left = create_df(spark, enumerate([1, 2, 9, None] * 40 + [3, 4]), "a int, key int")
    right = create_df(
        spark, enumerate([1, 1, 8, None] * 30 + [2, 3, 5]), "b int, key int"
    )
    joined = many_to_many_join(left, right, ["key"])
    assert "_left_salt" in get_executed_plan(
        joined
    ) and "_right_salt" in get_executed_plan(joined)
    assert_rows_equal(joined, left.join(right, "key"))


def count_rows_per_partition(df) -> list[int]:
    return [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]


def test_many_to_many_join_splits_key_with_small_inputs_but_large_output(spark):
    df = spark.range(100_000).selectExpr("if(id % 100 = 0, 0, id) AS key")
    with session_options(spark, {"spark.sql.shuffle.partitions": "48"}):
        row_counts = count_rows_per_partition(many_to_many_join(df, df, ["key"]))
    assert (
        sum(row_counts) == 1000 * 1000 + 99_000
        and max(row_counts) < 2.5 * sum(row_counts) / 48
    )


@pytest.mark.parametrize("join", [salted_join, many_to_many_join])
def test_hot_key_in_single_input_partition_is_redistributed(spark, join):
    df = spark.range(90_000, numPartitions=3).selectExpr("if(id < 30000, 0, id) AS key")
    with session_options(spark, {"spark.sql.shuffle.partitions": "48"}):
        row_counts = count_rows_per_partition(
            join(df, spark.range(90_000).toDF("key"), ["key"])
        )
    assert sum(row_counts) == 90_000 and max(row_counts) < 2 * sum(row_counts) / 48


def test_duplicate_rows_on_either_side_are_spread_across_partitions(spark):
    def create_skewed_df(hot_key: int):
        key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
        return spark.range(30_000, numPartitions=32).select(key.alias("key"))

    with session_options(spark, {"spark.sql.shuffle.partitions": "64"}):
        joined = many_to_many_join(create_skewed_df(1), create_skewed_df(2), ["key"])
        row_counts = Counter(
            row[0] for row in joined.select(F.spark_partition_id()).collect()
        )
    assert row_counts.total() == 40_000 and max(row_counts.values()) < 3_000


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_percentages_round_half_away_from_zero(spark):
    cases = [
        ("0.05", 10, 1),
        ("-0.05", 10, -1),
        ("0.04", 10, 0),
        ("9.95", 10, 100),
        (2, 3, 67),
    ]
    cases.append(("49999999999999.99", "9999999999999999.99", 0))
    rows = [
        (to_decimal(part), to_decimal(whole), percent) for part, whole, percent in cases
    ]
    df = create_df(spark, rows, "part decimal(18,2), whole decimal(18,2), percent long")
    assert_rows_equal(
        df.withColumn("percent", rounded_percent(F.col("part"), F.col("whole"))), rows
    )


@pytest.mark.parametrize("min_baskets, tile_width", [(2, 4), (3, 128)])
def test_frequent_pairs(spark, min_baskets, tile_width):
    rng = random.Random(2)
    catalogue = [f"item{n}" for n in range(70)]
    baskets = [
        set(rng.sample(catalogue, size)) for size in [60, 40, 40, *[1, 2, 3, 5] * 30]
    ]
    baskets += baskets[5:9]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    item_counts = Counter(item for _, item in rows)
    assert_rows_equal(
        frequent_pairs(
            create_df(spark, rows * 2, "basket int, item string"),
            min_baskets,
            tile_width,
        ),
        [
            (a, b, count, item_counts[a], item_counts[b], len(baskets))
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_large_basket_does_not_cause_pair_explosion(spark):
    """Enumerating five billion pairs would take hours; all items are frequent, so none is pruned."""
    items = spark.range(100_000).select(F.col("id").alias("item"))
    basket_items = items.withColumn(
        "basket", F.explode(F.array(F.lit(-1), F.floor(F.col("item") / 2)))
    )
    grouped_pairs = frequent_pairs(basket_items).groupBy(
        F.col("item_b") - F.col("item_a"), "pair_baskets"
    )
    assert_rows_equal(grouped_pairs.count(), [(1, 2, 50_000)])


def test_item_names_are_not_shuffled_for_infrequent_pairs(spark):
    """Baskets are lines through a grid of items, so only the duplicated line has frequent pairs."""
    grid_size = 31
    lines = [(0, 0), *itertools.product(range(4), range(grid_size))]
    rows = [
        (basket_id, x * grid_size + (slope * x + offset) % grid_size)
        for basket_id, (slope, offset) in enumerate(lines)
        for x in range(grid_size)
    ]

    def measure_shuffle_bytes(item_col) -> int:
        basket_items = create_df(spark, rows, "basket int, item int").withColumn(
            "item", item_col
        )
        pairs = []
        shuffle_bytes = count_shuffled_bytes(
            spark, lambda: pairs.extend(frequent_pairs(basket_items).collect())
        )
        assert len(pairs) == math.comb(grid_size, 2)
        return shuffle_bytes

    long_names = F.sha2(F.col("item").cast("string"), 512)
    assert (
        measure_shuffle_bytes(long_names) - measure_shuffle_bytes(F.col("item"))
        < 5 * len(rows) * 128
    )


def test_pair_counts_are_exact_when_largest_baskets_tie(spark):
    baskets = ["abc", "abc", "abd", "cd", "cd", "e", "e", "af"]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows_equal(
        frequent_pairs(create_df(spark, rows, "basket int, item string")),
        [("a", "b", 3, 4, 3, 8), ("a", "c", 2, 4, 4, 8)]
        + [("b", "c", 2, 3, 4, 8), ("c", "d", 2, 4, 3, 8)],
    )


def generate_graph_memberships(chain: int) -> list[tuple[int, str]]:
    """Return (node, key) pairs for a shuffled chain, a hot key and a sparse subgraph with cycles."""
    rng = random.Random(6)
    nodes = rng.sample(range(-5000, 5000), chain + 400)
    chain_rows = [
        (nodes[n + step], f"chain{n}") for n in range(chain - 1) for step in (0, 1)
    ]
    hot_key_rows = [(node, "counter") for node in nodes[chain : chain + 200]]
    random_rows = [
        (rng.choice(nodes[chain + 190 :]), f"key{rng.randrange(150)}")
        for _ in range(260)
    ]
    return sorted({*chain_rows, *hot_key_rows, *random_rows})


def test_connected_components(spark):
    memberships = generate_graph_memberships(chain=1000)
    adjacency = build_adjacency(memberships)
    expected = {}
    for node in sorted(adjacency):
        if node not in expected and adjacency[node]:
            component = compute_distances(node, adjacency)
            expected |= {member: (member, node, len(component)) for member in component}
    result = graphs.connected_components(
        create_df(spark, memberships, "node long, key string")
    )
    assert_rows_equal(result, expected.values())


@pytest.mark.parametrize("chain", [14, 3000])
def test_nearest_sources_converges_quickly_on_short_and_long_chains(
    spark, monkeypatch, chain
):
    memberships = [
        (node + 2**60, key) for node, key in generate_graph_memberships(chain)
    ]
    chain_end = next(node for node, key in memberships if key == "chain0")
    sources = [
        chain_end,
        99_999,
        *random.Random(7).sample([node for node, _ in memberships], 12),
    ]
    # Add two cycles: one with two sources equidistant from some nodes, and one with no source.
    memberships += [
        (start + (n + step) % 40, f"ring{start + n}")
        for start, n, step in itertools.product((0, 100), range(40), (0, 1))
    ]
    sources += [0, 10]
    relax_calls, original_relax = [], graphs._relaxed
    monkeypatch.setattr(
        graphs, "_relaxed", lambda *dfs: relax_calls.append(1) or original_relax(*dfs)
    )

    result = graphs.nearest_sources(
        create_df(spark, memberships, "node long, key string"),
        create_df(spark, [(node,) for node in sources], "node long"),
    )
    assert_rows_equal(
        result, find_nearest_sources(sources, build_adjacency(memberships))
    )
    assert len(relax_calls) < 20
