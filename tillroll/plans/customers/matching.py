"""Probabilistic record linkage of accounts by name, birth date and mailbox (e-mail local part).

Candidate pairs come from several blocking keys, each of which tolerates a different kind of typo.
Accounts with identical attributes are collapsed into one profile, so duplicates cost one comparison
each. Profiles in a block are first compared using sketches: a few numeric features that give an
upper bound on their score. Strings are compared only if that bound allows a match, and only once
per pair regardless of how many blocks it shares. In oversized blocks, profiles that can't match
without a similar birth date are compared only with those that have one, and profiles with a common
name are compared under just one of its spelling variants.

A pair's ``score`` is the log-odds, in bits, that both accounts belong to one person, following
Fellegi and Sunter (1969). It starts from the prior odds of a random match, which fall as the table
grows. Each field then adds a match weight that rises with the rarity of its value and falls as the
two values differ. Placeholder dates and shared shop counter mailboxes therefore carry little weight
without special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.conditions import any_of, all_not_null
from tillroll.functions.text import (
    normalize_text,
    normalize_words,
    email_key,
    tax_id_key,
)
from tillroll.operators.frames import union_all
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import many_to_many_join, skew_join
from tillroll.operators.ranking import with_row_number
from tillroll.plans.customers.links import account_keys
from tillroll.workspace import materialize

# Added to the row count as smoothing, so that values can be rare even in a small table.
_PRIOR_POPULATION = 10_000
# Maps each field to the column whose distinct count estimates how many people share a value.
_FREQUENCY_COUNT_COLUMNS = {
    "bare_name": "birth_date",
    "birth_date": "bare_name",
    "mailbox": "bare_name",
}
# Accounts that agree on all of these columns are interchangeable for matching.
_PROFILE_COLUMNS = ("bare_name", "words", "birth_date", "mailbox", "has_tax_id")
# Profile columns used to compute an upper bound on the score.
_SKETCH_COLUMNS = (
    "place",
    "has_copies",
    "has_tax_id",
    *(f"{field}_crowd" for field in _FREQUENCY_COUNT_COLUMNS),
    *("year", "month", "day"),
    *(
        "name_hash",
        "name_letters",
        "name_length",
        "word_count",
        "has_initial",
        "mailbox_letters",
    ),
    *("word_classes", "first_word_class"),
)
# Up to this many profiles per block, comparing all pairs is cheaper than exploding by date part.
_BLOCK_SPLIT_THRESHOLD = 64
# Up to this many same-name profiles, comparing them in every block is cheaper than tracking them.
_SAME_NAME_THRESHOLD = 16

_Sketch = dict[str, Column]

# Penalty, in bits, for each kind of mismatch.
_OTHER_NAME, _OTHER_GIVEN_NAME = 10, 4
_OTHER_DATE, _DATE_SLIP = 10, 8
_OTHER_MAILBOX, _MAILBOX_EDIT = 3, 4
# Mailbox weights, in bits: for the same name format, per additional character, and the maximum.
_MAILBOX_STYLE = 5
_MAILBOX_CHARACTER = 3
_MOST_MAILBOX = 21


def find_similar_accounts(customers: DataFrame, min_score: float = 3) -> DataFrame:
    """Return pairs scoring above ``min_score``, excluding those that share a tax id or e-mail.

    Pairs come from ``score_candidate_pairs``. Any two matching candidates are either returned
    directly or linked transitively through returned pairs and shared keys.
    """
    pairs = materialize(
        score_candidate_pairs(customers, min_score, skip_linked=True), "matches"
    )
    keys = account_keys(customers)
    id_columns = ["customer_id", "matched_id"]
    keyed_pairs = skew_join(
        pairs.select(*id_columns), keys.toDF("customer_id", "key"), ["customer_id"]
    )
    linked_pairs = skew_join(
        keyed_pairs, keys.toDF("matched_id", "key"), ["matched_id", "key"], "left_semi"
    )
    return pairs.join(
        linked_pairs.select(*id_columns).distinct(), id_columns, "left_anti"
    )


def resolve_people(customers: DataFrame, min_score: float = 0) -> DataFrame:
    """Return each account with its owner's lowest id (``person_id``) and count of ``accounts``.

    Accounts that share a tax id resolve to one person. Accounts without a tax id are clustered by
    their matches, and each cluster is attached to its single best match that has one, so a match
    never merges two tax ids. Ties go to the lowest account id. A shared e-mail address alone never
    merges accounts, since relatives may share one.
    """
    tax_keys = customers.select(
        F.col("customer_id").alias("node"), tax_id_key("tax_id").alias("key")
    )
    tax_keys = tax_keys.filter(all_not_null("node", "key"))
    matches = materialize(
        score_candidate_pairs(customers, min_score, skip_taxed=True), "matches"
    )
    bidirectional_expr = (
        "stack(2, customer_id, matched_id, matched_id, customer_id) AS (node, other)"
    )
    unresolved = skew_join(
        matches.selectExpr(bidirectional_expr, "score"), tax_keys, ["node"], "left_anti"
    )
    unresolved = skew_join(
        unresolved, tax_keys.distinct().toDF("other", "key"), ["other"], "left"
    )
    unresolved = materialize(unresolved, "open-matches")

    pair_key = F.concat_ws(
        " ", F.least("node", "other"), F.greatest("node", "other")
    ).alias("key")
    no_tax_id_links = unresolved.filter(F.isnull("key")).select("node", pair_key)
    clusters = connected_components(no_tax_id_links)
    best_tax_id_links = (
        skew_join(unresolved.filter(all_not_null("key")), clusters, ["node"], "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.max(F.struct("score", F.bitwise_not("other"), "node", "key")).alias(
                "best"
            )
        )
        .select("best.node", "best.key")
    )
    memberships = union_all([tax_keys, no_tax_id_links, best_tax_id_links])
    people = connected_components(memberships.distinct()).withColumnRenamed(
        "node", "customer_id"
    )
    accounts = (
        customers.select("customer_id").filter(all_not_null("customer_id")).distinct()
    )
    return accounts.join(people, "customer_id", "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("person_id"),
        F.coalesce("component_size", F.lit(1)).alias("accounts"),
    )


def score_candidate_pairs(
    customers: DataFrame,
    min_score: float = -math.inf,
    *,
    skip_linked: bool = False,
    skip_taxed: bool = False,
) -> DataFrame:
    """Return pairs of ``customer_id`` and a lower ``matched_id`` that score above ``min_score``.

    Each pair is scored on its best-matching rows. The output includes both names, the ``score`` and
    each field's match weight in bits. Accounts with identical attributes are paired with the lowest
    id among them, which acts as their representative.

    With ``skip_linked``, the accounts in a block are first compared with its lowest account. Two
    that both match it are linked transitively and aren't compared in that block. All other pairs
    still are. With ``skip_taxed`` instead, pairs where both accounts have a tax id are skipped.
    """
    if skip_linked and skip_taxed:
        raise ValueError("choose either skip_linked or skip_taxed")
    attributes = materialize(_normalize_attributes(customers), "traits")
    log_population = math.log2(attributes.count() + _PRIOR_POPULATION)
    profiles = _build_profiles(attributes)
    sketches = profiles.select(
        F.col("place").alias("node"), F.struct(*_SKETCH_COLUMNS).alias("a")
    )
    blocks = _build_blocks(profiles, _blocking_keys(nested=skip_linked))
    members = materialize(blocks.join(sketches, "node"), "members")

    match_dfs = []
    is_linked = F.col("a.has_tax_id") & F.lit(skip_taxed)
    if skip_linked:
        match_dfs.append(
            _match_profiles(
                members.select("node", "hub"), profiles, log_population, min_score
            )
        )
        hub_links = match_dfs[0].selectExpr(
            "a.place AS node", "b.place AS hub", "score"
        )
        members = skew_join(
            members.filter("node <> hub"), hub_links, ["node", "hub"], "left"
        )
        members = materialize(members, "members")
        is_linked = all_not_null("score")
    pairs = _generate_candidate_pairs(
        members.select("key", "a", is_linked.alias("is_linked")),
        log_population,
        min_score,
    )
    match_dfs.append(_match_profiles(pairs, profiles, log_population, min_score))
    return _expand_to_account_pairs(union_all(match_dfs), attributes)


def _normalize_attributes(customers: DataFrame) -> DataFrame:
    """Normalize and deduplicate each account's matching attributes."""
    local_part = F.regexp_extract(email_key("email"), r"\A[^@+]*", 0)
    mistyped_at_pattern = r"\A([^@]+)\.([^.@]++\.[^.@]++)\z"
    has_tax_id = F.bool_or(tax_id_key("tax_id").isNotNull()).alias("has_tax_id")
    normalized = (
        customers.filter(all_not_null("customer_id"))
        .select("customer_id", "name", "birth_date", "email")
        # One row group can hold a million accounts, and normalizing costs far more than a shuffle.
        .hint("rebalance")
        .withColumn("email", F.regexp_replace("email", mistyped_at_pattern, "$1@$2"))
        .select(
            "customer_id",
            "name",
            F.nullif(normalize_text("name"), F.lit("")).alias("bare_name"),
            F.coalesce(normalize_words("name"), F.array()).alias("words"),
            "birth_date",
            F.nullif(normalize_text(local_part), F.lit("")).alias("mailbox"),
        )
        .distinct()
    )
    return skew_join(
        normalized, customers.groupBy("customer_id").agg(has_tax_id), ["customer_id"]
    )


def _build_profiles(attributes: DataFrame) -> DataFrame:
    """Collapse accounts with identical attributes into one profile.

    Each profile keeps its lowest account id and gets a row number (``place``) ordered by that id.
    """
    grouped = attributes.groupBy(*_PROFILE_COLUMNS).agg(
        F.min(F.struct("customer_id", "name")).alias("lowest"),
        (F.min("customer_id") < F.max("customer_id")).alias("has_copies"),
    )
    grouped = grouped.select("lowest.*", *_PROFILE_COLUMNS, "has_copies")
    order_by = [F.col(name) for name in grouped.columns]
    birth_date = F.col("birth_date")
    derived_columns = {
        "stem": _strip_numeric_suffix(F.col("mailbox")),
        "year": F.year(birth_date),
        "month": F.month(birth_date),
        "day": F.day(birth_date),
        "name_hash": F.hash("bare_name"),
        "name_letters": _letter_bitmask(F.col("bare_name")),
        "name_length": F.length("bare_name"),
        "word_count": F.size("words"),
        "has_initial": F.exists("words", lambda word: F.length(word) == 1),
        "word_classes": _word_bitmask(F.col("words")),
        "first_word_class": _word_bitmask(F.slice("words", 1, 1)),
        # Digits are removed so that the bitmask also applies to the stem.
        "mailbox_letters": _letter_bitmask(F.regexp_replace("mailbox", "[0-9]", "")),
    }
    profiles = with_row_number(_with_log_frequencies(grouped, attributes), order_by)
    return materialize(profiles.withColumns(derived_columns), "profiles")


def _with_log_frequencies(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add ``<field>_crowd``: log2 of the estimated number of people who share the row's value."""
    for field, count_column in _FREQUENCY_COUNT_COLUMNS.items():
        log_frequency = F.log2(
            F.greatest(F.count_distinct(count_column), F.lit(1))
        ).alias(f"{field}_crowd")
        rows = skew_join(
            rows, attributes.groupBy(field).agg(log_frequency), [field], "left"
        )
    return rows


def _build_blocks(profiles: DataFrame, keys: Column) -> DataFrame:
    """Assign each profile (``node``) to its blocks (``key``), dropping single-account blocks.

    ``hub`` is the lowest profile in the block. Similar strings share many spelling variants, so
    blocks with identical members are merged.
    """
    key = F.explode(F.array_distinct(keys)).alias("key")
    block_window = Window.partitionBy("key")
    block_stats = {
        "hub": F.min("node").over(block_window),
        "size": F.count("*").over(block_window),
        "fingerprint": F.bit_xor(F.xxhash64("node")).over(block_window),
    }
    # Most keys have a single profile, so partial aggregation before the shuffle would save little.
    blocks = profiles.select(
        F.col("place").alias("node"), "has_copies", key
    ).withColumns(block_stats)
    merged_key = F.xxhash64(*block_stats).alias("key")
    blocks = blocks.filter("size > 1 OR has_copies").select(merged_key, "node", "hub")
    # Partition by node so that deduplication and the later sketch join share one shuffle.
    return blocks.repartition("node").distinct()


def _generate_candidate_pairs(
    members: DataFrame, log_population: float, min_score: float
) -> DataFrame:
    """Return (higher, lower) profile ids that may match within a block, unless both are linked."""
    members = materialize(
        _split_blocks_by_birth_date(
            _with_skip_comparison_flag(members), log_population, min_score
        ),
        "members",
    )
    fields = _build_sketch("a", log_population) | {
        name: F.col(name) for name in ("is_linked", "waits")
    }

    def build_join_side(rows: DataFrame, prefix: str) -> tuple[DataFrame, _Sketch]:
        prefixed = (value.alias(prefix + name) for name, value in fields.items())
        return rows.select("key", *prefixed), {
            name: F.col(prefix + name) for name in fields
        }

    (left_df, left), (right_df, right) = build_join_side(
        members.filter("NOT waits"), "a_"
    ), build_join_side(members, "b_")
    is_canonical_order = right["waits"] | (right["place"] >= left["place"])
    needs_comparison = ~(left["is_linked"] & right["is_linked"])
    return (
        many_to_many_join(left_df, right_df, ["key"])
        .filter(
            is_canonical_order
            & needs_comparison
            & _may_match(left, right, log_population, min_score)
        )
        .select(
            F.greatest(left["place"], right["place"]),
            F.least(left["place"], right["place"]),
        )
    )


def _with_skip_comparison_flag(members: DataFrame) -> DataFrame:
    """Add ``waits`` to flag one group per block whose members needn't be compared with each other.

    The group is either the linked members or a larger same-name group that also shares a block with
    a lower key. Each misspelling of a common name falls into only some of that name's blocks, which
    prevents those blocks from being merged.
    """
    name_groups = members.groupBy("key", F.col("a.name_hash").alias("common_name")).agg(
        F.count("*").alias("size"),
        F.count_if("is_linked").alias("linked"),
        F.bit_xor(F.xxhash64("a.place", "is_linked")).alias("fingerprint"),
    )
    largest_group = F.max(F.struct("size", "fingerprint", "common_name")).alias(
        "largest"
    )
    duplicate_groups = (
        name_groups.groupBy("key")
        .agg(largest_group, F.sum("linked").alias("linked"))
        .filter(
            F.col("largest.size") > F.greatest("linked", F.lit(_SAME_NAME_THRESHOLD))
        )
        .withColumn("home", F.min("key").over(Window.partitionBy("largest")))
        .filter("key <> home")
        .select("key", "largest.common_name")
    )
    members = skew_join(
        members, materialize(duplicate_groups, "namesakes"), ["key"], "left"
    )
    in_duplicate_group = F.when(
        all_not_null("common_name"), F.col("a.name_hash") == F.col("common_name")
    )
    return members.withColumn(
        "waits", in_duplicate_group.otherwise(F.col("is_linked"))
    ).drop("common_name")


def _split_blocks_by_birth_date(
    members: DataFrame, log_population: float, min_score: float
) -> DataFrame:
    """Split oversized blocks into sub-blocks keyed by pairs of birth date components.

    A profile depends on its birth date if an identical name and mailbox alone wouldn't produce a
    match, as with a shared shop counter mailbox. Dates raise the score only if they share a
    sub-block, so such a profile can be dropped from the parent block without losing matches. All
    other members also remain in the parent block.
    """
    key, sketch = F.col("key"), F.col("a")
    max_name_weight = F.zeroifnull(log_population - sketch["bare_name_crowd"])
    max_mailbox_weight = F.greatest(
        _MOST_MAILBOX - 2 * sketch["mailbox_crowd"], F.lit(0)
    )
    needs_date = (
        F.round(max_name_weight + max_mailbox_weight - log_population, 2) <= min_score
    )
    hot_keys = members.filter(needs_date).groupBy("key").count()
    hot_keys = materialize(
        hot_keys.filter(F.col("count") > _BLOCK_SPLIT_THRESHOLD), "crowded-keys"
    )

    year = sketch["year"]
    month = sketch["month"]
    day = sketch["day"]
    date_parts = [
        (year, month),
        (year, day),
        (F.least(month, day), F.greatest(month, day)),
    ]
    sub_block_keys = [
        F.when(
            all_not_null("count") & year.isNotNull(),
            F.xxhash64(key, F.lit(index), *part),
        )
        for index, part in enumerate(date_parts)
    ]
    parent_key = F.when(F.isnull("count") | ~needs_date, key)
    exploded = skew_join(members, hot_keys, ["key"], "left").select(
        F.explode(F.array(parent_key, *sub_block_keys)).alias("key"),
        "a",
        "is_linked",
        "waits",
    )
    return exploded.filter(all_not_null("key"))


def _build_sketch(profile_column: str, log_population: float) -> _Sketch:
    """Build the features that ``_may_match`` compares. Missing fields have no weight or penalty.

    Everything that depends on a single profile is precomputed here, and no value is null. This
    keeps the generated code for the pairwise predicate small enough for the JVM to compile.
    """
    profile = {name: F.col(f"{profile_column}.{name}") for name in _SKETCH_COLUMNS}
    has_unabbreviated_name = (
        profile["name_letters"].isNotNull() & ~profile["has_initial"]
    )
    features = {
        "name_worth": log_population - profile["bare_name_crowd"],
        "edit_share": _edit_penalty_ratio(F.lit(1), profile["name_length"]),
        # Set all bits for initials and missing names, since both are compatible with any word.
        "words": F.when(has_unabbreviated_name, profile["word_classes"]).otherwise(-1),
        "first_word": F.when(
            has_unabbreviated_name, profile["first_word_class"]
        ).otherwise(-1),
        "date_worth": log_population - profile["birth_date_crowd"],
        "date_cost": _date_mismatch_penalty(
            log_population, profile["birth_date_crowd"]
        ),
        "mailbox_worth": _MOST_MAILBOX - 2 * profile["mailbox_crowd"],
        "mailbox_cost": _mailbox_mismatch_penalty(profile["mailbox_crowd"]),
    }
    for name in (
        "place",
        "year",
        "month",
        "day",
        "name_letters",
        "word_count",
        "mailbox_letters",
    ):
        features[name] = profile[name]
    flags = {
        name: F.coalesce(profile[name], F.lit(False))
        for name in ("has_copies", "has_initial")
    }
    return {
        name: F.coalesce(feature, F.lit(0)) for name, feature in features.items()
    } | flags


def _may_match(
    left: _Sketch, right: _Sketch, log_population: float, min_score: float
) -> Column:
    """Check whether the upper bound from two sketches allows a rounded score above ``min_score``."""
    upper_bound = (
        _name_weight_upper_bound(left, right)
        + _date_match_weight(left, right)
        + _mailbox_weight_upper_bound(left, right)
    )
    is_pair = (left["place"] != right["place"]) | left["has_copies"]
    return is_pair & (upper_bound > log_population + min_score - 0.01)


def _match_profiles(
    candidates: DataFrame, profiles: DataFrame, log_population: float, min_score: float
) -> DataFrame:
    """Score pairs of profile ids and return matches (``a``, ``b``) with field weights (``bits``)."""
    profile_lookup = profiles.select("place", F.struct("*"))
    pairs = candidates.toDF("node", "other").distinct()
    pairs = skew_join(pairs, profile_lookup.toDF("other", "b"), ["other"])
    pairs = skew_join(pairs, profile_lookup.toDF("node", "a"), ["node"])
    sketches = _build_sketch("a", log_population), _build_sketch("b", log_population)
    weights = {
        "name_bits": _name_match_weight(log_population),
        "date_bits": _date_match_weight(*sketches),
        "mailbox_bits": _mailbox_match_weight(),
    }
    # Exploding a one-element array blocks score filter pushdown, which would compute weights twice.
    weights_struct = F.explode(
        F.array(F.struct(*(weight.alias(name) for name, weight in weights.items())))
    )
    scored = (
        _with_name_edits(pairs.filter(_may_match(*sketches, log_population, min_score)))
        .select("a", "b", weights_struct.alias("bits"))
        .withColumn(
            "score",
            F.round(sum(F.col("bits")[name] for name in weights) - log_population, 2),
        )
    )
    return materialize(scored.filter(F.col("score") > min_score), "profile-matches")


def _expand_to_account_pairs(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pair each account in profile ``a`` with the lowest account in profile ``b``.

    If ``b`` doesn't match itself, its other accounts aren't linked yet, so they are paired with the
    lowest account in ``a``.
    """
    matches = matches.withColumn("place", F.col("b.place"))
    self_matched = matches.filter("a.place = b.place").select("place").distinct()
    unlinked = skew_join(
        matches.filter("b.has_copies"), self_matched, ["place"], "left_anti"
    )
    directed_matches = union_all(
        [matches, unlinked.selectExpr("b AS a", "a AS b", "bits", "score", "place")]
    )
    profile = F.struct(
        *(F.col("a")[name].alias(name) for name in _PROFILE_COLUMNS)
    ).alias("profile")
    matched_account = F.struct("b.customer_id", "b.name").alias("partner")
    accounts = attributes.select(
        F.struct(*_PROFILE_COLUMNS), F.struct("customer_id", "name")
    )
    pairs = skew_join(
        accounts.toDF("profile", "account"),
        directed_matches.select(profile, matched_account, "score", "bits").distinct(),
        ["profile"],
    )
    higher = F.greatest("account", "partner")
    lower = F.least("account", "partner")
    match_details = F.struct(
        "score",
        *(
            F.round(f"bits.{name}", 2).alias(name)
            for name in matches.select("bits.*").columns
        ),
        higher["name"].alias("name"),
        lower["name"].alias("matched_name"),
    )
    id_columns = higher["customer_id"].alias("customer_id"), lower["customer_id"].alias(
        "matched_id"
    )
    return (
        pairs.filter("account.customer_id <> partner.customer_id")
        .groupBy(*id_columns)
        .agg(F.max(match_details).alias("best"))
        .select("customer_id", "matched_id", "best.*")
    )


def _blocking_keys(nested: bool) -> Column:
    """Return a profile's blocking keys. ``nested`` sub-blocks add hubs but no new candidates."""
    name, words, birth_date, stem = map(
        F.col, ("bare_name", "words", "birth_date", "stem")
    )
    year, month, day = map(F.col, ("year", "month", "day"))
    date_parts = F.array(
        F.format_string("%d-%d", year, month),
        F.format_string("%d/%d", F.least(month, day), F.greatest(month, day)),
    )
    sorted_words = F.when(name.isNotNull(), F.sort_array(words))
    blocking_rules = [
        (birth_date, F.concat(_spellings(name), words, F.array_compact(F.array(stem)))),
        (sorted_words, F.array(F.lit("any"))),
        (F.lit("anyone"), F.concat(_spellings(stem), _spellings(name))),
    ]
    if nested:
        blocking_rules += [
            (stem, _spellings(name)),
            (sorted_words, date_parts),
            (F.get(words, 0), _spellings(stem)),
        ]

    def build_keys(exact: Column, variants: Column) -> Column:
        hashed = F.transform(variants, lambda variant: F.xxhash64(exact, variant))
        return F.when(exact.isNotNull(), hashed).otherwise(F.array())

    return F.concat(*(build_keys(*rule) for rule in blocking_rules))


def _spellings(text: Column) -> Column:
    """Return the text and its single-deletion variants. Strings one typo apart share a variant."""
    positions = F.coalesce(F.sequence(F.lit(1), F.length(text) + 1), F.array())
    return F.transform(
        positions, lambda position: F.overlay(text, F.lit(""), position, 1)
    )


def _strip_numeric_suffix(mailbox: Column) -> Column:
    return F.regexp_replace(mailbox, r"(?<=\p{L})[0-9]++\z", "")


def _crowd(field: str) -> Column:
    return F.greatest(*_pair_columns(f"{field}_crowd"))


def _pair_columns(field: str) -> tuple[Column, Column]:
    return F.col(f"a.{field}"), F.col(f"b.{field}")


def _edit_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance, counting a lone transposition as one edit."""
    two_edits_apart = (F.length(left) == F.length(right)) & (
        F.levenshtein(left, right, 2) == 2
    )
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    special_cases = F.when(left == right, 0).when(two_edits_apart & is_anagram, 1)
    return special_cases.otherwise(F.levenshtein(left, right))


def _letter_bitmask(text: Column) -> Column:
    """Encode a string's characters as a bitmask over 32 buckets.

    The low 32 bits mark buckets seen at least once, and the high 32 bits those seen at least twice.
    """

    def add_letter(mask: Column, letter: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(letter), 32)
        )
        return mask.bitwiseOR(bit).bitwiseOR(F.shiftleft(mask.bitwiseAND(bit), 32))

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), add_letter)


def _word_bitmask(words: Column) -> Column:
    """Encode a name's words as a bitmask over 64 hash buckets."""

    def add_word(mask: Column, word: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(word), 64)
        )
        return mask.bitwiseOR(bit)

    return F.aggregate(words, F.lit(0).cast("long"), add_word)


def _count_extra_letters(letters: Column, other_letters: Column) -> Column:
    return F.bit_count(letters.bitwiseAND(F.bitwise_not(other_letters)))


def _edit_distance_lower_bound(letters: Column, other_letters: Column) -> Column:
    """Return a lower bound on ``_edit_distance`` from two letter bitmasks.

    The bound holds because each edit supplies at most one letter missing from either string.
    """
    return F.greatest(
        _count_extra_letters(letters, other_letters),
        _count_extra_letters(other_letters, letters),
    )


def _edit_penalty_ratio(edits: Column, letters: Column) -> Column:
    return edits * (1.5 + 6 / letters) / letters


def _name_rarity_weight(log_population: float, edits: Column) -> Column:
    """Return the rarity weight of a pair of names, discounted by their edit distance."""
    max_length = F.greatest(*_pair_columns("name_length"))
    return (log_population - _crowd("bare_name")) * (
        1 - _edit_penalty_ratio(edits, max_length)
    )


def _pair_min(left: _Sketch, right: _Sketch, name: str) -> Column:
    return F.least(left[name], right[name])


def _name_weight_upper_bound(left: _Sketch, right: _Sketch) -> Column:
    """Return an upper bound on ``_name_match_weight`` from two sketches."""

    def may_be_subset(source: _Sketch, target: _Sketch) -> Column:
        """Allow one extra letter per word, or any number if the target contains an initial."""
        extra_letters = _count_extra_letters(
            *(F.shiftleft(side["name_letters"], 32) for side in (source, target))
        )
        return (source["word_count"] > 1) & (
            target["has_initial"] | (extra_letters <= source["word_count"])
        )

    def has_first_word_of(source: _Sketch, target: _Sketch) -> Column:
        return source["words"].bitwiseAND(target["first_word"]) != 0

    masks = left["name_letters"], right["name_letters"]
    may_be_abbreviated = may_be_subset(left, right) | may_be_subset(right, left)
    min_edits = F.least(
        _edit_distance_lower_bound(*masks), F.when(may_be_abbreviated, 2)
    )
    rarity_weight = _pair_min(left, right, "name_worth") * (
        1.0 - min_edits * _pair_min(left, right, "edit_share")
    )
    first_words_may_match = has_first_word_of(left, right) & has_first_word_of(
        right, left
    )
    given_name_penalty = F.when(
        first_words_may_match | (masks[0] == masks[1]), 0
    ).otherwise(_OTHER_GIVEN_NAME)
    return F.greatest(rarity_weight - given_name_penalty, F.lit(-_OTHER_NAME))


def _mailbox_weight_upper_bound(left: _Sketch, right: _Sketch) -> Column:
    """Return an upper bound on ``_mailbox_match_weight`` from two sketches."""
    min_edits = _edit_distance_lower_bound(
        left["mailbox_letters"], right["mailbox_letters"]
    )
    weight = _pair_min(left, right, "mailbox_worth") - _MAILBOX_EDIT * min_edits
    return F.greatest(weight, -_pair_min(left, right, "mailbox_cost"))


def _has_fuzzy_match(word: Column, candidates: Column, max_edits: int) -> Column:
    def is_similar(candidate: Column) -> Column:
        initial_matches = (
            F.left(full, F.lit(1)) == initial
            for full, initial in ((word, candidate), (candidate, word))
        )
        return any_of(
            [
                (
                    _edit_distance(word, candidate) <= max_edits
                    if max_edits
                    else word == candidate
                ),
                *initial_matches,
            ]
        )

    return F.exists(candidates, is_similar)


def _with_name_edits(pairs: DataFrame) -> DataFrame:
    """Add ``name_edits``: the edit distance ignoring word order, capped at 2 for abbreviations."""
    names, (left_words, right_words) = _pair_columns("bare_name"), _pair_columns(
        "words"
    )
    edits = F.col("name_edits")

    def is_fuzzy_subset(source: Column, target: Column) -> Column:
        return (F.size(source) > 1) & F.forall(
            source, lambda word: _has_fuzzy_match(word, target, 1)
        )

    token_sorted_names = (
        F.array_join(F.sort_array(side), "") for side in (left_words, right_words)
    )
    exceeds_lower_bound = edits > _edit_distance_lower_bound(
        *_pair_columns("name_letters")
    )
    best_edits = F.least(
        edits, F.when(exceeds_lower_bound, _edit_distance(*token_sorted_names))
    )
    is_abbreviated = is_fuzzy_subset(left_words, right_words) | is_fuzzy_subset(
        right_words, left_words
    )
    return (
        pairs.withColumn("name_edits", _edit_distance(*names))
        .withColumn("name_edits", best_edits)
        .withColumn(
            "name_edits", F.when((edits > 2) & is_abbreviated, 2).otherwise(edits)
        )
    )


def _name_match_weight(log_population: float) -> Column:
    """Return the name match weight in bits.

    Each edit costs a fraction of the rarity weight, so short names rely more on the other fields.
    """
    (left_name, right_name), (left_words, right_words) = _pair_columns(
        "bare_name"
    ), _pair_columns("words")
    edits = F.col("name_edits")

    def first_words_match(max_edits: int) -> Column:
        left_first = F.get(left_words, 0)
        right_first = F.get(right_words, 0)
        return _has_fuzzy_match(left_first, right_words, max_edits) & _has_fuzzy_match(
            right_first, left_words, max_edits
        )

    # Penalize given name mismatches, since twins and other relatives may differ in nothing else.
    given_name_penalty = (
        F.when((edits == 0) | first_words_match(0), 0)
        .when(first_words_match(3), _OTHER_GIVEN_NAME)
        .otherwise(_OTHER_NAME)
    )
    weight = F.greatest(
        _name_rarity_weight(log_population, edits) - given_name_penalty,
        F.lit(-_OTHER_NAME),
    )
    return F.when(left_name.isNull() | right_name.isNull(), 0).otherwise(weight)


def _date_match_weight(left: _Sketch, right: _Sketch) -> Column:
    same_year, same_month, same_day = (
        left[part] == right[part] for part in ("year", "month", "day")
    )
    month_day_swapped = (left["month"] == right["day"]) & (
        left["day"] == right["month"]
    )
    base_weight = _pair_min(left, right, "date_worth")
    return (
        F.when(same_year & same_month & same_day, base_weight)
        .when(
            (same_year & (same_month | same_day | month_day_swapped))
            | (same_month & same_day),
            base_weight - _DATE_SLIP,
        )
        .otherwise(0 - _pair_min(left, right, "date_cost"))
    )


def _date_mismatch_penalty(log_population: float, log_frequency: Column) -> Column:
    """Return the date mismatch penalty, discounting very common dates as likely placeholders."""
    return _OTHER_DATE / (1 + F.pow(2, _OTHER_DATE + log_frequency - log_population))


def _mailbox_match_weight() -> Column:
    """Weight a mailbox by what it adds beyond the name, discounting widely shared mailboxes."""

    def count_non_name_chars(mailbox: Column) -> Column:
        words = F.concat(*_pair_columns("words"))
        return F.length(
            F.aggregate(words, mailbox, lambda acc, word: F.replace(acc, word))
        )

    (left, right), (left_stem, right_stem) = _pair_columns("mailbox"), _pair_columns(
        "stem"
    )
    information_bits = _MAILBOX_STYLE + _MAILBOX_CHARACTER * F.least(
        count_non_name_chars(left), count_non_name_chars(right)
    )
    has_numeric_suffix = (left_stem != left) | (right_stem != right)
    edits = F.least(
        _edit_distance(left, right),
        F.when(has_numeric_suffix, _edit_distance(left_stem, right_stem) + 1),
    )
    log_frequency = _crowd("mailbox")
    base_weight = F.least(information_bits, F.lit(_MOST_MAILBOX)) - 2 * log_frequency
    weight = F.greatest(
        base_weight - _MAILBOX_EDIT * edits, -_mailbox_mismatch_penalty(log_frequency)
    )
    return F.when(left.isNull() | right.isNull(), 0).otherwise(weight)


def _mailbox_mismatch_penalty(log_frequency: Column) -> Column:
    return _OTHER_MAILBOX / F.pow(2, log_frequency)
