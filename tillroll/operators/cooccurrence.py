"""Exact co-occurrence counts for item pairs that appear in multiple baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import skew_join
from tillroll.workspace import materialize


def frequent_pairs(
    baskets: DataFrame, min_baskets: int = 2, tile_size: int = 128
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` baskets of any size.

    ``baskets`` has the non-null columns ``basket`` and ``item``. The result has ``item_a`` <
    ``item_b``, ``pair_baskets``, each item's ``a_baskets`` and ``b_baskets``, and ``all_baskets``.

    Prefix filtering, as in set-overlap joins, avoids expanding baskets into all their pairs. A
    pair in two or more baskets must occur in one that isn't the largest basket of either item, so
    each item is first excluded from its largest basket. This empties a single oversized basket and
    reduces two to their intersection, whose pairs all belong in the result. Each candidate pair is
    undercounted by at most one basket, which is then looked up to make the counts exact.

    Items and baskets are encoded as integers once, and only the frequent pairs are decoded.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    members = materialize(baskets.select("basket", "item").distinct(), "baskets")
    sizes = materialize(
        members.groupBy("basket")
        .agg(F.count("*").alias("width"))
        .withColumn("basket_code", F.monotonically_increasing_id()),
        "widths",
    )
    items = materialize(
        members.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .withColumn("code", F.monotonically_increasing_id()),
        "items",
    )
    encoded = skew_join(
        skew_join(members, items, ["item"]), sizes.filter("width > 1"), ["basket"]
    )
    encoded = materialize(
        encoded.selectExpr("basket_code AS basket", "width", "code"), "coded"
    )
    # max() over a struct requires a sort, so pre-aggregate to one row per item and basket size.
    largest = materialize(
        encoded.groupBy("code", "width")
        .agg(F.max("basket").alias("basket"))
        .groupBy("code")
        .agg(F.max(F.struct("width", "basket")).alias("widest")),
        "widest",
    )

    pruned = skew_join(encoded, largest, ["code"]).filter("basket <> widest.basket")
    candidates = _count_in_tiles(pruned.select("basket", "width", "code"), tile_size)
    pairs = _add_excluded_basket(candidates, encoded, largest)
    pairs = pairs.filter(F.col("pair_baskets") >= min_baskets)
    for side in ("a", "b"):
        # No adjacent aggregation uses this key, so AQE can split a hot item in a plain join.
        stats = F.struct("item", "baskets").alias(side)
        pairs = pairs.join(
            items.select(F.col("code").alias(f"{side}_code"), stats), f"{side}_code"
        )

    # Structs are ordered by their first field, the item.
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "pair_baskets",
        first["baskets"].alias("a_baskets"),
        second["baskets"].alias("b_baskets"),
        F.lit(sizes.count()).cast("long").alias("all_baskets"),
    )


def _count_in_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Count pairs of item codes, with map-side aggregation before the shuffle.

    A large basket is hashed into tiles of about ``tile_size`` items, and each pair of tiles forms
    its own group. This distributes the work across the cluster, so no task holds the whole basket.
    """
    num_tiles = F.ceil(F.col("width") / tile_size)
    tile = F.col("tile")
    low = F.col("low")
    high = F.col("high")
    code = F.col("code")
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs = (
        members.withColumn("tile", F.pmod(F.xxhash64("code"), num_tiles))
        # collect_list sorts a task's rows, and a scan packs millions of narrow rows into one task.
        .repartition(num_partitions, "basket", "tile")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .groupBy("basket", "low", "high")
        .agg(
            F.collect_list(F.when(tile == low, code)).alias("lows"),
            F.collect_list(F.when(tile == high, code)).alias("highs"),
        )
    )
    return (
        tile_pairs.withColumn("one", F.explode("lows"))
        .withColumn("other", F.explode("highs"))
        .filter((low < high) | (F.col("one") < F.col("other")))
        .withColumns(
            {"a_code": F.least("one", "other"), "b_code": F.greatest("one", "other")}
        )
        .groupBy("a_code", "b_code")
        .agg(F.count("*").alias("pair_baskets"))
    )


def _add_excluded_basket(
    pairs: DataFrame, members: DataFrame, largest: DataFrame
) -> DataFrame:
    """Add the excluded basket to each pair's count if it contains both items.

    Of the two items' largest baskets, only the smaller can contain both.
    """
    excluded_baskets = largest.select(F.col("widest.basket").alias("basket")).distinct()
    lookup = skew_join(members, excluded_baskets, ["basket"], "left_semi")
    lookup = lookup.select(
        "basket", F.col("code").alias("b_code"), F.lit(1).alias("held")
    )
    for side in ("a", "b"):
        item_info = F.struct("widest", "code").alias(side)
        item_info = largest.select(F.col("code").alias(f"{side}_code"), item_info)
        pairs = skew_join(pairs, item_info, [f"{side}_code"])

    smaller = F.least("a", "b")
    larger = F.greatest("a", "b")
    probes = pairs.select(
        smaller["widest"]["basket"].alias("basket"),
        smaller["code"].alias("a_code"),
        larger["code"].alias("b_code"),
        "pair_baskets",
    )
    return skew_join(probes, lookup, ["basket", "b_code"], "left").select(
        "a_code",
        "b_code",
        (F.col("pair_baskets") + F.zeroifnull("held")).alias("pair_baskets"),
    )
