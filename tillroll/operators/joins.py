"""Joins for skewed keys.

Use ``skew_join`` for inputs that are expensive to recompute. The other two are for materialized
inputs, which are cheap to count and may contain exact duplicates: ``salted_join`` handles lookups
with a few matches per row, and ``many_to_many_join`` handles duplicate keys on both sides. Both
assign salts by row position, which is deterministic across task retries for a filtered scan but
not for shuffle output, so materialize shuffle output first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null

_KEY_HASH = "_key_hash"
# A hot key gets this many splits per partition it would fill, so that splits which hash to the
# same partition don't overload it.
_SPLITS_PER_PARTITION = 8
_BUCKETS_PER_PARTITION = 32


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that hot keys can be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Joining to an
    aggregate on the same key, or grouping by that key afterwards, silently disables the split and
    leaves the hot key in one task. Adding the keys' hash as a join key gives the join its own
    partitioning, so the split is always possible. A side that is measured to be small is still
    broadcast.

    An inner join splits either side; left, semi and anti joins split ``left``.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(f"join key {key} must have the same type on both sides")
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn(_KEY_HASH, key_hash)
        .join(right.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Count the keys of ``left``, salt the hot ones and run a ``skew_join``.

    AQE measures skew in compressed bytes, so it underestimates groups of exact duplicates and
    creates too few splits. Here a hot key's rows are distributed across salts, and only the
    matching rows of ``right`` are replicated per salt. Keys are counted by hash bucket to bound the
    size of the statistics. Pass ``key_counts``, with a ``count`` per key, to skip the extra scan of
    ``left``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"repeating partner rows would change the result of a {how} join"
        )
    num_partitions = _get_shuffle_partitions(left)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION))
    counts_df = key_counts or left.select(*keys, F.lit(1).alias("count"))
    counts = dict(counts_df.groupBy(bucket).sum("count").collect())
    avg_rows = sum(counts.values()) / num_partitions
    salts = {
        key: _compute_split_count(n, avg_rows)
        for key, n in counts.items()
        if n > avg_rows
    }
    if not salts:
        return skew_join(left, right, keys, how)
    left, right = _salt_join_inputs(left, right, _look_up(bucket, salts), "_left_salt")
    return skew_join(left, right, [*keys, "_left_salt"], how).drop("_left_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames, balancing input and output rows across tasks.

    A key with ``m`` left and ``n`` right rows costs ``m + n + m * n``, so its output can overload a
    task even when both inputs are small. One job counts both sides per key. Each key that exceeds
    the average cost per partition is then split into a grid, with one salt for each side.
    """
    left = left.filter(all_not_null(*keys))
    right = right.filter(all_not_null(*keys))
    key = F.xxhash64(*keys)
    num_partitions = _get_shuffle_partitions(left)
    tagged = left.select(key, F.lit(1), F.lit(0)).union(
        right.select(key, F.lit(0), F.lit(1))
    )
    cost = F.col("m") + F.col("n") + F.col("m").cast("double") * F.col("n")
    costs = tagged.toDF("key", "m", "n").groupBy("key").agg(F.sum("m"), F.sum("n"))
    costs = costs.toDF("key", "m", "n").withColumn("cost", cost)
    # Collect the total as an extra row with a null key. Fewer than num_partitions keys can be hot.
    total = costs.agg(F.sum("cost").alias("cost"))
    top_keys = costs.unionByName(total, allowMissingColumns=True).orderBy(
        F.desc("cost"), "key"
    )
    total, *top_keys = top_keys.limit(num_partitions).collect()

    left_salts, right_salts = {}, {}
    for row in (row for row in top_keys if row.cost > total.cost / num_partitions):
        splits = _compute_split_count(row.cost, total.cost / num_partitions)
        # Square grid cells minimize row replication.
        left_salts[row.key] = min(
            max(round(math.sqrt(splits * row.m / (row.n or 1))), 1), splits
        )
        right_salts[row.key] = math.ceil(splits / left_salts[row.key])
    if not left_salts:
        return skew_join(left, right, keys)
    left, right = _salt_join_inputs(
        left, right, _look_up(key, left_salts), "_left_salt"
    )
    right, left = _salt_join_inputs(
        right, left, _look_up(key, right_salts), "_right_salt"
    )
    salt_cols = ["_left_salt", "_right_salt"]
    return skew_join(left, right, [*keys, *salt_cols]).drop(*salt_cols)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_split_count(load: float, load_per_partition: float) -> int:
    return math.ceil(min(_SPLITS_PER_PARTITION * load / load_per_partition, load))


def _look_up(key: Column, salt_counts: Mapping[int, int]) -> Column:
    """Return the salt count for ``key``, defaulting to 1 for keys that aren't hot."""
    entries = ", ".join(
        f"{hot_key}L, {count}" for hot_key, count in salt_counts.items()
    )
    return F.coalesce(F.try_element_at(F.expr(f"map({entries})"), key), F.lit(1))


def _salt_join_inputs(
    to_split: DataFrame, to_replicate: DataFrame, num_salts: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    return (
        to_split.withColumn(
            salt_col, F.pmod(F.hash(F.monotonically_increasing_id()), num_salts)
        ),
        to_replicate.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )
