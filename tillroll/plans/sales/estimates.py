"""Estimates from mergeable sketches, using one scan and a shuffle size independent of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total
from tillroll.functions.text import normalize_code
from tillroll.functions.times import day_of, month_of

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# A KLL quantile sketch of this size has a rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# With few groups, one task would merge a group's sketches from every scan task. Pre-merge them
# in this many buckets to avoid that bottleneck.
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("part")


def _buyer_sketches(orders: DataFrame, *group_by: Column) -> DataFrame:
    return orders.groupBy(*group_by).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch"),
    )


def _estimate_distinct_buyers(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def buyers_by_state(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per state and month, merging the sketches for coarser grains."""
    sketches = _buyer_sketches(
        orders.filter(all_not_null("customer_id", "created_at", "state")),
        normalize_code("state").alias("state"),
        month_of("created_at").alias("order_month"),
    )
    return sketches.cube("state", "order_month").agg(
        F.sum("rows").alias("order_rows"),
        _estimate_distinct_buyers("sketch").alias("approx_buyers"),
    )


def rolling_buyers(
    orders: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing windows ending on each day that has orders.

    Each daily sketch is replicated to every day whose window includes it, so orders are read once.
    """
    daily_sketches = _buyer_sketches(
        orders.filter(all_not_null("customer_id", "created_at")),
        day_of("created_at").alias("day"),
    )
    day_offset = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", day_offset).alias("order_day"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("rows"))).alias("order_rows"),
            *(
                _estimate_distinct_buyers(
                    F.when(day_offset < days, F.col("sketch"))
                ).alias(f"approx_buyers_{days}d")
                for days in window_days
            ),
        )
        .filter(all_not_null("order_rows"))
    )


def order_total_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order value per state."""
    estimates = {
        f"p{percentile}_amount": F.kll_sketch_get_quantile_double(
            "sketch", F.lit(percentile / 100)
        )
        for percentile in percentiles
    }
    return (
        orders.withColumns(
            {"state": normalize_code("state"), "total": order_total().cast("double")}
        )
        .filter(all_not_null("total"))
        .groupBy("state", _merge_bucket())
        .agg(F.kll_sketch_agg_double("total", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("state")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumns({"order_rows": F.kll_sketch_get_n_double("sketch"), **estimates})
        .drop("sketch")
    )


def frequent_keys(
    orders: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find customers and products in at least ``share`` of their column's non-null rows.

    A frequent-items sketch bounds each count's error to ``error`` times the row count, regardless
    of row order. Every value with a frequency of at least ``share`` is therefore reported, and
    none with a frequency below ``share - 2 * error``.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    top_k = math.ceil(1 / (share - 2 * error))
    # The sketch's count error is at most 3.5 / capacity times the row count.
    capacity = max(top_k, math.ceil(3.5 / error))
    sketch = F.expr(f"approx_top_k_accumulate(key_value, {capacity})")
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
    )
    return (
        orders.select(
            F.col("customer_id").cast("string"), F.upper("product").alias("product")
        )
        .unpivot([], ["customer_id", "product"], "column_name", "key_value")
        .filter(all_not_null("key_value"))
        .groupBy("column_name", _merge_bucket())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("column_rows"), top_items.alias("leaders"))
        .select(
            "column_name",
            F.inline("leaders").alias("key_value", "approx_rows"),
            "column_rows",
        )
        .filter(F.col("approx_rows") >= F.col("column_rows") * (share - error))
    )
