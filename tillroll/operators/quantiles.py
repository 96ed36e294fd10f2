"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all of a group's distinct values in one task's memory.
These functions count each distinct value first, then compute cumulative counts across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import running_totals


def _cumulative_counts(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return each distinct value with its cumulative count within the group as ``reached``."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(*group_by, column).count()
    return running_totals(
        counts, [F.asc(column)], {"reached": F.col("count")}, group_by
    )


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` and one column per named nearest-rank percentile for each group.

    Percentile p of n values is the value at position p*n/100, rounded up. Nulls are skipped.
    """
    cum_count = F.col("reached")
    total = F.col("reached_total")
    percentile_cols = (
        F.min(F.when(cum_count * 100 >= total * percentile, F.col(column))).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        _cumulative_counts(df, group_by, column)
        .groupBy(*group_by)
        .agg(F.max(total).alias("value_count"), *percentile_cols)
    )


def exact_medians(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return ``value_count``, ``value_sum`` and ``median`` of each group's non-null values.

    For an even count, the median is the mean of the two middle values.
    """
    value = F.col(column)
    twice_cum_count = F.col("reached") * 2
    total = F.col("reached_total")
    lower = F.min(F.when(twice_cum_count >= total, value))
    upper = F.min(F.when(twice_cum_count > total, value))
    return (
        _cumulative_counts(df, group_by, column)
        .groupBy(*group_by)
        .agg(
            F.max(total).alias("value_count"),
            F.sum(value * F.col("count")).alias("value_sum"),
            ((lower + upper) / 2).alias("median"),
        )
    )
