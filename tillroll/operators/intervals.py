"""Merge overlapping or nearby time intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import to_interval


def with_run_start(
    intervals: DataFrame, key: str, start: str, end: str, gap: timedelta
) -> DataFrame:
    """Add ``run_start``, the start of the run each interval belongs to (gaps and islands).

    An interval continues a run if it starts at most ``gap`` after the end of any earlier one.
    Each key's intervals are sorted in one task, so callers should pre-aggregate them until their
    count is bounded by the time range covered.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    cutoff = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + to_interval(gap)
    new_run_start = F.when(cutoff.isNull() | (F.col(start) > cutoff), F.col(start))
    return intervals.withColumn("run_start", new_run_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )
