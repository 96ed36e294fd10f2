"""General DataFrame helpers."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def count_rows(frame: DataFrame) -> DataFrame:
    """Return the row count as a lazily evaluated single-row DataFrame."""
    return frame.agg(F.count("*").alias("row_count"))


def preview(
    frame: DataFrame, limit: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (frame.orderBy(*order_by) if order_by else frame).limit(limit)


def cast_decimals_to_double(frame: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as the last step before display."""
    columns = [
        field.name for field in frame.schema if isinstance(field.dataType, DecimalType)
    ]
    return frame.withColumns({name: F.col(name).cast("double") for name in columns})


def with_expensive_column(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown through a projection inlines the column's expression at every reference.
    The optimizer can't do that with the output of a generator.
    """
    return frame.withColumn(name, F.explode(F.array(expr)))
