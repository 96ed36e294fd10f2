"""Audits of typed tables and Parquet output directories."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total, sum_or_zero
from tillroll.functions.text import is_valid_email
from tillroll.functions.times import month_of, months_apart
from tillroll.operators.frames import union_all

logger = logging.getLogger(__name__)


def warn_if_empty(df: DataFrame, label: str) -> DataFrame:
    """Return the DataFrame unchanged, logging a warning if it is empty."""
    if df.isEmpty():
        logger.warning("%s holds no records", label)
    return df


def flag_valid_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Add an ``is_valid`` column indicating whether the email address is well formed."""
    return df.withColumn("is_valid", is_valid_email(column))


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for each column in a single scan.

    Structs are profiled by their leaf fields. Arrays and maps get a null distinct count.
    """
    profiles = (
        F.struct(
            F.lit(path).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(path)).alias("null_count"),
            (
                F.lit(None)
                if isinstance(dtype, ArrayType | MapType)
                else F.count_distinct(path)
            )
            .cast("long")
            .alias("distinct_count"),
        )
        for path, dtype in _iter_leaf_fields(table.schema)
    )
    return table.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def key_integrity(tables_by_name: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count the null, duplicate and unmatched join keys in each of two named tables.

    The two key columns are unioned and aggregated together, which needs one shuffle and no join.
    """
    left, right = tables_by_name
    tagged_keys = union_all(
        tables_by_name[name].select(key, F.lit(name).alias("side"))
        for name in tables_by_name
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.count_if(F.col("side") == left).alias("left_rows"),
        F.count_if(F.col("side") == right).alias("right_rows"),
    )

    def build_key_stats(name: str, rows: Column, other_side_rows: Column) -> Column:
        rows_per_key = F.when(F.isnotnull(key) & (rows > 0), rows)
        unmatched_rows = F.when(other_side_rows == 0, rows_per_key)
        return F.struct(
            F.lit(f"{name}.{key}").alias("key_name"),
            sum_or_zero(rows).alias("row_count"),
            sum_or_zero(F.when(F.isnull(key), rows)).alias("null_rows"),
            F.count(rows_per_key).alias("distinct_keys"),
            F.count_if(rows_per_key > 1).alias("repeated_keys"),
            F.zeroifnull(F.max(rows_per_key)).alias("max_rows_per_key"),
            F.count(unmatched_rows).alias("unmatched_keys"),
            sum_or_zero(unmatched_rows).alias("unmatched_rows"),
        )

    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    stats = F.array(
        build_key_stats(left, left_rows, right_rows),
        build_key_stats(right, right_rows, left_rows),
    )
    return key_counts.agg(stats.alias("figures")).select(F.inline("figures"))


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Aggregate sales by order month and file month, with the cumulative share of rows received."""
    month_window = Window.partitionBy("order_month")
    cumulative_rows = F.sum("order_rows").over(month_window.orderBy("file_month"))
    return (
        orders.filter(all_not_null("created_at"))
        .groupBy(month_of("created_at").alias("order_month"), "file_month")
        .agg(
            F.count("*").alias("order_rows"), F.sum(order_total()).alias("total_amount")
        )
        .select(
            "order_month",
            "file_month",
            months_apart("order_month", "file_month").alias("months_late"),
            "order_rows",
            "total_amount",
            (cumulative_rows / F.sum("order_rows").over(month_window)).alias(
                "arrived_share"
            ),
        )
    )


def parquet_file_stats(parquet_df: DataFrame, *partition_by: str) -> DataFrame:
    """Return the row count and byte size of each non-empty Parquet file, decoding no columns."""
    grouped_by_file = parquet_df.groupBy(
        *partition_by,
        "_metadata.file_path",
        F.col("_metadata.file_size").alias("bytes"),
    )
    return grouped_by_file.agg(F.count("*").alias("row_count"))


def parquet_partition_stats(parquet_df: DataFrame, *partition_by: str) -> DataFrame:
    """Aggregate ``parquet_file_stats`` by partition."""
    return (
        parquet_file_stats(parquet_df, *partition_by)
        .groupBy(*partition_by)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
