"""Load CSV or JSON Lines files with a caller-supplied schema and compute control totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.functions.text import is_blank
from tillroll.functions.times import utc_clock_time
from tillroll.sources import records
from tillroll.sources.files import layout_and_columns
from tillroll.sources.sinks import overwrite_parquet


def load_with_schema(
    lines: DataFrame,
    schema: StructType | str,
    table_path: str,
    separator: str | None,
    header: bool = True,
) -> DataFrame:
    """Parse raw lines into exactly the schema's columns and types, and overwrite the target table.

    With a ``separator``, the input is CSV and fields are mapped by position; with None, it is JSON
    Lines and fields are mapped by name. Invalid values become null, and malformed records never
    fail the load.
    """
    layout, columns = layout_and_columns(schema, separator)
    is_record = records.is_record(layout) if header else ~is_blank("line")
    parsed = records.parse_lines(lines.filter(is_record), layout).select(*layout.names)
    overwrite_parquet(parsed.toDF(*columns), table_path)
    return lines.sparkSession.read.parquet(table_path)


def control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for every column in a single pass.

    Each output row has the column's type, row count and null count, plus the sum for numeric
    columns and the latest time in UTC for timestamp columns.
    """

    def build_column_stats(position: int, field: StructField) -> Column:
        value = F.col(f"column_{position}")
        dtype = field.dataType
        total, latest = F.lit(None), F.lit(None)
        if isinstance(dtype, NumericType):
            total = F.sum(value.cast("double"))
        elif isinstance(dtype, TimestampType):
            latest = utc_clock_time(F.max(value))
        elif isinstance(dtype, TimestampNTZType):
            latest = F.max(value)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(dtype.simpleString()).alias("column_type"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            total.cast("double").alias("value_sum"),
            latest.cast("timestamp_ntz").alias("latest_at"),
        )

    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    column_stats = F.array(
        *(
            build_column_stats(position, field)
            for position, field in enumerate(df.schema)
        )
    )
    return positional_df.agg(column_stats.alias("columns")).select(F.inline("columns"))
