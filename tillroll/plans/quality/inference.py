"""Type inference over all records, and checks for the data loss it would cause.

A column's type is derived from the bitwise OR of its values' type bits, so inference takes one
pass with partial aggregation and doesn't depend on line order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from tillroll.functions import json_values
from tillroll.functions.conditions import first_matching_label
from tillroll.functions.csv_fields import unquote_field
from tillroll.functions.literals import code_as_number, is_castable
from tillroll.functions.money import sum_or_zero
from tillroll.functions.text import is_blank
from tillroll.operators.frames import union_all
from tillroll.operators.joins import skew_join
from tillroll.sources import records
from tillroll.sources.layouts import Layout
from tillroll.workspace import materialize

_TYPE_NAMES = ("string", "bigint", "double", "timestamp", "boolean", "array", "struct")
_TYPE_BITS = {
    type_name: 1 << position for position, type_name in enumerate(_TYPE_NAMES)
}


def _common_type(mask_column: str) -> Column:
    """Return the type all values share, 'double' for mixed numeric types, or else 'string'."""
    cases = [
        *_TYPE_BITS.items(),
        ("double", _TYPE_BITS["bigint"] | _TYPE_BITS["double"]),
    ]
    matched_type = first_matching_label(
        (name, F.col(mask_column) == mask) for name, mask in cases
    )
    return F.coalesce(matched_type, F.lit("string"))


def csv_cells(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return a row per field: ``file_name``, ``line_no``, 1-based ``column_no`` and ``text``."""
    return (
        records.with_csv_fields(lines, layout)
        .select("file_name", "line_no", F.posexplode("fields"))
        .withColumns(
            {"column_no": F.col("pos") + 1, "text": unquote_field(F.col("col"))}
        )
        .drop("pos", "col")
    )


def infer_csv_folder_types(lines: DataFrame, layout: Layout) -> DataFrame:
    """Infer ``folder_type`` across all files for each ``column_no`` present in any record."""
    return _merge_file_types(_file_type_masks(lines, layout))


def csv_column_types(lines: DataFrame, layout: Layout) -> DataFrame:
    """Infer each header field's type by position, both within its file and across all files."""
    file_masks = materialize(_file_type_masks(lines, layout), "column-kinds")
    headers = csv_cells(lines.filter(records.is_header()), layout).join(
        file_masks, ["file_name", "column_no"], "left"
    )
    return skew_join(
        headers, _merge_file_types(file_masks), ["column_no"], "left"
    ).select(
        "file_name",
        "column_no",
        F.col("text").alias("column_name"),
        _common_type("file_kinds").alias("file_type"),
        F.coalesce("folder_type", F.lit("string")).alias("folder_type"),
    )


def _file_type_masks(lines: DataFrame, layout: Layout) -> DataFrame:
    text = F.col("text")
    type_bit = (
        F.when(text.isNull(), 0)
        .when(is_castable(text, LongType()), _TYPE_BITS["bigint"])
        .when(is_castable(text, DoubleType()), _TYPE_BITS["double"])
        .when(is_castable(text, TimestampNTZType()), _TYPE_BITS["timestamp"])
        .otherwise(_TYPE_BITS["string"])
    )
    cells = csv_cells(lines.filter(records.is_record(layout)), layout)
    return cells.groupBy("file_name", "column_no").agg(
        F.bit_or(type_bit).alias("file_kinds")
    )


def _merge_file_types(file_masks: DataFrame) -> DataFrame:
    folder_masks = file_masks.groupBy("column_no").agg(
        F.bit_or("file_kinds").alias("kinds")
    )
    return folder_masks.select("column_no", _common_type("kinds").alias("folder_type"))


def infer_json_key_types(lines: DataFrame) -> DataFrame:
    """Return the inferred type and value count of top-level keys and keys nested one level deep."""
    top_level_entry = F.array(F.struct("key", "value"))
    nested_entries = F.coalesce(
        F.map_entries(json_values.members(F.col("value"))), F.array()
    )
    type_bit = first_matching_label(
        (_TYPE_BITS[name], json_values.is_kind(F.col("shape"), name))
        for name in json_values.SHAPES
    )
    return (
        records.with_json_document(lines.filter(~is_blank("line")))
        .select(F.explode(json_values.members(F.col("document"), json_values.ROOT)))
        .select(
            "key",
            F.posexplode(F.concat(top_level_entry, nested_entries)).alias(
                "position", "entry"
            ),
        )
        .select(
            F.when(F.col("position") > 0, F.col("key")).alias("parent_key"),
            F.col("entry.key").alias("json_key"),
            F.schema_of_variant("entry.value").alias("shape"),
        )
        .withColumn("kind", type_bit)
        .groupBy("parent_key", "json_key")
        .agg(F.bit_or("kind").alias("kinds"), F.count("kind").alias("value_count"))
        .select(
            "parent_key",
            "json_key",
            _common_type("kinds").alias("inferred_type"),
            "value_count",
        )
    )


def inference_loss(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Measure the data loss from casting string columns to a numeric type.

    ``dfs_by_column`` maps each column name to the DataFrame that contains it. ``altered_count``
    counts values whose string representation would change, and ``collision_count`` counts the
    numbers that two or more distinct strings would map to.
    """
    return union_all(_column_loss(df, column) for column, df in dfs_by_column.items())


def _column_loss(df: DataFrame, column: str) -> DataFrame:
    text = F.col(column)
    number = F.col("number")
    count = F.col("count")
    return (
        df.filter(text != "")
        .withColumn("number", code_as_number(text))
        # Collapse non-numeric strings into one group to avoid shuffling each distinct value.
        .groupBy("number", F.when(number.isNotNull(), text).alias(column))
        .count()
        .groupBy("number")
        .agg(
            F.sum(count).alias("values"),
            F.sum(F.when(text != number.cast("string"), count)).alias("altered"),
            F.count(text).alias("spellings"),
        )
        .agg(
            F.lit(column).alias("column_name"),
            sum_or_zero("values").alias("value_count"),
            sum_or_zero(F.when(number.isNotNull(), F.col("values"))).alias(
                "numeric_count"
            ),
            sum_or_zero("altered").alias("altered_count"),
            F.count_if(F.col("spellings") > 1).alias("collision_count"),
        )
    )
