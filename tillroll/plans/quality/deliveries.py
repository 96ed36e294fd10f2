"""Pre-load validation of the input files in a line table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions import json_values
from tillroll.functions.conditions import all_not_null
from tillroll.functions.csv_fields import unquote_field, split_fields
from tillroll.functions.literals import is_castable
from tillroll.operators.joins import skew_join
from tillroll.plans.quality.notices import log_files
from tillroll.sources import records
from tillroll.sources.layouts import Layout
from tillroll.workspace import materialize


def record_counts(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count the lines and records in each file, and flag files with no records."""
    return (
        lines.groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(records.is_record(layout)).alias("record_count"),
        )
        .withColumn("is_empty", F.col("record_count") == 0)
    )


def warn_about_empty_files(counts: DataFrame) -> DataFrame:
    """Log a warning about files that ``record_counts`` flagged as empty, and return the counts."""
    counts = materialize(counts, "record-counts")
    empty_files = counts.filter("is_empty").withColumn("outcome", F.lit("empty"))
    log_files(logging.WARNING, empty_files, "outcome")
    return counts


def header_verdicts(lines: DataFrame, layout: Layout) -> DataFrame:
    """Validate each CSV file's header against the declared column names, ignoring case.

    The ``verdict`` is 'ok', 'reordered', 'different' or 'no_header'.
    """
    expected = F.lit([name.lower() for name in layout.source_names])
    actual = F.col("found")
    header_names = F.transform(
        split_fields(F.col("header"), layout.separator),
        lambda field: F.coalesce(F.lower(unquote_field(field)), F.lit("")),
    )
    status = (
        F.when(F.isnull("header"), "no_header")
        .when(actual == expected, "ok")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    extra_columns = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    return (
        lines.select(
            "file_name", F.when(records.is_header(), F.col("line")).alias("header")
        )
        .distinct()
        .groupBy("file_name")
        .agg(F.max("header").alias("header"))
        .withColumn("found", F.coalesce(header_names, F.array()))
        .select(
            "file_name",
            status.alias("verdict"),
            F.size(F.array_except(expected, actual)).alias("missing_columns"),
            F.size(extra_columns).alias("extra_columns"),
        )
    )


def csv_drift(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count type mismatches per CSV file and non-string column, and report the first one."""
    typed_fields = [field for field in layout.fields if field.dtype != StringType()]

    def build_column_stats(name: str) -> Column:
        mismatch_line = F.col(f"{name}_unfit_line")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col("is_record") & all_not_null(name)).alias("value_count"),
            F.count(mismatch_line).alias("unfit_count"),
            F.min(mismatch_line).alias("first_unfit_line"),
            F.min_by(name, mismatch_line).alias("first_unfit_value"),
        )

    mismatch_line_columns = {
        f"{field.name}_unfit_line": F.when(
            F.col("is_record") & ~is_castable(F.col(field.name), field.dtype),
            F.col("line_no"),
        )
        for field in typed_fields
    }
    return (
        records.parse_lines(lines, layout.as_text())
        .withColumn("is_record", records.is_record(layout))
        .withColumns(mismatch_line_columns)
        .groupBy("file_name")
        .agg(
            F.array(*(build_column_stats(field.name) for field in typed_fields)).alias(
                "columns"
            )
        )
        .select("file_name", F.inline("columns"))
    )


def json_drift(lines: DataFrame, layout: Layout) -> DataFrame:
    """Count values, nulls and type mismatches per JSON file and top-level key, declared or not."""
    # Emit the declared keys for every line so that files with no JSON objects are still reported.
    declared_keys = F.lit(layout.source_names)
    all_keys = F.array_union(declared_keys, F.coalesce(F.map_keys("values"), F.array()))
    mismatch_flags = F.map_from_arrays(
        declared_keys, F.array(*(f"{name}_unfit" for name in layout.names))
    )
    value = F.try_element_at("values", "json_key")
    key_counts = materialize(
        records.with_json_fields(lines, layout)
        .select(
            "file_name",
            json_values.members(F.col("document"), json_values.ROOT).alias("values"),
            mismatch_flags.alias("unfit"),
        )
        .withColumn("json_key", F.explode(all_keys))
        .groupBy("file_name", "json_key")
        .agg(
            F.count("values").alias("objects"),
            F.count_if(value.isNotNull() & ~F.is_variant_null(value)).alias(
                "value_count"
            ),
            F.sum(F.try_element_at("unfit", "json_key").cast("int")).alias(
                "unfit_count"
            ),
        ),
        "key-counts",
    )
    objects_per_file = key_counts.groupBy("file_name").agg(
        F.max("objects").alias("file_objects")
    )
    return skew_join(key_counts, objects_per_file, ["file_name"]).select(
        "file_name",
        "json_key",
        F.col("json_key").isin(layout.source_names).alias("declared"),
        "value_count",
        (F.col("file_objects") - F.col("value_count")).alias("null_count"),
        "unfit_count",
    )
