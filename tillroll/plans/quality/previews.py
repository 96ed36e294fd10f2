"""Previews of input files that have no declared schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import json_values
from tillroll.operators.joins import skew_join
from tillroll.operators.ranking import top_rows_per_group
from tillroll.plans.quality import inference
from tillroll.sources import records
from tillroll.sources.layouts import Layout
from tillroll.workspace import materialize

logger = logging.getLogger(__name__)


def preview_files(lines: DataFrame, separator: str | None, count: int = 5) -> DataFrame:
    """Return each file's first ``count`` records, one row per field, untrimmed and untruncated.

    Files are parsed as CSV with a header, or as JSON Lines if ``separator`` is None. Each row has
    ``field_no``, ``field_name``, ``inferred_type`` and ``text_value``, or ``json_value`` for
    non-string JSON values. A JSON record without keys is returned whole as field 0. Types are
    inferred from all records and logged.
    """
    layout = Layout((), separator)
    preview_lines = top_rows_per_group(
        lines.filter(records.is_record(layout)),
        ["file_name"],
        [F.col("line_no")],
        count,
    )
    fields = (
        _csv_fields(preview_lines, lines, layout)
        if layout.is_csv
        else _json_fields(preview_lines, lines)
    )
    field_columns = (
        "field_no",
        "field_name",
        "inferred_type",
        "text_value",
        "json_value",
    )
    return fields.select("file_name", "line_no", *field_columns)


def _csv_fields(
    preview_lines: DataFrame, lines: DataFrame, layout: Layout
) -> DataFrame:
    headers = inference.csv_cells(lines.filter(records.is_header()), layout).selectExpr(
        "file_name", "column_no AS field_no", "text AS field_name"
    )
    types = inference.infer_csv_folder_types(lines, layout).toDF(
        "field_no", "inferred_type"
    )
    types = materialize(types, "types")
    for row in types.orderBy("field_no").toLocalIterator():
        logger.info("inferred column %d: %s", *row)
    cells = inference.csv_cells(preview_lines, layout)
    cells = cells.withColumnsRenamed({"column_no": "field_no", "text": "text_value"})
    named_cells = cells.join(headers, ["file_name", "field_no"], "left")
    typed_cells = skew_join(named_cells, types, ["field_no"])
    return typed_cells.withColumn("json_value", F.lit(None).cast("string"))


def _json_fields(preview_lines: DataFrame, lines: DataFrame) -> DataFrame:
    top_level_keys = inference.infer_json_key_types(lines).filter(
        F.isnull("parent_key")
    )
    types = materialize(
        top_level_keys.selectExpr("json_key AS field_name", "inferred_type"), "types"
    )
    for row in types.orderBy("field_name").toLocalIterator():
        logger.info("inferred key %r: %s", *row)

    value = F.try_element_at("members", F.col("field_name"))
    value_schema = F.schema_of_variant(value)
    text = F.when(F.isnull("position"), F.col("line")).when(
        value_schema == "STRING", value.cast("string")
    )
    keys = F.posexplode_outer(F.sort_array(F.map_keys("members"))).alias(
        "position", "field_name"
    )
    fields = (
        records.with_json_document(preview_lines)
        .withColumn("members", json_values.members(F.col("document"), json_values.ROOT))
        .select("*", keys)
        .withColumns(
            {
                "field_no": F.zeroifnull(F.col("position") + 1),
                "text_value": text,
                "json_value": F.when(
                    ~value_schema.isin("STRING", "VOID"), F.to_json(value)
                ),
            }
        )
    )
    return skew_join(fields, types, ["field_name"], "left")
