"""Recover quarantined orders from files whose column order or value formats have drifted."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import unquote_field, split_fields
from tillroll.operators.joins import skew_join
from tillroll.plans.ingest.loads import judge_records, stored_columns
from tillroll.sources import records
from tillroll.sources.layouts import ORDERS
from tillroll.sources.sinks import overwrite_parquet
from tillroll.workspace import materialize

# Regex and replacement per column, to fix decimal commas, day-first timestamps and prefixed IDs.
KNOWN_DRIFTS = {
    "unit_price": (",", "."),
    "created_at": (r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1T$4:00"),
    "customer_id": (r"\AC-", ""),
}


def repair_orders(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    month: date | None = None,
    repair_rules: Mapping[str, tuple[str, str]] = KNOWN_DRIFTS,
) -> tuple[DataFrame, DataFrame]:
    """Reparse the records that fail load validation, mapping fields by header name.

    Overwrites the table with the records that are valid after applying ``repair_rules``, and the
    quarantine with the raw lines of the rest, whose ``outcome`` is 'wrong_header', 'field_count'
    or 'unfit'. Returns both DataFrames. No other trimming or inference is applied.
    """

    def repair_field(position: int, name: str) -> Column:
        text = unquote_field(F.get("fields", F.col("places")[position]))
        return (
            F.regexp_replace(text, *repair_rules[name])
            if name in repair_rules
            else text
        )

    rejected = (
        judge_records(lines, ORDERS)
        .filter(F.isnotnull("reason"))
        .select(*lines.columns)
    )
    with_headers = skew_join(
        rejected,
        materialize(_map_header_positions(lines), "headers"),
        ["file_name"],
        "left",
    )
    string_fields = records.with_csv_fields(with_headers, ORDERS).withColumns(
        {
            name: repair_field(position, name)
            for position, name in enumerate(ORDERS.names)
        }
        | {"wrong_width": F.size("fields") != F.col("width")}
    )
    outcome = (
        F.when(F.isnull("places"), "wrong_header")
        .when(F.col("wrong_width"), "field_count")
        .when(F.isnotnull("fault"), "unfit")
    )
    validated = records.convert_texts(string_fields, ORDERS).withColumn(
        "outcome", outcome
    )
    validated = materialize(
        validated.select(*lines.columns, *ORDERS.names, "outcome"), "repairs"
    )
    repaired = validated.filter(F.isnull("outcome")).select(
        *stored_columns(ORDERS, month), "line_no"
    )
    quarantined = validated.filter(F.isnotnull("outcome")).select(
        *lines.columns, "outcome"
    )
    return overwrite_parquet(repaired, table_path), overwrite_parquet(
        quarantined, quarantine_path
    )


def _map_header_positions(lines: DataFrame) -> DataFrame:
    """Return each header's field count (``width``) and declared column positions (``places``).

    Only headers that contain every declared column exactly once are included.
    """
    declared = F.lit([name.lower() for name in ORDERS.source_names])
    header_names = F.col("names")
    fields = split_fields(F.col("line"), ORDERS.separator)
    matched = F.filter(header_names, lambda name: F.array_contains(declared, name))
    positions = F.transform(
        declared, lambda name: (F.array_position(header_names, name) - 1).cast("int")
    )
    return (
        lines.filter(records.is_header())
        .withColumn(
            "names", F.transform(fields, lambda field: F.lower(unquote_field(field)))
        )
        .filter(F.sort_array(matched) == F.sort_array(declared))
        .select(
            "file_name", F.size(header_names).alias("width"), positions.alias("places")
        )
    )
