"""Parse batch or streaming DataFrames of text lines into typed records.

A record is any non-blank line other than line 1 of a CSV file. Parsing never fails and never drops
a record: values that fail type conversion become null, and ``fault`` holds the record's first
error, or null if it is valid. Callers decide whether to accept or reject invalid records.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions import json_values
from tillroll.functions.conditions import any_of, first_matching_label, all_not_null
from tillroll.functions.csv_fields import unquote_field, split_fields
from tillroll.functions.literals import parse_literal
from tillroll.functions.text import is_blank
from tillroll.operators.frames import with_expensive_column
from tillroll.sources.layouts import Field, Layout


def is_record(layout: Layout) -> Column:
    """Return whether a line is a data record, meaning neither blank nor a CSV header."""
    non_blank = ~is_blank("line")
    return non_blank & (F.col("line_no") != 1) if layout.is_csv else non_blank


def is_header() -> Column:
    """Return whether a line is a CSV header. A blank first line doesn't count."""
    return (F.col("line_no") == 1) & ~is_blank("line")


def is_valid_header(layout: Layout) -> Column:
    """Return whether a line is a header with exactly the declared names in order, ignoring case."""
    names = (f'(?:{name}|"{name}")' for name in map(re.escape, layout.source_names))
    return is_header() & F.col("line").rlike(
        rf"(?i)\A{re.escape(layout.separator).join(names)}\z"
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's typed columns and ``fault`` to every line, including headers and blanks.

    CSV fields are matched by position and extra fields are dropped; JSON keys are matched by exact
    name. ``fault`` is 'field_count', 'not_an_object' or the first column that failed conversion.
    """
    if layout.is_csv:
        raw_df = with_csv_fields(lines, layout).withColumns(_csv_texts(layout))
        parsed_df = convert_texts(raw_df, layout)
    else:
        parsed_df = with_json_fields(lines, layout)
    return parsed_df.select(*lines.columns, *layout.names, "fault")


def parse_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per record with the input columns, the typed columns and ``fault``."""
    return parse_lines(lines.filter(is_record(layout)), layout)


def parse_table(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse every record permissively and return only the typed columns."""
    return parse_records(lines, layout).select(*layout.names)


def with_csv_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``fields``, the array of each line's raw fields."""
    return with_expensive_column(
        lines, "fields", split_fields(F.col("line"), layout.separator)
    )


def convert_texts(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Convert string columns to the layout's types and add ``fault``. Requires ``wrong_width``."""
    return functools.reduce(_add_columns, _conversion_steps(layout), raw_df)


def with_json_document(lines: DataFrame) -> DataFrame:
    """Add ``document``, each line parsed as a variant, or null if it isn't a JSON object."""
    parsed_df = lines.withColumn(
        "_marked", json_values.parse_with_sentinel(F.col("line"))
    )
    document = json_values.extract_complete_object(F.col("_marked"), F.col("line"))
    return with_expensive_column(parsed_df, "document", document)


def with_json_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``document``, ``fault``, and each field's value and ``<name>_unfit`` error flag."""
    return functools.reduce(
        _add_columns, _json_steps(layout), with_json_document(lines)
    )


def _add_columns(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return frame.withColumns(columns)


# Cache each layout's expressions, since building them takes hundreds of JVM calls.


@functools.lru_cache
def _csv_texts(layout: Layout) -> dict[str, Column]:
    exprs = {
        name: unquote_field(F.get("fields", index))
        for index, name in enumerate(layout.names)
    }
    return exprs | {"wrong_width": F.size("fields") != len(layout.fields)}


@functools.lru_cache
def _conversion_steps(layout: Layout) -> list[dict[str, Column]]:
    types = {
        field.name: field.dtype
        for field in layout.fields
        if field.dtype != StringType()
    }
    cast_errors = [(name, all_not_null(name) & F.isnull(f"_{name}")) for name in types]
    first_error = first_matching_label(
        [("field_count", F.col("wrong_width")), *cast_errors]
    )
    return [
        {
            f"_{name}": parse_literal(F.col(name), dtype)
            for name, dtype in types.items()
        },
        {name: F.col(f"_{name}") for name in types} | {"fault": first_error},
    ]


@functools.lru_cache
def _json_steps(layout: Layout) -> list[dict[str, Column]]:
    """Build the JSON parsing projections, computing each value's schema once in its own column.

    This also keeps the generated code below the JVM's method size limit for JIT compilation.
    """
    document = F.col("document")
    verbatim = F.col("_verbatim")
    paths = dict(_json_paths(layout.fields, json_values.ROOT))
    type_columns = {field: f"_shape_{index}" for index, field in enumerate(paths)}
    types = {field: F.col(name) for field, name in type_columns.items()}

    def convert_field(field: Field) -> Column:
        if not field.members:
            return json_values.convert(
                document, paths[field], types[field], field.dtype, verbatim
            )
        struct = F.struct(
            *(convert_field(member).alias(member.name) for member in field.members)
        )
        return F.when(json_values.is_kind(types[field], "struct"), struct)

    def is_invalid(field: Field, converted: Column) -> Column:
        member_errors = (
            is_invalid(member, converted[member.name]) for member in field.members
        )
        return any_of(
            [json_values.conversion_failed(types[field], converted), *member_errors]
        )

    lossless_document = F.when(
        any_of(
            json_values.may_lose_digits(types[field], field.dtype) for field in paths
        ),
        json_values.parse_with_numbers_as_text(F.col("line")),
    )
    cast_errors = [(name, F.col(f"{name}_unfit")) for name in layout.names]
    return [
        {
            type_columns[field]: json_values.schema_at_path(document, paths[field])
            for field in paths
        },
        {"_verbatim": lossless_document.otherwise(document)},
        {field.name: convert_field(field) for field in layout.fields},
        {
            f"{field.name}_unfit": is_invalid(field, F.col(field.name))
            for field in layout.fields
        },
        {
            "fault": first_matching_label(
                [("not_an_object", document.isNull()), *cast_errors]
            )
        },
    ]


def _json_paths(
    fields: Iterable[Field], parent_path: str
) -> Iterator[tuple[Field, str]]:
    for field in fields:
        path = f'{parent_path}["{field.source_name}"]'
        yield field, path
        yield from _json_paths(field.members, path)
