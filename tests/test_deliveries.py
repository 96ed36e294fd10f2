"""Test repairs, previews and the periodic job on sample data against reference implementations."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import defaultdict

from tests import plain_parsing
from tests.support import run_duckdb_query
from tillroll.plans.catalog import all_queries
from tillroll.plans.sales.rankings import top_customers
from tillroll.sources import records, tables
from tillroll.sources.layouts import ORDERS, PAYMENTS

QUERIES = all_queries()


def parse_csv_line(line: str, separator: str) -> list[str]:
    return next(csv.reader([line], delimiter=separator))


def read_lines_by_file(data_dir: str, table: str) -> dict[str, dict[int, str]]:
    lines_by_file = defaultdict(dict)
    for file_name, line_no, line in run_duckdb_query(
        data_dir, f"FROM {table} ORDER BY line_no"
    ):
        if line.strip(" "):
            lines_by_file[file_name][line_no] = line
    return lines_by_file


def reference_repair(header: str, line: str) -> tuple:
    column_names = parse_csv_line(header.upper(), ";")
    fields = parse_csv_line(line, ";")
    nulls = (None,) * 7
    if any(column_names.count(name) != 1 for name in ORDERS.source_names):
        return "wrong_header", *nulls
    if len(fields) != len(column_names):
        return "field_count", *nulls
    values = [fields[column_names.index(name)] for name in ORDERS.source_names]
    values[2] = values[2].replace(",", ".")
    if timestamp_match := re.fullmatch(r"(..)/(..)/(....) (..:..)", values[4]):
        values[4] = "{2}-{1}-{0}T{3}:00".format(*timestamp_match.groups())
    values[6] = values[6].removeprefix("C-") or values[6]
    repaired_csv = io.StringIO()
    csv.writer(repaired_csv, delimiter=";", lineterminator="").writerow(values)
    order_id, product, price, *rest, is_malformed = plain_parsing.csv_record(
        repaired_csv.getvalue(), ORDERS
    )
    price = None if price is None else float(price)
    return (
        ("unfit", *nulls)
        if is_malformed
        else ("repaired", order_id, product, price, *rest)
    )


def reference_field_preview(
    line: str, header: str, separator: str | None
) -> list[tuple]:
    if separator:
        column_names = dict(enumerate(parse_csv_line(header, separator), start=1))
        fields = enumerate(parse_csv_line(line, separator), start=1)
        return [
            (field_no, column_names.get(field_no) or None, text or None, None)
            for field_no, text in fields
        ]
    try:
        members = sorted(json.loads(line).items())
    except (ValueError, AttributeError):
        members = []
    return [
        (field_no, key, *((value, None) if isinstance(value, str) else (None, value)))
        for field_no, (key, value) in enumerate(members, start=1)
    ] or [(0, None, line, None)]


def test_file_preview_matches_reference_implementation(spark, data_dir):
    expected = {}
    for table, layout in tables.LINE_LAYOUTS.items():
        for file_name, lines in read_lines_by_file(data_dir, table).items():
            header = lines.pop(1, "") if layout.is_csv else ""
            for line_no in list(lines)[:5]:
                for field_no, *preview in reference_field_preview(
                    lines[line_no], header, layout.separator
                ):
                    expected[table, file_name, line_no, field_no] = preview
    rows = QUERIES["preview_delivered_files"](spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        value = row.json_value and json.loads(row.json_value)
        assert [row.field_name, row.text_value, value] == expected[row[:4]]
