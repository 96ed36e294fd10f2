"""Tests for the output, logging and side effects of ingestion jobs."""

from __future__ import annotations

import gzip
import logging
import zlib

import pytest

from tests import plain_parsing
from tests.support import (
    ORDER_HEADER,
    create_lines_df,
    month,
    make_order,
)
from tillroll.plans.ingest import queries
from tillroll.plans.quality import deliveries
from tillroll.sources.layouts import ORDERS, PAYMENTS


def inspect_upload(content: bytes | None) -> tuple[str, list[tuple] | None]:
    if content is None:
        return "missing", None
    try:
        header, *lines = gzip.decompress(content).decode().split("\n")
    except (OSError, EOFError, zlib.error):
        return "corrupt", None
    records = [
        plain_parsing.csv_record(line, ORDERS) for line in lines if line.strip(" ")
    ]
    if not records:
        return "empty", records
    is_valid = header.upper() == ORDER_HEADER and not any(
        record[-1] for record in records
    )
    return "ok" if is_valid else "malformed", records


def test_logs_warning_for_every_empty_file(spark, caplog):
    lines = create_lines_df(spark, {f"{n:03}.csv": [ORDER_HEADER] for n in range(150)})
    counts = deliveries.warn_about_empty_files(deliveries.record_counts(lines, ORDERS))
    assert counts.filter("is_empty").count() == 150
    assert sorted(caplog.messages) == [f"{n:03}.csv is empty" for n in range(150)]


DELIVERIES = {
    "2026-04.csv": [ORDER_HEADER, "o1;A;1;1;;AA;1", "o3;A;1;1;;AA;1", ";A;1;1;;AA;1"],
    "2026-05.csv": [ORDER_HEADER, "o1;B;;1;;AA;1", "o3;B;dear;1;;AA;1"],
}
EXISTING_ORDERS = [
    make_order("o1"),
    make_order("o1"),
    make_order("o2"),
    make_order(None),
]
MERGED_ORDERS = [
    make_order("o1", "B", None, time=None, arrived="2026-05"),
    make_order("o3", "A", 1, time=None, arrived="2026-04"),
    *EXISTING_ORDERS[2:],
]
