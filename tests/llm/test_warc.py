"""Test writing indexed WARC archives and reading selected records back."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows_equal, create_df
from tillroll.llm import warc

PAGES_SCHEMA = "page_id long, url string, html string"
# All pages are synthetic, including this payload that mimics a record boundary.
HEADER_INJECTION_PAYLOAD = "é" * 40 + "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, as_on_a_cluster):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    expected = [
        (9, at_threshold, "revisit", 3),
        (3, at_threshold, "response", None),
        (4, at_threshold, "revisit", 3),
        (4, at_threshold, "revisit", 3),
        (None, at_threshold, "response", None),
        (5, below_threshold, "response", None),
        (6, below_threshold, "response", None),
        (7, None, "response", None),
        (8, "", "response", None),
        (-1, HEADER_INJECTION_PAYLOAD, "response", None),
        (10, "<p>long</p>" * 700_000, "response", None),
    ]
    urls = [
        "http://a.example/é x\r\nWARC-Type: forged",
        None,
        "",
        "http://b.example/?q=1",
    ]
    rows = [(row[0], urls[n % 4], row[1]) for n, row in enumerate(expected)]
    pages_df = add_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA), "payload digest refers_to offset"
    )

    records_df = warc.read_records(
        warc.write_archives(pages_df, str(tmp_path)), str(tmp_path)
    )
    assert records_df.filter(
        "record_type = 'revisit' AND payload IS NOT NULL"
    ).isEmpty()
    resolved_df = warc.resolve_revisits(records_df, records_df, "payload")
    assert_rows_equal(
        resolved_df.selectExpr(
            "page_id", "string(payload)", "record_type", "refers_to"
        ),
        [(page_id, html or "", *rest) for page_id, html, *rest in expected],
    )


def test_index_offsets_point_to_valid_warc_records(spark, tmp_path):
    rows = [(n, f"http://site.example/{n}", f"<p>{n}</p>" * 30) for n in range(40)]
    pages_df = create_df(spark, rows, PAGES_SCHEMA).coalesce(1)
    index_df = warc.write_archives(pages_df, tmp_path.as_uri(), file_bytes=4000)

    entries = index_df.collect()
    assert len(entries) == 40 and len({entry.file for entry in entries}) > 2
    for entry in entries:
        data = (tmp_path / "records" / entry.file).read_bytes()
        record = gzip.decompress(data[entry.offset : entry.offset + entry.length])
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        payload = rows[entry.page_id][2].encode()
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Length: %d" % len(block)
        )
        assert (
            f"WARC-Target-URI: {entry.url}\r\n".encode() in header
            and block.endswith(payload)
        )
        assert entry.digest == hashlib.sha256(payload).hexdigest()

    selected_df = warc.read_records(
        index_df.filter("url LIKE '%7'"), tmp_path.as_uri(), max_gap=0
    )
    assert sorted(row.page_id for row in selected_df.collect()) == [7, 17, 27, 37]


def test_coalesces_only_ranges_within_max_gap():
    ranges = [(0, 10), (10, 5), (20, 5), (31, 4), (31, 4)]
    assert warc.coalesce_ranges(ranges, max_gap=5) == [ranges[:3], ranges[3:]]


def test_read_raises_on_corrupt_archive(spark, tmp_path):
    index_df = warc.write_archives(
        create_df(spark, [(1, "u", "text " * 99)], PAGES_SCHEMA), str(tmp_path)
    )
    (archive_path,) = (tmp_path / "records").iterdir()
    archive_path.write_bytes(archive_path.read_bytes()[:-20] + bytes(20))
    with pytest.raises(Exception, match="decompressing"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_round_trip_with_empty_input(spark, tmp_path):
    index_df = warc.write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert warc.read_records(index_df, str(tmp_path)).collect() == []
