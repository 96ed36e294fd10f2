"""Tests for boilerplate removal based on each line's distinct site count."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillroll.llm.boilerplate import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)


def test_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "menu\nown one\n\nlocal\nlocal", "aa", "a"),
        (2, "own two\n \tmenu\r\n\nlocal", "aa", "a"),
        (3, "menu\nown three\n\nmenu", "aa", "b"),
        (4, "menu", "aa", None),
        (5, "Menu\n\nlocal", "aa", "c"),
    ]
    result = remove_boilerplate(create_documents_df(spark, rows), min_sites=3)
    assert not uses_python_workers(result)
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines"),
        [
            (1, "own one\n\nlocal\nlocal", [0]),
            (2, "own two\n\nlocal", [1]),
            (3, "own three\n", [0, 3]),
            (4, "", [0]),
            (5, "Menu\n\nlocal", []),
        ],
    )


def test_keep_first_retains_duplicate_text_in_first_document(spark):
    docs = create_documents_df(
        spark, [(n, "story\nend", "aa", f"site{n}") for n in (7, 5, 9)]
    )
    result = remove_boilerplate(docs, min_sites=3, keep_first=True)
    assert_rows_equal(
        result.select("doc_id", "text"), [(5, "story\nend"), (7, ""), (9, "")]
    )


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [20, *range(390, 411), 3000]
    doc_lines = F.filter(
        F.lit(site_counts), lambda site_count: F.col("id") < site_count
    )
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.array_join(doc_lines.cast("array<string>"), "\n").alias("text"),
        F.col("id").alias("host"),
    )
    boilerplate_rows = find_boilerplate_lines(
        hash_lines(docs, "host"), min_sites=400, sketch_bits=7
    ).collect()
    assert sorted(row.sites for row in boilerplate_rows if row.is_exact) == list(
        range(400, 411)
    )
    assert [
        2000 < row.sites < 4000 for row in boilerplate_rows if not row.is_exact
    ] == [True]


def test_handles_edge_case_rows_and_conflicting_columns(spark, as_on_a_cluster):
    long_text = "\n".join(f"line {n}\nad" for n in range(30_000))
    rows = [(None, "ad\nx", None, "a"), (None, "y\nad", None, None), (1, None), (2, "")]
    rows += [(3, "z\nad"), (3, "z\nad"), (3, "ad\nw"), (4, long_text)]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows),
        "document line line_no _key_hash removed_lines",
    )
    result = remove_boilerplate(docs, min_sites=3)
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(None, "x"), (None, "y"), (1, None), (2, ""), (3, "z"), (3, "z"), (3, "w")]
        + [(4, long_text.replace("\nad", ""))],
    )
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("document", "_key_hash").distinct(), [("extra", "extra")]
    )


def test_handles_empty_input(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).collect() == []
