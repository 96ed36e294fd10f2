"""Line-level deduplication: remove boilerplate lines that appear on many different sites.

Frequency is measured in distinct sites rather than occurrences, so a line repeated a million times
on one site is kept, while a cookie notice that appears once on each of five sites is removed. Lines
are split on line feeds and compared after trimming ASCII whitespace. Only DataFrame functions are
used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import document_key, join_document_results
from tillroll.operators.joins import salted_join
from tillroll.workspace import materialize

_WHITE_SPACE = " \t\x0b\x0c\r"
# Estimates more than this many standard errors from the threshold skip the exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    *,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from the ``text`` column.

    With ``keep_first``, each such line is kept in the document with the lowest ID, so that an
    article mirrored by many sites is not lost entirely.

    All rows and columns are preserved, including duplicate rows and null IDs. The zero-based
    numbers of the removed lines are added as ``removed_lines``, replacing any column of that name.
    Blank lines are always kept, null text stays null, and text with every line removed becomes
    empty. All rows with a null site count as one site. Text is never truncated, and empty input
    produces an empty result.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    lines = materialize(hash_lines(docs, site), "lines")
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
    boilerplate = materialize(boilerplate, "boilerplate", lines.count() // min_sites)
    removed_by_doc = (
        salted_join(lines, boilerplate, ["line_hash"])
        .filter(
            ~(
                F.lit(keep_first)
                & F.col("document.doc_id").eqNullSafe(F.col("first_id"))
            )
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )
    line_numbers = F.col("removed_lines")
    cleaned = F.when(line_numbers.isNull(), F.col("text")).otherwise(
        _remove_lines(F.col("text"), line_numbers)
    )
    return join_document_results(docs, removed_by_doc).withColumns(
        {
            "text": cleaned,
            "removed_lines": F.coalesce(line_numbers, F.array().cast("array<int>")),
        }
    )


def hash_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return ``document``, ``site_hash``, ``line_no`` and ``line_hash`` for each non-blank line."""
    line = F.btrim(F.col("line"), F.lit(_WHITE_SPACE))
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return (
        docs.select(document_key(), F.xxhash64(site).alias("site_hash"), "text")
        .select("document", "site_hash", exploded_lines)
        .filter(line != "")
        .select(
            "document", "site_hash", "line_no", F.unhex(F.md5(line)).alias("line_hash")
        )
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Find lines that appear on at least ``min_sites`` distinct sites.

    Returns ``line_hash``, ``first_id``, ``sites`` and ``is_exact``. Each task builds a HyperLogLog
    sketch of the sites for each line, and the sketches are merged in the shuffle, so a line on
    millions of sites costs one sketch per task. An exact distinct count is computed only for lines
    whose estimate is too close to the threshold, and these have few sites.
    """
    sketch = F.hll_sketch_agg("site_hash", sketch_bits)
    error_margin = min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    first_id = F.min("document.doc_id").alias("first_id")
    estimates = lines.groupBy("line_hash").agg(
        first_id, F.hll_sketch_estimate(sketch).alias("sites")
    )
    candidates = estimates.filter(F.col("sites") >= int(min_sites - error_margin))
    candidates = materialize(candidates, "spread", lines.count() // min_sites)
    is_above_margin = F.col("sites") > math.ceil(min_sites + error_margin)
    exact_counts = (
        salted_join(
            lines, candidates.filter(~is_above_margin), ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(
            first_id,
            F.count_distinct("site_hash").alias("sites"),
            F.lit(True).alias("is_exact"),
        )
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from ``text``, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    # Bind the split result to a lambda variable so that it is evaluated once, not once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
