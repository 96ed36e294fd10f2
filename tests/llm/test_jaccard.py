"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    split_into_words,
)
from tests.support import assert_rows_equal
from tillroll.llm import jaccard, queries, tables
from tillroll.llm.batches import lengths_to_offsets
from tillroll.llm.incidence import CsrBlock, count_overlaps, build_shingle_block
from tillroll.llm.jaccard import drop_near_duplicates, jaccard_join
from tillroll.session import session_options


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_into_words(text)]
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_jaccard_join(rows, width: int, threshold: str) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    neighbors = {doc_id: [] for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    component_ids = {}
    for root in sorted(shingles):
        queue = [root]
        for doc_id in queue:
            if doc_id not in component_ids:
                component_ids[doc_id] = root
                queue += neighbors[doc_id]
    return [
        (n, len(shingles[n]), component_ids[n], len(neighbors[n])) for n in shingles
    ]


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate near-duplicates, a chain of edits, exact duplicates and texts sharing a passage."""
    rng = random.Random(seed)

    def apply_random_edit(text: str) -> str:
        words, position = text.split(), rng.randrange(50)
        words[position : position + rng.randint(0, 3)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
        return " ".join(words)

    base_text = generate_text(rng, 67)
    shared_passage = generate_text(rng, 50)
    texts = [apply_random_edit(base_text) for _ in range(120)] + [
        base_text.upper()
    ] * 20
    texts += itertools.accumulate(
        range(30),
        lambda text, _: apply_random_edit(text),
        initial=generate_text(rng, 130),
    )
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(0, 25))}" for _ in range(60)
    ]
    texts += [generate_text(rng, rng.randint(1, 40)) for _ in range(40)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def brute_force_components(rows, width: int, threshold: str) -> list[tuple]:
    return [row[:3] for row in brute_force_jaccard_join(rows, width, threshold)]


@pytest.mark.parametrize(
    "width, threshold, part_rows", [(4, "0.85", 6), (3, "0.9", 16)]
)
def test_components_match_brute_force(spark, width, threshold, part_rows):
    rows = generate_near_duplicates(seed=width)
    docs = create_documents_df(spark, rows).repartition(3)
    result = jaccard_join(docs, width, float(threshold), part_rows=part_rows)
    assert_rows_equal(result, brute_force_components(rows, width, threshold))


def test_components_are_complete_when_edges_are_merged_in_separate_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_MERGED_EDGES", 10)
    rows = generate_near_duplicates(seed=2)
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            jaccard_join(create_documents_df(spark, rows), part_rows=8),
            brute_force_components(rows, 5, "0.8"),
        )


def test_link_counts_match_brute_force(spark):
    rows = generate_near_duplicates(seed=1)
    result = jaccard_join(
        create_documents_df(spark, rows), count_links=True, part_rows=16
    )
    assert_rows_equal(result, brute_force_jaccard_join(rows, 5, "0.8"))


@pytest.mark.parametrize(
    "own_words, groups",
    [("1", 1), ("10", 30_000), ("if(id = 777, 0, 10)", 1)],
    ids=["all linked", "none linked", "linked through one"],
)
def test_join_scales_linearly_with_dominant_shared_passage(
    spark, monkeypatch, own_words, groups
):
    tile_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(rows, assignments, *args):
        hubs = assignments.select("hub", "parts", "lead_parts").distinct().collect()
        tile_counts.extend(hub.parts * hub.lead_parts for hub in hubs)
        return original_multiply(rows, assignments, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    suffix_expr = (
        f"transform(array_repeat(id, {own_words}), (word, n) -> word || '-' || n)"
    )
    text_expr = (
        f"concat_ws(' ', '{generate_text(random.Random(1), 60)}', {suffix_expr})"
    )
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    assert (
        jaccard_join(docs, part_rows=100).select("component_id").distinct().count()
        == groups
    )
    assert sum(tile_counts) <= 300


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = tables.read_documents(spark, data_dir).select("doc_id", "text").collect()
    assert_rows_equal(
        queries.near_duplicate_components(spark, data_dir),
        brute_force_jaccard_join(rows, 4, "0.85"),
    )


def test_handles_threshold_ties_edge_case_rows_and_conflicting_columns(spark):
    def make_numbered_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (6, "É"),
        (7, "é"),
    ]
    # A similarity of 17/20 is exactly at the 0.85 threshold, while 16/19 is just below it.
    rows += [(8, make_numbered_text("t", 20)), (9, make_numbered_text("t", 23))]
    rows += [(10, make_numbered_text("u", 19)), (11, make_numbered_text("u", 22))]
    rows += [
        (2**63 - 1, make_numbered_text("v", 300_000)),
        (-(2**63), make_numbered_text("v", 290_000)),
    ]
    docs = create_documents_df(
        spark, [*rows, (8, rows[7][1]), (9, "less"), (None, "a b")]
    )
    result = jaccard_join(
        add_conflicting_columns(docs, "size node block component_id"), 4, 0.85
    ).collect()
    assert_rows_equal(result, brute_force_components(rows, 4, "0.85"))
    assert {row.doc_id for row in result if row.doc_id != row.component_id} == {
        5,
        9,
        2**63 - 1,
    }


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@given(
    st.lists(st.none() | st.text("aAbé \n\x0b\x1c\xa0"), min_size=1), st.integers(1, 4)
)
def test_hashed_shingle_overlaps_match_set_intersections(texts, width):
    block = build_shingle_block(pa.array(texts, pa.string()), width)
    shingles = [get_shingles(text, width) for text in texts]
    assert count_overlaps(block, block).tolist() == [
        [len(a & b) for b in shingles] for a in shingles
    ]


def test_overlap_counts_include_sparse_and_dense_columns():
    rng = np.random.default_rng(1)
    matrix = (rng.random((90, 6000)) < rng.random(6000)).astype(float)
    block = CsrBlock(
        np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1).astype(int))
    )
    counts = count_overlaps(block.take(np.arange(30)), block.take(np.arange(30, 90)))
    assert (counts == matrix[:30] @ matrix[30:].T).all()
