"""Tests for each corpus pipeline stage, using a corpus with injected data quality issues."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    split_into_words,
)
from tillroll.workspace import materialize

BOILERPLATE_LINE = "kaki toto mama"


@pytest.fixture(scope="module")
def outputs(spark):
    rng, rows = random.Random(1), []
    for n in range(60):
        lang = ("aa", "bb", "cc")[n % 3]
        text = generate_text(rng, 100, lang) + f"\n{BOILERPLATE_LINE}" * (n < 12)
        rows.append((n, text, lang, f"site{n % 6}"))
    rows += [(100, None), (101, ""), (102, "1234 ..."), (103, BOILERPLATE_LINE)]
    rows += [(104, *rows[30][1:]), (105, rows[33][1] + " ra", "aa", None)]
    rows += [
        (106, generate_text(rng, 30_000), None, None),
        (None, generate_text(rng, 50)),
        rows[40],
    ]

    docs = create_documents_df(spark, rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = add_conflicting_columns(
            docs, "score ambiguous removed_lines component_id taken ids"
        )
        docs = materialize(stage(spark, input_df, ""), name)
        assert name == "packing" or docs.dtypes == create_documents_df(spark, []).dtypes
        outputs[name] = docs.collect()
    return outputs


def ids(rows) -> set:
    return {row.doc_id for row in rows}


def test_drops_documents_without_identified_language(outputs):
    assert ids(outputs["language_id"]) == {*range(60), 103, 104, 105, 106, None}


def test_keeps_boilerplate_line_only_in_first_document(outputs):
    rows = outputs["line_dedup"]
    assert ids(outputs["language_id"]) - ids(rows) == {103}
    assert [row.doc_id for row in rows if BOILERPLATE_LINE in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_removes_near_duplicates(outputs):
    assert ids(outputs["line_dedup"]) - ids(outputs["ngram_jaccard_join"]) == {104, 105}


def test_source_mixing_upsamples_whole_documents(outputs):
    input_counts = Counter(outputs["ngram_jaccard_join"])
    output_counts = Counter(outputs["source_mixing"])
    # All small sources hit their upsampling cap, leaving the long document fewer than 1.5 epochs.
    assert output_counts == {
        row: n * (1 if row.doc_id == 106 else 2) for row, n in input_counts.items()
    }


def test_every_mixed_document_is_packed(outputs):
    doc_counts = Counter(row.doc_id for row in outputs["source_mixing"])
    pieces = outputs["packing"]
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == doc_counts
    assert sum(piece.length for piece in pieces) > sum(
        len(split_into_words(row.text)) for row in outputs["source_mixing"]
    )


def test_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
