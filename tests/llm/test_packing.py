"""Tests for sequence packing: exactly-once token coverage, utilization and cost balancing."""

from __future__ import annotations

import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, add_conflicting_columns
from tillroll.llm import packing, queries, tables, tokenizing
from tillroll.llm.tokenizing import Encoder, Vocabulary

WORD_VOCABULARY = Vocabulary.load("word_bpe_49k.json", end_id=1, word_based=True)
BYTE_VOCABULARY = Vocabulary.load("byte_bpe_50k.json", end_id=50256)
REFERENCE_TOKENIZERS = {
    vocabulary: Tokenizer.from_str(vocabulary.definition)
    for vocabulary in (WORD_VOCABULARY, BYTE_VOCABULARY)
}
ENCODERS = {vocabulary: Encoder(vocabulary) for vocabulary in REFERENCE_TOKENIZERS}
# Trigger Arrow's lazy pandas import now so it does not count against the Hypothesis deadline.
pa.array([""])

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "́",
    "'s",
    "'",
    "It",
    "ΑΣ",
    "İ",
    "42",
    ".",
    ",",
    "!",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "word", "é", "漢字", "😀"]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
)


def reference_token_ids(
    text: str | None, vocabulary: Vocabulary = WORD_VOCABULARY
) -> list[int]:
    return [
        *REFERENCE_TOKENIZERS[vocabulary]
        .encode(text or "", add_special_tokens=False)
        .ids,
        vocabulary.end_id,
    ]


def get_sequence_lengths(pieces) -> list[int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("vocabulary", REFERENCE_TOKENIZERS, ids=["words", "bytes"])
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=30))
def test_batch_encoding_matches_per_text_encoding(vocabulary, texts):
    ids, offsets = ENCODERS[vocabulary].encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(text, vocabulary) for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("text", ["İ.", "ALİ, gel!", "\u0958.", "\ufb2a!", "café."])
def test_punctuation_stays_attached_when_normalization_adds_combining_mark(text):
    ids, _ = ENCODERS[WORD_VOCABULARY].encode(pa.array([text]))
    assert ids.tolist() == reference_token_ids(text)


@pytest.mark.parametrize("known_bytes", [0, 200_000, 16 << 20])
def test_word_cache_preserves_token_ids_and_respects_size_limit(
    monkeypatch, known_bytes
):
    monkeypatch.setattr(tokenizing, "_KNOWN_BYTES", known_bytes)
    rng = random.Random(1)
    encoder = Encoder(WORD_VOCABULARY)
    letters = [*filter(str.isalpha, map(chr, range(0x500))), *string.ascii_letters * 10]
    words = [
        "".join(
            rng.choices(letters, k=1 + n % 4) + rng.choices(string.punctuation, k=n % 3)
        )
        for n in range(20_000)
    ]
    for _ in range(8):
        text = " ".join(rng.choices(words, k=4000))
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(text)
    assert encoder._known.nbytes + encoder._known_ids.nbytes <= known_bytes


def test_packs_entire_sample_corpus_with_high_utilization(spark, data_dir):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    token_ids_by_doc = {
        row.doc_id: reference_token_ids(row.text)
        for row in tables.read_documents(spark, data_dir).collect()
    }
    packed_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = token_ids_by_doc[piece.doc_id]
        expected_ids = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_handles_edge_case_rows_across_pools_and_partitions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 99_999),
    ]
    rows += [(n, "some words " * n) for n in range(5, 60)]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "part ids start length"
    ).repartition(3)
    pieces = packing.pack_documents(
        docs, WORD_VOCABULARY, capacity=100, pool_bytes=4000
    ).collect()
    assert max(get_sequence_lengths(pieces)) == 100
    token_counts = Counter(
        (row.doc_id, token_id)
        for row in pieces
        for token_id in np.frombuffer(row.ids, "<u4")
    )
    assert token_counts == Counter(
        (doc_id, token_id)
        for doc_id, text in rows
        for token_id in reference_token_ids(text)
    )
    assert (
        packing.pack_documents(
            create_documents_df(spark, []), WORD_VOCABULARY
        ).collect()
        == []
    )


@pytest.mark.parametrize("last, padding", [("", []), ("c", [7] * 5)])
def test_pads_sequences_unless_length_is_power_of_two(spark, last, padding):
    docs = create_documents_df(spark, [(1, last), (2, "a b")]).coalesce(1)
    pieces = packing.pack_documents(docs, WORD_VOCABULARY, capacity=10)
    (row,) = packing.assemble_sequences(pieces, capacity=10, pad_id=7).collect()
    assert (
        np.frombuffer(row.ids, "<u4").tolist()
        == reference_token_ids("a b") + reference_token_ids(last) + padding
    )
    assert row.offsets == [0, 3]


def test_assigns_piece_to_lowest_cost_sequence_not_shortest():
    # With pieces [6] and [4, 3], the first sequence is shorter but the second costs less (32 vs 42).
    pieces = packing.assign_pieces(
        np.array([2, 6, 3, 4]), capacity=10, attention_weight=1
    )
    assert pieces[:, 3:].tolist() == [[1, 7], [0, 0], [1, 4], [1, 0]]


def test_cost_variance_is_lower_than_sequential_packing():
    lengths = np.random.default_rng(1).lognormal(5, 0.8, 3000).astype(int).clip(1, 1200)
    _, _, piece_lengths, sequence_ids, _ = packing.assign_pieces(
        lengths, 2048, 1 / 1024
    ).T
    boundaries = np.union1d(lengths.cumsum(), np.arange(0, lengths.sum(), 2048))
    sequential_costs = np.bincount(boundaries[:-1] // 2048, np.diff(boundaries) ** 2)
    assert sequence_ids.max() + 1 == len(sequential_costs) and len(
        piece_lengths
    ) < 1.1 * len(lengths)
    assert (
        np.bincount(sequence_ids, piece_lengths**2).std()
        < 0.85 * sequential_costs.std()
    )
