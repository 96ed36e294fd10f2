"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. For every bit, a logistic classifier on hashed byte
n-grams separates the languages with +1 from those with -1. Loss-weighted decoding (Escalera, Pujol
and Radeva, 2010) picks the codeword nearest to the classifiers' margins, weighting each bit by its
training accuracy for that language, so a few wrong bits don't change the prediction.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    pack_runs,
    rebatch_by_size,
    make_arrow_mapper,
    unpack_runs,
)
from tillroll.operators.joins import skew_join
from tillroll.operators.ranking import top_rows_per_group
from tillroll.workspace import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 14
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Knuth's multiplier for hashing 32-bit keys.
_HASH_MULTIPLIER = np.uint32(2654435761)
_WINDOW_BYTES = 1 << 18
_EXAMPLES_PER_TASK = 800
_EPOCHS = 4
_MIN_STEPS = 100
_STEP_ROWS = 64
_STEP_SIZE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codes`` (codewords) and ``trust`` (decoding weights) have one row per language, and
    ``weights`` has one row per n-gram bucket. All three have one column per bit.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert bit margins to language probabilities; the nearest codeword scores highest."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codes > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codes < 0)).T
        # Two codewords differ in about half of their bits, so twice the loss difference is the
        # mean margin on those bits.
        scores = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return scores / scores.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame, max_examples: int = 4000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling at most ``max_examples`` whole documents.

    The sample has an equal quota per language and is drawn by a hash of ``doc_id``, so the model
    doesn't depend on row order. Rows with no label or no letters are ignored, as are other columns,
    and duplicate texts count once. If no usable rows remain, the model has no languages.
    """
    examples = _sample_examples(labelled_docs, max_examples)
    languages, labels = np.unique(examples["lang"].to_pylist(), return_inverse=True)
    codes = generate_codewords(len(languages))
    buckets, offsets = unpack_runs(examples["buckets"], np.uint16)
    values, _ = unpack_runs(examples["values"], np.float16)

    def get_dense_profiles(rows: np.ndarray) -> np.ndarray:
        sizes = offsets[rows + 1] - offsets[rows]
        entries = expand_ranges(offsets[rows], sizes)
        dense = np.zeros((len(rows), _NUM_BUCKETS), np.float32)
        dense[np.repeat(np.arange(len(rows)), sizes), buckets[entries]] = values[
            entries
        ]
        return dense

    # Train all bit classifiers together with AdaGrad, which gives rare n-grams larger updates.
    weights = np.zeros((_NUM_BUCKETS, codes.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-6)
    rng = np.random.default_rng(0)
    for _ in range(
        max(_MIN_STEPS, _EPOCHS * len(labels) // _STEP_ROWS) if len(labels) else 0
    ):
        rows = rng.integers(len(labels), size=_STEP_ROWS)
        inputs = get_dense_profiles(rows)
        targets = codes[labels[rows]]
        gradient = inputs.T @ (
            targets * np.exp(-np.logaddexp(0, targets * (inputs @ weights)))
        )
        squared_grad_sum += gradient**2
        weights += _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)

    correct_counts = np.ones_like(codes)
    for start in range(0, len(labels), _STEP_ROWS):
        rows = np.arange(start, min(start + _STEP_ROWS, len(labels)))
        np.add.at(
            correct_counts,
            labels[rows],
            codes[labels[rows]] * (get_dense_profiles(rows) @ weights) > 0,
        )
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages.tolist()), codes, weights, decoding_weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag to ``docs``.

    Predictions use the full ``text`` and no other column. A prediction is ambiguous if its score
    exceeds the runner-up's by less than ``min_lead``; ties go to the language that sorts first.
    A text that is null or has no letters is labelled ``und`` with score 0 and flagged ambiguous, as
    is every text if the model has no languages. All rows, including duplicates, and all columns are
    preserved, except that columns with one of the three new names are replaced. Empty input gives
    an empty result. No shuffle is required.
    """
    prediction_schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    input_df = docs.drop(*prediction_schema.names)
    rows = input_df.select(F.struct("*").alias("row"))
    predict = make_arrow_mapper(_predict, model, min_lead)
    return rows.mapInArrow(
        predict, StructType(input_df.schema.fields + prediction_schema.fields)
    )


def generate_codewords(num_languages: int) -> np.ndarray:
    """Generate one codeword of +1 and -1 per language, with large pairwise Hamming distances.

    Up to six languages use an exhaustive code, with one bit per binary split. For more, the best of
    many random codes of ``10 * log2(num_languages)`` bits is chosen (Allwein, Schapire and Singer,
    2000).
    """
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 1))
        return (
            2 * (splits >> np.arange(num_languages)[:, None] & 1).astype(np.float32) - 1
        )
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_codes = np.tile(
        np.where(np.arange(num_languages) % 2, 1, -1)[:, None], num_bits
    ).astype(np.float32)
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(num_languages, 1)].max(),
    )


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per lowercased text: square roots of hashed byte 1- to 4-gram counts."""
    # Pad each text with spaces so that no n-gram spans two texts.
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    data, offsets = unpack_runs(
        pc.binary_join_element_wise(padding, lowercased, " ", ""), np.uint8
    )
    data = np.concatenate([data, np.frombuffer(padding.encode(), np.uint8)])

    counts = np.zeros(len(texts) * _NUM_BUCKETS, np.float32)
    for start in range(0, offsets[-1], _WINDOW_BYTES):
        stop = min(start + _WINDOW_BYTES, offsets[-1])
        row_starts = np.repeat(
            np.arange(len(texts)) * _NUM_BUCKETS, np.diff(offsets.clip(start, stop))
        )
        ngrams = np.zeros(stop - start, np.uint32)
        flat_indices = []
        for shift in range(_MAX_NGRAM_LENGTH):
            ngrams = ngrams << 8 | data[start + shift : stop + shift]
            flat_indices.append(
                row_starts + (ngrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS)
            )
        counts += np.bincount(
            np.concatenate(flat_indices), minlength=len(counts)
        ).astype(np.float32)
    totals = (_MAX_NGRAM_LENGTH * np.diff(offsets)).astype(np.float32)
    return np.sqrt(counts.reshape(len(texts), _NUM_BUCKETS) / totals[:, None])


def _rebatch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Limit batches to 64 rows, because each row expands to a dense profile."""
    return rebatch_by_size(batches, "text", _WINDOW_BYTES, _WINDOW_BYTES // 64)


def _sample_examples(labelled_docs: DataFrame, max_examples: int) -> pa.Table:
    """Return ``lang`` and the sparse profile of each sampled text, in a deterministic order."""
    valid_docs = labelled_docs.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    language_counts = materialize(valid_docs.groupBy("lang").count(), "languages")
    quota = max_examples // max(language_counts.count(), 1)
    if not quota:
        raise ValueError("max_examples must allow for one example of each language")
    # Downsample first so that only about twice the quota is shuffled.
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.col("count"))
    downsampled = skew_join(valid_docs, language_counts, ["lang"]).filter(
        sample_key < 2 * quota
    )
    deduplicated = downsampled.select("lang", "text").distinct()
    sample = top_rows_per_group(deduplicated, ["lang"], [F.xxhash64("text")], quota)
    # The sample occupies one partition per language. Repartition to avoid starting a Python task
    # for each empty partition.
    sparse_profiles = sample.repartition(
        math.ceil(max_examples / _EXAMPLES_PER_TASK)
    ).mapInArrow(
        make_arrow_mapper(_compute_sparse_profiles),
        "lang string, place int, buckets binary, values binary",
    )
    return sparse_profiles.toArrow().sort_by(
        [("lang", "ascending"), ("place", "ascending")]
    )


def _compute_sparse_profiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_texts(batches):
        profiles = compute_ngram_profiles(batch["text"])
        rows, buckets = np.nonzero(profiles)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=batch.num_rows))
        yield pa.record_batch(
            {
                "lang": batch["lang"],
                "place": batch["place"],
                "buckets": pack_runs(buckets.astype(np.uint16), offsets),
                "values": pack_runs(
                    profiles[rows, buckets].astype(np.float16), offsets
                ),
            }
        )


def _predict(
    model: LanguageModel, min_lead: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Two leading placeholders mean "undetermined" and ensure every row has at least two scores.
    labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
    for batch in _rebatch_texts(
        pa.RecordBatch.from_struct_array(nested["row"]) for nested in batches
    ):
        scores = np.zeros((batch.num_rows, len(labels)))
        if model.languages:
            scores[:, 2:] = model.decode(
                compute_ngram_profiles(batch["text"]) @ model.weights
            )
        has_letter = pc.match_substring_regex(batch["text"], _LETTER_PATTERN).fill_null(
            False
        )
        scores *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        yield (
            batch.append_column("lang_pred", labels.take(scores.argmax(axis=1)))
            .append_column("score", pa.array(best))
            .append_column(
                "ambiguous", pa.array((best - second_best < min_lead) | (best == 0))
            )
        )
