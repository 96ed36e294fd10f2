"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce many overlapping candidate spans. Candidates that pass strict format
validation are base spans and are always kept. Boosted trees score the rest on format and context,
and a candidate is selected if it meets the threshold for its kind, calibrated on held-out labels.
The trees are applied as a SQL expression, so the corpus is processed without UDFs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.boosting import fit_boosted_trees
from tillroll.llm.pii_candidates import KINDS, find_candidate_spans, span_features
from tillroll.llm.rows import document_key, join_document_results
from tillroll.operators.frames import with_expensive_column
from tillroll.workspace import materialize

_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """A SQL expression for a span's PII probability, and the selection threshold for each kind."""

    probability: str
    thresholds: Mapping[str, float]


def fit_span_model(
    labelled_df: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Fit a model on ``doc_id``, ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_candidates`` candidates are sampled by hash. The trees are trained on three
    quarters of the documents. The rest are used to calibrate each kind's threshold, minimising
    errors subject to ``min_precision``; a kind that never reaches it keeps only its base spans.
    """
    features = span_features()
    labels_df = labelled_df.select(
        document_key(), F.inline("spans"), F.lit(True).alias("is_true")
    )
    join_keys = ["document", "kind", "start", "end"]
    sample_df = materialize(
        find_candidate_spans(labelled_df)
        .filter(~F.col("is_base"))
        .join(labels_df.select(*join_keys, "is_true").distinct(), join_keys, "left")
        .orderBy(F.xxhash64(*join_keys, "generator"))
        .limit(max_candidates)
        .select(
            "kind",
            (F.pmod(F.xxhash64("document"), F.lit(4)) == 0).alias("held_out"),
            F.isnotnull("is_true").cast("int").alias("label"),
            *(feature.alias(name) for name, feature in features.items()),
        ),
        "candidates",
    )
    rows = sorted(sample_df.filter("NOT held_out").select("label", *features).collect())
    train_data = np.array(rows, np.int64).reshape(len(rows), len(features) + 1)
    probability_sql = fit_boosted_trees(
        train_data[:, 1:], train_data[:, 0], list(features)
    )

    scored = (
        sample_df.filter("held_out")
        .select("kind", F.expr(probability_sql), "label")
        .collect()
    )
    thresholds = {
        kind: calibrate_threshold(
            [row[1:] for row in scored if row.kind == kind], min_precision
        )
        for kind in KINDS
    }
    return SpanModel(probability_sql, thresholds)


def calibrate_threshold(scored: list[tuple[float, int]], min_precision: float) -> float:
    """Return the threshold that minimises errors subject to ``min_precision``.

    ``scored`` contains ``(probability, label)`` pairs.
    """
    if not scored:
        return _UNREACHABLE_THRESHOLD
    probabilities, labels = np.array(scored).T
    negated_probs, bins = np.unique(-probabilities, return_inverse=True)
    predicted_pos = np.bincount(bins).cumsum()
    true_pos = np.bincount(bins, labels).cumsum()
    gains = np.where(
        true_pos >= min_precision * predicted_pos, 2 * true_pos - predicted_pos, 0
    )
    if gains.max() <= 0:
        return _UNREACHABLE_THRESHOLD
    descending_probs = np.append(-negated_probs, 0)
    return float(descending_probs[gains.argmax() : gains.argmax() + 2].mean())


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` array of detected PII to ``docs``.

    Each span has ``kind``, ``start``, ``end``, ``is_base`` and ``probability``. Offsets are
    zero-based code points, end-exclusive. Spans are sorted by start, then in ``KINDS`` order. Base
    spans may overlap each other; a model-selected span is dropped if it is contained in another
    span or contains a base span. Texts are never truncated, and null or empty texts have no spans.

    All rows and columns are preserved, including null ids and duplicate rows, but an existing
    ``spans`` column is replaced. Empty input returns an empty DataFrame.
    """
    features_df = find_candidate_spans(docs).withColumns(span_features())
    scored_df = with_expensive_column(
        features_df, "probability", F.expr(model.probability)
    )
    threshold = F.coalesce(
        *(
            F.when(F.col("kind") == kind, cutoff)
            for kind, cutoff in model.thresholds.items()
        )
    )
    selected_df = scored_df.filter(
        F.col("is_base") | (F.col("probability") >= threshold)
    )

    # Both passes use cumulative window frames, which keeps them linear in the number of spans.
    window = Window.partitionBy("document")
    base_end = F.min(F.when(F.col("is_base"), F.col("end"))).over(
        window.orderBy(F.desc("start"))
    )
    widest_first = window.orderBy(
        "start", F.desc("end"), F.desc("probability"), "generator"
    )
    max_prev_end = F.max("end").over(
        widest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    for is_redundant in (base_end <= F.col("end"), max_prev_end >= F.col("end")):
        flagged_df = selected_df.withColumn(
            "is_surplus", F.coalesce(is_redundant, F.lit(False))
        )
        selected_df = flagged_df.filter("is_base OR NOT is_surplus")

    span = F.struct("kind", "start", "end", "is_base", "probability").alias("span")
    kind_order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = F.sort_array(F.collect_list(F.struct("start", kind_order, span)))["span"]
    result = join_document_results(
        docs, selected_df.groupBy("document").agg(spans.alias("spans"))
    )
    return result.withColumn("spans", F.coalesce("spans", F.array()))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        appended = F.concat(
            acc["text"], gap_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        return F.struct(
            F.when(span["start"] < acc["end"], acc["text"])
            .otherwise(appended)
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial_value = F.struct(
        F.lit("").alias("text"), F.lit(0).cast("long").alias("end")
    )
    return F.aggregate(spans, initial_value, redact_span, append_remaining_text)
