"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tillroll.llm import pii, queries, tables
from tillroll.llm.boosting import fit_boosted_trees
from tillroll.llm.pii_examples import generate_example_documents


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(generate_example_documents(spark))


def test_base_spans_match_regex_reference(spark, model):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "10.0.0.255",
        "1.2.3.256",
        "4111 1111 1111 1111",
        "0",
        "007",
    ]
    fragments += [
        "+1 (202) 555-0100",
        "+",
        " ",
        "-",
        "😀",
        "\n",
        "378282246310005",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)]
    result = pii.find_personal_data(create_documents_df(spark, enumerate(texts)), model)
    assert not uses_python_workers(result)
    for row in result.collect():
        assert [span[:3] for span in row.spans if span.is_base] == reference_spans(
            row.text
        ), row.text


def test_model_detects_additional_spans_by_format_and_context(spark, model):
    cases = {
        "ask jo.lee [at] post [dot] example now": "ask [EMAIL] now",
        "from 2001:db8::8a2e:370 twice": "from [IP] twice",
        "so (202) 555-0143 it is": "so [PHONE] it is",
        "please call 2025550143 soon": "please call [PHONE] soon",
        "typed 4111111111111112 in": "typed [CARD] in",
        "my card 4111 1111 1111 1111 09/31": "my card [CARD] 09/31",
        "😀 a@b.example, +1 (202) 555-0100!": "😀 [EMAIL], [PHONE]!",
        "+378282246310005": "[PHONE]",
    }
    non_pii_texts = [
        "your order 4111111111111112 left",
        "about 2025550143 grains of sand",
        "we met at 12:30:05 on 2024-01-15, version 4.0.",
        "it is available at docs.example today",
        'hash = "5f367f08b1a810c7777ad785b0be42018bfcbf49"',
    ]
    cases |= {text: text for text in non_pii_texts}
    result = pii.find_personal_data(create_documents_df(spark, enumerate(cases)), model)
    assert_rows_equal(
        result.select("text", pii.redact(F.col("text"), F.col("spans"))), cases.items()
    )


def test_accuracy_on_held_out_examples(spark, model):
    train_count = generate_example_documents(spark).count()
    held_out_df = generate_example_documents(spark, variants=16).filter(
        F.col("doc_id") >= train_count
    )
    rows = pii.find_personal_data(
        held_out_df.withColumnRenamed("spans", "truth"), model
    ).collect()
    is_correct = [
        [span[:3] for span in row.spans] == list(map(tuple, row.truth or []))
        for row in rows
    ]
    assert len(is_correct) > 1000 and np.mean(is_correct) > 0.95


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = (
        "a" * 300_000
        + " @ "
        + "1" * 300_000
        + " x "
        + "b." * 100_000
        + " é a@b.c" * 5000
    )
    rows = [(1, None), (2, ""), (None, "a@b.c"), (3, "a@b.c"), (3, "a@b.c"), (3, "no")]
    rows.append((4, long_text))
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "spans kind start document value"
    )
    assert_rows_equal(
        pii.find_personal_data(docs, model).select("doc_id", F.size("spans"), "kind"),
        [
            (row[0], count, "extra")
            for row, count in zip(rows, [0, 0, 1, 1, 1, 0, 5000])
        ],
    )
    assert pii.find_personal_data(create_documents_df(spark, []), model).collect() == []


def test_sample_corpus_counts_and_digests_match_reference(spark, data_dir):
    texts = dict(
        tables.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = reference_spans(texts[row.doc_id])
        serialized_spans = ["{}:{}:{}".format(*span) for span in base_spans]
        assert row[1:5] == tuple(
            [span[0] for span in base_spans].count(kind) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])


def test_calibrated_threshold_meets_target_precision_or_selects_nothing():
    labeled_scores = [(0.9, 1), (0.8, 1), (0.6, 0), (0.5, 1), (0.5, 1), (0.1, 0)]
    assert pii.calibrate_threshold(labeled_scores, 0.99) == pytest.approx(0.7)
    assert pii.calibrate_threshold(labeled_scores, 0.8) == pytest.approx(0.3)
    assert (
        pii.calibrate_threshold([(0.9, 0)], 0.5) > 1
        and pii.calibrate_threshold([], 0.5) > 1
    )


def test_boosted_trees_learn_feature_interaction(spark):
    features = np.random.default_rng(1).integers(10, size=(600, 2))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    probability_expr = fit_boosted_trees(features[:500], labels[:500], ["x", "y"])
    held_out_df = create_df(spark, features[500:].tolist(), "x long, y long")
    predictions = [
        row[0] > 0.5 for row in held_out_df.selectExpr(probability_expr).collect()
    ]
    assert predictions == labels[500:].tolist()
