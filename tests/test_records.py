"""Tests for parsing lines into typed records. The malformed lines are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests import plain_parsing
from tests.support import ORDER_HEADER, at, create_df, create_lines_df, to_decimal
from tillroll.functions.text import is_valid_email
from tillroll.sources import records, tables
from tillroll.sources.layouts import CUSTOMERS, EMPLOYEES, ORDERS, PAYMENTS

CSV_FIELDS = [
    *["", '""', " ", "x", '"a;b,c"', '"a ""b"""', '""""', "a\\", "é𝒜", "null", "1\t"],
    *[
        "1",
        "+007",
        "-0",
        " 1",
        "1 ",
        '"12"',
        "１",
        "1_0",
        "1L",
        str(2**63 - 1),
        str(2**63),
    ],
    *[
        str(-(2**63)),
        "0" * 30,
        "1.5",
        "-1.50",
        "1.",
        ".5",
        '"1,5"',
        "9" * 16 + ".99",
        "9" * 17,
    ],
    *[
        "2024-02-29T23:59:59",
        "2025-02-29T00:00:00",
        "2025-03-09T02:30:00.000001",
        "2025-03-09",
    ],
    *[
        "2025-03-09T25:00:00",
        "2025-03-09T10:00:60",
        "1582-10-10T00:00:00",
        "0000-01-01T00:00:00",
    ],
]
JSON_VALUES = [
    *[
        "null",
        "true",
        "false",
        '""',
        '"x"',
        '"null"',
        '"true"',
        '"12"',
        r'"\u00e9\ud835\udc9c\n"',
    ],
    *["0", "12", "-7", "12.0", "1.5", "1.50", "-0.05"],
    *[str(2**63 - 1), str(2**63), "9" * 16 + ".99"],
    *[
        "1" + "0" * 45,
        '"1990-02-28"',
        '"1990-02-30"',
        '"2025-03-09T02:30:00.5"',
        "19900228",
    ],
    *[
        "[]",
        '["a", null, 5]',
        '["a", false]',
        "[[]]",
        "{}",
        '{"a": 1.25, "A": null}',
        '{"a": "1"}',
    ],
    *[
        '{"fraude": true, "score": 1}',
        '{"fraude": 1, "score": 0.25}',
        '{"score": {"id": 3}}',
    ],
]


def collect_parsed_rows(spark, lines, layout) -> list[tuple]:
    parsed_df = records.parse_records(
        create_lines_df(spark, {"file": [None, *lines]}), layout
    )
    parsed_df = parsed_df.orderBy("line_no").select(*layout.names, F.isnotnull("fault"))
    return [tuple(row) for row in parsed_df.collect()]


@pytest.mark.parametrize("layout", [ORDERS, EMPLOYEES], ids=["orders", "employees"])
def test_csv_parsing_matches_reference_parser(spark, layout):
    rng = random.Random(3)
    num_fields = len(layout.fields)
    single_value_rows = [
        [text if position == target_position else "" for position in range(num_fields)]
        for text in CSV_FIELDS
        for target_position in range(num_fields)
    ]
    random_rows = [
        rng.choices(CSV_FIELDS, k=count)
        for count in [2, num_fields, num_fields, num_fields + 1] * 125
    ]
    lines = [
        layout.separator.join(fields) for fields in single_value_rows + random_rows
    ]
    assert collect_parsed_rows(spark, lines, layout) == [
        plain_parsing.csv_record(x, layout) for x in lines
    ]


@pytest.mark.parametrize("layout", [CUSTOMERS, PAYMENTS], ids=["customers", "payments"])
def test_json_parsing_matches_reference_parser(spark, layout):
    rng = random.Random(4)
    keys = [*layout.source_names, layout.source_names[0].upper(), "other"]
    lines = [f'{{"{key}": {value}}}' for key in keys for value in JSON_VALUES]
    for _ in range(300):
        members = (f'"{key}": {rng.choice(JSON_VALUES)}' for key in rng.sample(keys, 4))
        line = f"{{{', '.join(members)}}}"
        truncated = line[: rng.randrange(1, len(line))]
        with_trailing_chars = line + rng.choice([*"x] ", ",1"])
        lines += [line, truncated, with_trailing_chars]
    assert collect_parsed_rows(spark, lines, layout) == [
        plain_parsing.json_record(x, layout) for x in lines
    ]


@pytest.mark.parametrize("name", tables.LINE_LAYOUTS)
def test_sample_data_parsing_matches_reference_parser(spark, data_dir, name):
    layout = tables.LINE_LAYOUTS[name]
    reference_parser = (
        plain_parsing.csv_record if layout.is_csv else plain_parsing.json_record
    )
    parsed_df = records.parse_records(tables.read(spark, data_dir, name), layout)
    for line, *values in parsed_df.select(
        "line", *layout.names, F.isnotnull("fault")
    ).collect():
        assert tuple(values) == reference_parser(line, layout)


def test_long_quoted_field_is_not_truncated(spark):
    product = 'a";' * 200_000
    line = (
        f'o1;"{product.replace(chr(34), chr(34) * 2)}";1.5;2;2025-01-01T00:00:00;AA;3'
    )
    expected = (
        "o1",
        product,
        to_decimal("1.5"),
        2,
        at("2025-01-01T00:00:00"),
        "AA",
        3,
        False,
    )
    assert collect_parsed_rows(spark, [line], ORDERS) == [expected]


def test_only_first_csv_line_is_treated_as_header(spark):
    lines_df = create_lines_df(
        spark, {"a": [ORDER_HEADER, "", "  ", "\t", ORDER_HEADER]}
    )
    assert sorted(
        row.line_no for row in records.parse_records(lines_df, ORDERS).collect()
    ) == [4, 5]


def test_email_validation(spark):
    valid = [
        "a@b.c",
        "É@b.c",
        "a@...",
        "a@.b.c",
        "a@b.c.",
        "a\u00a0b@c.d",
        "a@" + "b.c" * 50_000,
    ]
    invalid = [
        None,
        "",
        "a.b",
        "@b.c",
        "a@b",
        "a@.b",
        "a@b.",
        "a@..",
        "a@b@c.d",
        "a@b.c@",
    ]
    invalid += [f"a@b.c{space}" for space in " \t\n\v\f\r"] + [
        " a@b.c",
        "a@" + "." * 50_000 + " ",
    ]
    emails_df = create_df(spark, [(text,) for text in valid + invalid], "email string")
    actual = dict(emails_df.select("email", is_valid_email("email")).collect())
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
