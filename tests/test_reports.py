"""Tests for the three reports, using in-memory rows and file inputs."""

from __future__ import annotations

import itertools
import logging
from dataclasses import replace

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    make_customer,
    create_customers_df,
    create_df,
    to_decimal,
    make_order,
    create_orders_df,
)
from tillroll.plans.payroll import bonus
from tillroll.plans.sales import rankings
from tillroll.sources.files import CsvDialect
from tillroll.sources.layouts import EMPLOYEES


def test_returns_top_ten_totals_in_descending_order(spark):
    rows = [make_order(customer=n, price=100 * n) for n in range(1, 12)]
    rows += [make_order(customer=1, price=50), make_order(customer=12, price=50)]
    top_df = rankings.get_top_totals(
        rankings.customer_totals(create_orders_df(spark, rows))
    )
    assert [row.customer_id for row in top_df.collect()] == list(range(11, 1, -1))


def test_ranking_uses_existing_total_amount_column(spark):
    orders_df = spark.range(13).selectExpr(
        "id % 12 AS customer_id", "float(id) AS total_amount"
    )
    top_df = rankings.get_top_totals(rankings.customer_totals(orders_df))
    assert top_df.collect() == [(0, 12.0), *((n, float(n)) for n in range(11, 2, -1))]


def test_ranking_breaks_ties_by_lowest_id_with_nulls_last(spark):
    rows = [make_order(customer=n) for n in (None, 5, 3)] + [
        make_order(customer=1, price=None)
    ]
    top_df = rankings.get_top_totals(
        rankings.customer_totals(create_orders_df(spark, rows))
    )
    assert [row.customer_id for row in top_df.collect()] == [3, 5, None, 1]


def test_null_and_unmatched_customers_count_toward_top_n_limit(spark):
    rows = [
        make_order(customer=customer_id, price=price)
        for customer_id, price in [(None, 9), (8, 8), (1, 7), (2, 6)]
    ]
    customers_df = create_customers_df(
        spark, [make_customer(1, "Ana"), make_customer(1, "Anna"), make_customer(2)]
    )
    report_df = rankings.top_customers(
        create_orders_df(spark, rows), customers_df, count=3
    )
    assert_rows_equal(report_df, [(1, "Ana", None, 7), (1, "Anna", None, 7)])


@pytest.mark.parametrize(
    "code, amounts",
    [("101", [0, 0, "0.005", None, 0, 0]), (101, [1500, 0, "0.005", None, 0, 0])],
)
def test_leading_zeros_are_significant_only_for_string_bonus_codes(
    spark, code, amounts
):
    payroll = [
        (3000, "0101"),
        (7000, "0202"),
        ("0.01", "101"),
        (None, "101"),
        (5, None),
        (5, "A101"),
    ]
    rows = [
        (n, "Name", "Role", to_decimal(salary), raw_code)
        for n, (salary, raw_code) in enumerate(payroll)
    ]
    bonus_df = bonus.with_bonus(
        create_df(spark, rows, EMPLOYEES.schema), code, 0.5
    ).orderBy("employee_id")
    assert [row.bonus_amount for row in bonus_df.collect()] == [
        to_decimal(amount) for amount in amounts
    ]
