"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan
from tillroll.operators.ranking import top_rows_per_group
from tillroll.plans.catalog import all_queries
from tillroll.session import session_options
from tillroll.sources import records, tables

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, data_dir):
    def get_query_plan(name: str) -> str:
        with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_executed_plan(QUERIES[name](spark, data_dir))

    return get_query_plan


def test_top_customers_avoids_global_sort_and_prunes_columns(plan_of):
    plan = plan_of("top_customers")
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan
    assert "struct<unit_price:decimal(18,2),quantity:bigint,customer_id:bigint>" in plan


def test_top_rows_per_group_uses_partial_window_group_limit(spark, data_dir):
    top_df = top_rows_per_group(
        tables.orders(spark, data_dir), ["state"], [F.desc("quantity")], 10
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(top_df))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "approx_rolling_buyers",
        "customer_abc_classes",
        "fraud_score_thresholds",
        "order_velocity",
        "payment_delay_percentiles",
        "products_bought_together",
        "rank_customer_totals",
    ],
)
def test_plan_avoids_single_partition_cross_join_and_python_udfs(plan_of, name):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan_of(name)
    )


@pytest.mark.parametrize("name", tables.LINE_LAYOUTS)
def test_parser_codegen_stays_below_jit_method_size_limit(spark, data_dir, name):
    explain_output = io.StringIO()
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        lines_df = tables.read(spark, data_dir, name)
        parsed_df = records.parse_records(lines_df, tables.LINE_LAYOUTS[name])
        with contextlib.redirect_stdout(explain_output):
            parsed_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue())))
        < 8000
    )
