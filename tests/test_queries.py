"""Test every named query on empty tables, and against DuckDB if it has a SQL equivalent."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward_shop
from tests.support import CLUSTER_PLANNER_CONF, assert_matches_sql
from tillroll.plans.catalog import all_queries, equivalent_sql
from tillroll.session import clone_session

QUERIES = all_queries()
CASES = [
    (shop, name)
    for name, query in QUERIES.items()
    for shop in (["sample", "awkward", "empty"] if equivalent_sql(query) else ["empty"])
]
EMPTY_INPUT_ROW_COUNTS = {
    "audit_inference_loss": 3,
    "audit_key_integrity": 4,
    "load_with_caller_schema": 15,
    "profile_tables": 23,
    "row_count": 3,
}


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, tmp_path_factory):
    """Run the selected cases concurrently, since a single small query leaves cores idle."""
    edge_case_dir = awkward_shop.write_tables(
        tmp_path_factory.mktemp("awkward"), seed=1
    )
    datasets = {
        "sample": (spark, data_dir),
        "awkward": (clone_session(spark, CLUSTER_PLANNER_CONF), edge_case_dir),
        "empty": (
            spark,
            awkward_shop.write_tables(tmp_path_factory.mktemp("empty"), seed=None),
        ),
    }

    def check_query(shop: str, name: str) -> None:
        session, dataset_dir = datasets[shop]
        result_df = QUERIES[name](session, dataset_dir)
        if shop == "empty":
            assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        else:
            assert_matches_sql(result_df, equivalent_sql(QUERIES[name]), dataset_dir)

    selected = (test for test in request.session.items if test.module is request.module)
    cases = [
        (test.callspec.params["shop"], test.callspec.params["name"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop, name", CASES)
def test_query(checks, shop, name):
    checks[shop, name].result()
