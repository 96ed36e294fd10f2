"""Tests that compare SQL-expressible corpus queries with reference results from DuckDB."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tillroll.llm import queries

SQL_BY_QUERY = {
    queries.documents_without_boilerplate: queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.highest_inner_products: queries.HIGHEST_INNER_PRODUCTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
