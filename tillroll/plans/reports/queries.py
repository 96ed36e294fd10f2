"""Report jobs over a directory of tables, which are first exported to their source formats."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.plans.catalog import query
from tillroll.plans.sales.rankings import top_customers
from tillroll.sources import tables
from tillroll.sources.layouts import CUSTOMERS, ORDERS, PAYMENTS
from tillroll.sources.records import parse_table
from tillroll.sources.sinks import EXPORT_DIALECT, export_files
from tillroll.workspace import scratch_path, scratch_scope

_STORED_TABLES = {
    "orders": (tables.orders, ORDERS),
    "customers": (tables.customers, CUSTOMERS),
    "payments": (tables.payments, PAYMENTS),
}


def export_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, str]:
    """Export stored tables to their source formats concurrently and return the paths by name."""
    paths = {name: scratch_path(spark, name) for name in table_names}

    def export_table(name: str) -> None:
        read_table, layout = _STORED_TABLES[name]
        export_files(read_table(spark, data_dir), layout, paths[name])

    # Each thread gets its own copy of the caller's job group and other local properties.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(export_table), name)
            for name in table_names
        ]
    for future in futures:
        future.result()
    return paths


@query
def report_top_customers_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers from the raw input, parsing malformed values as nulls."""
    return top_customers(
        parse_table(tables.order_lines(spark, data_dir), ORDERS),
        parse_table(tables.customer_lines(spark, data_dir), CUSTOMERS),
    )
