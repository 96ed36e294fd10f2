"""Schemas and readers for the Parquet tables in a data directory.

Four tables hold ingested data that is typed but not cleaned. ``file_month`` is the first day of
the month of a row's source delivery. The other five hold raw data awaiting ingestion: text files
with one row per line, and gzip uploads with one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructType

from tillroll.sources import layouts

ORDERS_SCHEMA = layouts.ORDERS.schema.add("file_month", DateType())
PAYMENTS_SCHEMA = layouts.PAYMENTS.schema.add("file_month", DateType())
CUSTOMERS_SCHEMA = layouts.CUSTOMERS.schema
COUNTER_CUSTOMERS_SCHEMA = CUSTOMERS_SCHEMA[:5]
LINES_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line", StringType())
)
ARCHIVES_SCHEMA = (
    StructType().add("file_name", StringType()).add("content", BinaryType())
)

SCHEMAS = {
    "shop_orders": ORDERS_SCHEMA,
    "shop_payments": PAYMENTS_SCHEMA,
    "shop_customers": CUSTOMERS_SCHEMA,
    "counter_customers": COUNTER_CUSTOMERS_SCHEMA,
    "order_csv_lines": LINES_SCHEMA,
    "payment_json_lines": LINES_SCHEMA,
    "customer_json_lines": LINES_SCHEMA,
    "employee_csv_lines": LINES_SCHEMA,
    "order_archives": ARCHIVES_SCHEMA,
}

LINE_LAYOUTS = {
    "order_csv_lines": layouts.ORDERS,
    "payment_json_lines": layouts.PAYMENTS,
    "customer_json_lines": layouts.CUSTOMERS,
    "employee_csv_lines": layouts.EMPLOYEES,
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders. Each order is for a single product."""
    return read(spark, data_dir, "shop_orders")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payment attempts. An order may have zero or more."""
    return read(spark, data_dir, "shop_payments")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer accounts, whose ids may be null or duplicated."""
    return read(spark, data_dir, "shop_customers")


def counter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accounts entered manually at store counters, which use a separate id range."""
    return read(spark, data_dir, "counter_customers")


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of order CSV files."""
    return read(spark, data_dir, "order_csv_lines")


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of payment JSON files."""
    return read(spark, data_dir, "payment_json_lines")


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the latest customer JSON export."""
    return read(spark, data_dir, "customer_json_lines")


def employee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of payroll CSV files."""
    return read(spark, data_dir, "employee_csv_lines")


def order_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary content of the gzip order uploads expected from stores."""
    return read(spark, data_dir, "order_archives")
