"""Named ingestion queries over a data directory, and write/read round trips for each file format.

Queries write to the scratch directory and return the written data, with nested columns flattened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import order_total, sum_or_zero
from tillroll.operators.frames import union_all
from tillroll.plans.catalog import query
from tillroll.plans.customers.flattening import (
    flatten_customers,
    flatten_inferred_customers,
    portfolio_total,
)
from tillroll.plans.ingest import custom, repairs
from tillroll.plans.sales.rankings import join_customers, customer_totals
from tillroll.sources import files, records, tables
from tillroll.sources.layouts import CUSTOMERS, EMPLOYEES, ORDERS, PAYMENTS
from tillroll.sources.sinks import EXPORT_DIALECT, export_to_scratch, overwrite_parquet
from tillroll.workspace import scratch_path

# Alternatives to the declared schemas, such as another team might use to read the same files.
_CUSTOM_SCHEMAS = {
    "order_csv_lines": (
        "order_id string, product string, unit_price float, quantity bigint, created_at timestamp,"
        " state string, customer_id bigint"
    ),
    "employee_csv_lines": (
        "employee_id int, name string, role string, salary double, bonus_code string"
    ),
    "payment_json_lines": (
        "valor_pagamento decimal(7,3), data_processamento timestamp, parcelas int"
    ),
}


def _flatten_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        *(
            "fraud_check.*" if name == "fraud_check" else name
            for name in payments.columns
        )
    )


@query
def repair_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined order record with its repaired values or its failure reason."""
    output_dir = scratch_path(spark, "repairs")
    repaired, quarantined = repairs.repair_orders(
        tables.order_lines(spark, data_dir),
        f"{output_dir}/table",
        f"{output_dir}/quarantine",
    )
    combined = union_all(
        [repaired.withColumn("outcome", F.lit("repaired")), quarantined]
    )
    return combined.select("file_name", "line_no", "outcome", *ORDERS.names)


@query
def load_with_caller_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three sources with caller-supplied schemas and return control totals per column."""

    def load_control_totals(name: str, schema: str) -> DataFrame:
        lines = tables.read(spark, data_dir, name)
        separator = tables.LINE_LAYOUTS[name].separator
        table = custom.load_with_schema(
            lines, schema, scratch_path(spark, name), separator
        )
        return custom.control_totals(table).select(
            F.lit(name).alias("source_table"), "*"
        )

    return union_all(
        load_control_totals(name, schema) for name, schema in _CUSTOM_SCHEMAS.items()
    )


@query
def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer export into a table, preserving its array and map columns."""
    customers = records.parse_table(tables.customer_lines(spark, data_dir), CUSTOMERS)
    return flatten_customers(
        overwrite_parquet(customers, scratch_path(spark, "customers"))
    )


@query
def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer totals to Parquet, then overwrite them with names and emails added."""
    path = scratch_path(spark, "customer-totals")
    totals = customer_totals(tables.orders(spark, data_dir))
    overwrite_parquet(totals, path)
    return overwrite_parquet(
        join_customers(totals, tables.customers(spark, data_dir)), path
    )


@query
def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments to Parquet and read them back with the embedded schema."""
    path = scratch_path(spark, "payments")
    overwrite_parquet(tables.payments(spark, data_dir), path)
    return _flatten_payments(files.read_parquet(spark, path))


@query
def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders as gzip CSV and read them back with the declared schema."""
    path = export_to_scratch(tables.orders(spark, data_dir).drop("file_month"), ORDERS)
    return files.read_csv(spark, path, ORDERS, EXPORT_DIALECT)


@query
def scan_csv_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders as monthly CSV files, each with a header, and read them back as one table."""
    path = export_to_scratch(tables.orders(spark, data_dir), ORDERS)
    return files.read_csv(spark, path, ORDERS, EXPORT_DIALECT)


@query
def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders as gzip CSV and read them back with an inferred schema."""
    path = export_to_scratch(tables.orders(spark, data_dir).drop("file_month"), ORDERS)
    return files.infer_csv(spark, path, ORDERS, EXPORT_DIALECT)


@query
def scan_csv_text_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export employees as uncompressed quoted CSV and read them back with leading zeros intact."""
    employees = records.parse_table(tables.employee_lines(spark, data_dir), EMPLOYEES)
    return files.read_csv(
        spark, export_to_scratch(employees, EMPLOYEES, "none"), EMPLOYEES
    )


@query
def scan_json_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers as gzip JSON Lines and read them back with the declared schema."""
    path = export_to_scratch(tables.customers(spark, data_dir), CUSTOMERS)
    return flatten_customers(files.read_json(spark, path, CUSTOMERS))


@query
def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip customers through gzip JSON Lines with schema inference; dates become strings."""
    path = export_to_scratch(tables.customers(spark, data_dir), CUSTOMERS)
    return flatten_inferred_customers(files.infer_json(spark, path, CUSTOMERS))


@query
def scan_json_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments as monthly gzip JSON Lines and read them back with nested fraud checks."""
    path = export_to_scratch(tables.payments(spark, data_dir), PAYMENTS)
    return _flatten_payments(files.read_json(spark, path, PAYMENTS))


@query
def read_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw order records unchanged and read them back with malformed values as nulls."""
    path = scratch_path(spark, "order-records")
    lines = tables.order_lines(spark, data_dir)
    lines.filter(records.is_record(ORDERS)).select("line").write.text(path)
    return files.read_csv(spark, path, ORDERS, files.CsvDialect(header=False))


@query
def read_failfast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders as gzip CSV and read them back, failing fast on any malformed record."""
    path = export_to_scratch(tables.orders(spark, data_dir).drop("file_month"), ORDERS)
    return files.read_csv(spark, path, ORDERS, EXPORT_DIALECT, strict=True)
