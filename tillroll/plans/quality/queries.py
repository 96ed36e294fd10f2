"""Named data quality queries over a directory of tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillroll.operators.frames import count_rows, preview, union_all
from tillroll.plans.catalog import query
from tillroll.plans.customers.flattening import flatten_customers
from tillroll.plans.quality import audits, deliveries, inference, previews
from tillroll.sources import tables
from tillroll.sources.layouts import CUSTOMERS, EMPLOYEES, ORDERS, PAYMENTS, Layout
from tillroll.sources.records import parse_table
from tillroll.sources.sinks import overwrite_parquet
from tillroll.workspace import scratch_path

_CSV_TABLES = ("order_csv_lines", "employee_csv_lines")
_JSON_TABLES = ("customer_json_lines", "payment_json_lines")
_STORED_TABLES = ("shop_orders", "shop_payments", "shop_customers")


def _check_line_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    check: Callable[[DataFrame, Layout], DataFrame],
) -> DataFrame:
    return union_all(
        check(tables.read(spark, data_dir, name), tables.LINE_LAYOUTS[name]).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in table_names
    )


def _check_stored_tables(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        check(tables.read(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in _STORED_TABLES
    )


@query
def check_empty_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each input file and log a warning about empty files."""
    counts = _check_line_tables(
        spark, data_dir, tables.LINE_LAYOUTS, deliveries.record_counts
    )
    return deliveries.warn_about_empty_files(counts)


@query
def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check CSV headers for reordered, extra or missing columns."""
    return _check_line_tables(spark, data_dir, _CSV_TABLES, deliveries.header_verdicts)


@query
def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that don't match the declared type, per order file and non-string column."""
    return deliveries.csv_drift(tables.order_lines(spark, data_dir), ORDERS)


@query
def audit_payment_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payment file for missing keys, new keys and type changes."""
    return deliveries.json_drift(tables.payment_lines(spark, data_dir), PAYMENTS)


@query
def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type within its file and across the whole directory."""
    return _check_line_tables(spark, data_dir, _CSV_TABLES, inference.csv_column_types)


@query
def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the keys and types in the customer and payment files, including nested keys."""
    return _check_line_tables(
        spark,
        data_dir,
        _JSON_TABLES,
        lambda lines, _: inference.infer_json_key_types(lines),
    )


@query
def preview_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each input file's first five records by field, with inferred names and types."""

    def preview_records(lines: DataFrame, layout: Layout) -> DataFrame:
        return previews.preview_files(lines, layout.separator, count=5)

    return _check_line_tables(spark, data_dir, tables.LINE_LAYOUTS, preview_records)


@query
def audit_inference_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes that would change or collide if cast to a numeric type."""
    employees = parse_table(tables.employee_lines(spark, data_dir), EMPLOYEES.as_text())
    customers = tables.customers(spark, data_dir)
    return inference.inference_loss(
        {"employee_id": employees, "bonus_code": employees, "tax_id": customers}
    )


@query
def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer's email address is well formed."""
    return audits.flag_valid_email(
        tables.customers(spark, data_dir).select("customer_id", "email")
    )


@query
def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return _check_stored_tables(spark, data_dir, count_rows)


@query
def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 customers by ID, with arrays and maps flattened."""
    customers = flatten_customers(tables.customers(spark, data_dir))
    return preview(
        customers, 20, [F.asc_nulls_last(name) for name in customers.columns]
    )


@query
def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts for the columns of the stored tables."""
    return _check_stored_tables(spark, data_dir, audits.profile_columns)


@query
def audit_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, duplicate and unmatched keys that make joins drop or duplicate rows."""
    tables_by_join_key = {
        "customer_id": ("shop_customers", "shop_orders"),
        "order_id": ("shop_orders", "shop_payments"),
    }
    return union_all(
        audits.key_integrity(
            {name: tables.read(spark, data_dir, name) for name in names}, key
        )
        for key, names in tables_by_join_key.items()
    )


@query
def audit_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's sales arrived in later batches."""
    return audits.late_arrivals(tables.orders(spark, data_dir))


@query
def audit_parquet_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments partitioned by month and return row, file and byte counts per partition."""
    payments = tables.payments(spark, data_dir)
    parquet_df = overwrite_parquet(
        payments, scratch_path(spark, "payments"), ["file_month"]
    )
    return audits.parquet_partition_stats(parquet_df, "file_month")
