"""Spark session setup, test data builders and assertions. All people and IDs are fictional."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.session import get_or_create_session
from tillroll.sources import tables

_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

# Plan small inputs like large ones: disable partition coalescing and automatic broadcast joins.
CLUSTER_PLANNER_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

ORDER_HEADER = "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"


def create_local_session(shared_dir: Path) -> SparkSession:
    """Create a local session in a time zone with DST to expose time zone dependencies."""
    return get_or_create_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(shared_dir),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
        },
    )


def at(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_order(
    order_id="o1",
    product="KETTLE",
    price=10,
    quantity=1,
    time="2025-03-10T12:00:00",
    state="AA",
    customer=1,
    arrived="2025-03",
) -> tuple:
    return (
        order_id,
        product,
        to_decimal(price),
        quantity,
        at(time),
        state,
        customer,
        month(arrived),
    )


def make_payment(
    order_id="o1",
    method="CARD",
    amount=10,
    approved=True,
    time="2025-03-10T13:00:00",
    check=(False, 0.1),
    arrived="2025-03",
) -> tuple:
    return (
        order_id,
        method,
        to_decimal(amount),
        approved,
        at(time),
        check,
        month(arrived),
    )


def make_customer(
    customer_id=1,
    name="Ana",
    birth_date_iso=None,
    tax_id=None,
    email=None,
    interests=None,
    portfolio=None,
) -> tuple:
    birth_date = birth_date_iso and date.fromisoformat(birth_date_iso)
    holdings = portfolio and {
        asset: to_decimal(amount) for asset, amount in portfolio.items()
    }
    return customer_id, name, birth_date, tax_id, email, interests, holdings


def make_line_rows(files: Mapping[str, Sequence[str | None]]) -> list[tuple]:
    """Build (file name, line number, line) rows, skipping None entries, which mark missing lines."""
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_orders_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, tables.ORDERS_SCHEMA)


def create_payments_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, tables.PAYMENTS_SCHEMA)


def create_customers_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, tables.CUSTOMERS_SCHEMA)


def create_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    return create_df(spark, make_line_rows(files), tables.LINES_SCHEMA)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, sorted by a key that tolerates nulls and floating-point error."""

    def sort_key(row: tuple):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | Decimal)
        ]
        return exact_values, [
            round(float(v), 6) for v in row if isinstance(v, float | Decimal)
        ]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows_equal(df, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows read from files, per Spark's task metrics."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of compressed shuffle bytes written."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    jobs = map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    # Long-running sessions evict skipped stages first. They ran no tasks, so ignoring them is safe.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
