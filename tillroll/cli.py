"""Command-line interface. A failed job logs its error and exits with status 1."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.catalog import all_queries
from tillroll.plans.ingest import custom, loads, repairs, uploads, upserts
from tillroll.plans.payroll import bonus
from tillroll.plans.quality import audits, previews
from tillroll.plans.reports import jobs, periodic
from tillroll.plans.sales.refresh import RunningTotals
from tillroll.session import get_or_create_session
from tillroll.settings import Settings, load_settings
from tillroll.sources import archives, files, layouts, tables
from tillroll.sources.sinks import (
    validate_output_path,
    publish_report,
    overwrite_parquet,
)
from tillroll.streaming import matching, orders, payments
from tillroll.streaming.base import read_parquet_stream
from tillroll.workspace import scratch_scope

logger = logging.getLogger("tillroll")

# Arguments holding the output paths a command overwrites and the input paths it reads.
_OUTPUT_PATH_ARGS = {"output", "table", "quarantine", "left_out"}
_INPUT_PATH_ARGS = {"input", "data", "initial", "expected"}

_LAYOUTS = {
    "orders": layouts.ORDERS,
    "payments": layouts.PAYMENTS,
    "customers": layouts.CUSTOMERS,
    "employees": layouts.EMPLOYEES,
}
_STREAM_SCHEMAS = {
    "lines": tables.LINES_SCHEMA,
    "orders": tables.ORDERS_SCHEMA,
    "payments": tables.PAYMENTS_SCHEMA,
}
# Job name -> (job class, streaming sources, static lookup tables).
_STREAMS = {
    "load-orders": (orders.OrderLoader, ["lines"], []),
    "top-customers": (orders.TopCustomers, ["orders"], ["customers"]),
    "daily-sales": (orders.DailyStateSales, ["orders"], []),
    "sessions": (orders.OrderSessions, ["orders"], []),
    "unique-payments": (payments.UniquePayments, ["payments"], []),
    "payment-status": (payments.PaymentStatus, ["payments"], []),
    "decline-rates": (payments.DeclineRates, ["payments"], []),
    "declined-orders": (matching.DeclinedOrders, ["orders", "payments"], []),
    "unpaid-orders": (matching.UnpaidOrders, ["orders", "payments"], []),
}


def _cmd_top_customers(spark: SparkSession, args: Namespace) -> None:
    """Publish the top customers by total order amount."""
    job = jobs.run_top_customers_inferred if args.infer else jobs.run_top_customers
    job(spark, args.settings).show(args.rows, truncate=False)


def _cmd_declined_legitimate(spark: SparkSession, args: Namespace) -> None:
    """Publish one year's orders with legitimate payments that were declined."""
    jobs.run_declined_legitimate(spark, args.settings).show(args.rows, truncate=False)


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest all source files, update the stored tables and republish both reports."""
    for report_df in periodic.run_refresh(spark, args.settings).values():
        report_df.show(args.rows, truncate=False)


def _cmd_bonus(spark: SparkSession, args: Namespace) -> None:
    """Compute each employee's bonus from payroll files."""
    code = int(args.code) if args.numeric else args.code
    _output_result(bonus.bonus_report(spark, args.input, code, args.rate), args)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables."""
    _output_result(all_queries()[args.name](spark, args.data), args)


def _output_result(df: DataFrame, args: Namespace) -> None:
    (publish_report(df, args.output) if args.output else df).show(
        args.rows, truncate=False
    )


def _cmd_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest text files into a table of numbered lines for validation and loading."""
    overwrite_parquet(files.read_lines(spark, args.input), args.table)


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Load source files into a typed table. By default, invalid values become null."""
    layout, month = _LAYOUTS[args.kind], args.month
    lines_df = _with_arrival_month(files.read_lines(spark, args.input), layout, month)
    if args.strict:
        loaded_df, _ = loads.load_strict(lines_df, layout, args.table, month)
    elif args.quarantine:
        loaded_df, _ = loads.load_with_quarantine(
            lines_df, layout, args.table, args.quarantine, month
        )
    else:
        loaded_df = overwrite_parquet(
            loads.load_permissive(lines_df, layout, month), args.table
        )
    audits.warn_if_empty(loaded_df, args.table)


def _with_arrival_month(
    df: DataFrame, layout: layouts.Layout, month: date | None
) -> DataFrame:
    if layout.monthly and not month:
        loads.require_months(df)
    return df


def _cmd_load_as(spark: SparkSession, args: Namespace) -> None:
    """Load CSV or JSON Lines files with a user-supplied schema and show control totals."""
    lines_df = files.read_lines(spark, args.input)
    loaded_df = custom.load_with_schema(
        lines_df, args.schema, args.table, _get_separator(args), args.header
    )
    custom.control_totals(loaded_df).show(len(loaded_df.columns), truncate=False)


def _get_separator(args: Namespace) -> str | None:
    return args.separator if args.format == "csv" else None


def _cmd_repair(spark: SparkSession, args: Namespace) -> None:
    """Repair and load order records that are quarantined only because of file format drift."""
    lines_df = _with_arrival_month(
        files.read_lines(spark, args.input), layouts.ORDERS, args.month
    )
    _, remaining_df = repairs.repair_orders(
        lines_df, args.table, args.quarantine, args.month
    )
    remaining_df.groupBy("outcome").count().show()


def _cmd_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert records from source files into a versioned table."""
    initial_df = files.read_parquet(spark, args.initial) if args.initial else None
    lines_df = _with_arrival_month(
        files.read_lines(spark, args.input), _LAYOUTS[args.kind], args.month
    )
    if args.kind == "orders":
        merged_df = upserts.upsert_orders(lines_df, args.table, initial_df, args.month)
    else:
        merged_df = upserts.upsert_customers(lines_df, args.table, initial_df)
    merged_df.groupBy("merge_action").count().show()


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small gzip order uploads into one table and record the skipped uploads."""
    uploads_df = _with_arrival_month(
        _read_uploads(spark, args), layouts.ORDERS, args.month
    )
    uploads.compact_uploads(uploads_df, args.table, args.left_out, args.month)


def _cmd_archives(spark: SparkSession, args: Namespace) -> None:
    """Ingest gzip uploads into a table of raw bytes for validation."""
    overwrite_parquet(_read_uploads(spark, args), args.table)


def _read_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    manifest_df = (
        spark.read.text(args.expected).toDF("file_name") if args.expected else None
    )
    return archives.read_archives(spark, args.input, manifest_df)


def _cmd_refresh_totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stored customer totals with new months of orders."""
    RunningTotals(spark, args.folder).refresh(files.read_parquet(spark, args.orders))


def _cmd_inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the schema and sample rows of Parquet, CSV or JSON Lines input."""
    if args.format != "parquet":
        lines_df = files.read_lines(spark, args.input)
        preview_df = previews.preview_files(
            lines_df, _get_separator(args), args.records
        )
        preview_df.orderBy("file_name", "line_no", "field_no").show(
            args.rows, truncate=False
        )
        return
    df = files.read_parquet(spark, args.input)
    df.printSchema()
    audits.parquet_file_stats(df).show(args.rows, truncate=False)
    df.show(args.rows, truncate=False)


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that monitors directories for new Parquet files."""
    job_class, source_names, lookup_names = _STREAMS[args.job]
    for name in source_names + lookup_names:
        if not getattr(args, name):
            raise ValueError(f"{args.job} needs --{name}")
    lookup_dfs = (
        files.read_parquet(spark, getattr(args, name)) for name in lookup_names
    )
    streams = (
        read_parquet_stream(spark, getattr(args, name), _STREAM_SCHEMAS[name])
        for name in source_names
    )
    job_class(spark, args.folder, *lookup_dfs).start(
        *streams, every=args.every
    ).awaitTermination()


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillroll")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, **positionals: Collection | None
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for positional, choices in positionals.items():
            command_parser.add_argument(positional, choices=choices)
        command_parser.add_argument(
            "--settings", dest="settings_file", help="a TOML, JSON or YAML file"
        )
        command_parser.add_argument(
            "--log-file", help="a file to append the log to as well"
        )
        command_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        return command_parser

    top_parser = add_command("top-customers", _cmd_top_customers)
    top_parser.add_argument(
        "--infer", action="store_true", help="infer the schemas and log them"
    )
    add_command("declined-legitimate", _cmd_declined_legitimate)
    add_command("refresh", _cmd_refresh)

    bonus_parser = add_command("bonus", _cmd_bonus, input=None)
    bonus_parser.add_argument("--code", default=bonus.BONUS_CODE)
    bonus_parser.add_argument("--rate", type=Decimal, default=bonus.BONUS_RATE)
    bonus_parser.add_argument(
        "--numeric", action="store_true", help="compare codes as numbers"
    )
    bonus_parser.add_argument("--output", help="a Parquet folder to replace")

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'tillroll list'"
    )
    query_parser.add_argument("data", help="the folder of tables")
    query_parser.add_argument("--output", help="a Parquet folder to replace")

    add_command("lines", _cmd_lines, input=None, table=None)
    load_parser = add_command("load", _cmd_load, kind=_LAYOUTS, input=None, table=None)
    policy_group = load_parser.add_mutually_exclusive_group()
    policy_group.add_argument(
        "--strict", action="store_true", help="refuse files with any fault"
    )
    policy_group.add_argument(
        "--quarantine", help="set faulty records aside in this folder"
    )

    upsert_parser = add_command(
        "upsert", _cmd_upsert, kind=["orders", "customers"], input=None, table=None
    )
    upsert_parser.add_argument(
        "--initial", help="the Parquet table that the first version starts from"
    )
    compact_parser = add_command(
        "compact", _cmd_compact, input=None, table=None, left_out=None
    )
    for subparser in (
        add_command("archives", _cmd_archives, input=None, table=None),
        compact_parser,
    ):
        subparser.add_argument(
            "--expected", help="a text file naming each upload that is due"
        )
    repair_parser = add_command(
        "repair", _cmd_repair, input=None, table=None, quarantine=None
    )
    for ingest_parser in (load_parser, upsert_parser, compact_parser, repair_parser):
        ingest_parser.add_argument(
            "--month", type=_parse_month, help="as 2026-04, if the paths name none"
        )
    add_command("refresh-totals", _cmd_refresh_totals, orders=None, folder=None)

    load_as_parser = add_command(
        "load-as", _cmd_load_as, format=["csv", "json"], input=None, table=None
    )
    load_as_parser.add_argument(
        "--schema", required=True, help="in DDL, as 'id int, price decimal(9,3)'"
    )
    load_as_parser.add_argument("--no-header", dest="header", action="store_false")
    inspect_parser = add_command("inspect", _cmd_inspect, input=None)
    inspect_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    inspect_parser.add_argument(
        "--records", type=int, default=5, help="how many records of each file"
    )
    for subparser in (load_as_parser, inspect_parser):
        subparser.add_argument("--separator", default=",")

    stream_parser = add_command("stream", _cmd_stream, job=_STREAMS, folder=None)
    for source in (*_STREAM_SCHEMAS, "customers"):
        stream_parser.add_argument(
            f"--{source}", help=f"the Parquet folder of {source}"
        )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {query.__doc__}")
        return 0

    with _configure_logging(args.log_file):
        try:
            _run(args)
        except Exception:
            logger.exception("%s failed", args.command)
            return 1
    return 0


def _run(args: Namespace) -> None:
    args.settings = (
        load_settings(args.settings_file) if args.settings_file else Settings()
    )
    active_session = SparkSession.getActiveSession()
    spark = active_session or get_or_create_session(
        args.settings.app_name, args.settings.spark
    )
    try:
        provided_args = {name: value for name, value in vars(args).items() if value}
        for output_arg in provided_args.keys() & _OUTPUT_PATH_ARGS:
            validate_output_path(
                spark,
                provided_args[output_arg],
                *map(provided_args.get, provided_args.keys() & _INPUT_PATH_ARGS),
            )
        with scratch_scope(spark):
            args.run(spark, args)
    finally:
        if not active_session:
            spark.stop()


@contextmanager
def _configure_logging(file: str | None) -> Iterator[None]:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if file:
        handlers.append(logging.FileHandler(file, encoding="utf-8"))
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
        )
        logger.addHandler(handler)
    try:
        yield
    finally:
        logger.setLevel(previous_level)
        for handler in handlers:
            logger.removeHandler(handler)
            handler.close()
