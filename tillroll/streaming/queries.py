"""Queries that backfill the streaming jobs from stored tables over several checkpointed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.catalog import query
from tillroll.sources import tables
from tillroll.streaming.base import StreamingJob
from tillroll.streaming.matching import DeclinedOrders, UnpaidOrders
from tillroll.streaming.orders import (
    DailyStateSales,
    OrderLoader,
    OrderSessions,
    TopCustomers,
)
from tillroll.streaming.payments import DeclineRates, PaymentStatus, UniquePayments
from tillroll.streaming.replay import Replay, backfill, by_month
from tillroll.workspace import scratch_path, scratch_scope

_LINE_DELIVERIES = 6


def _replay_months(job: StreamingJob, *source_dfs: DataFrame) -> DataFrame:
    with scratch_scope(job.spark):
        return backfill(job, *map(by_month, source_dfs))


@query
def stream_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines as a stream and count the accepted and quarantined rows per file."""
    # Hash lines evenly across deliveries, so a file spans batches regardless of its size.
    delivery_key = F.pmod(F.hash("file_name", "line_no"), F.lit(_LINE_DELIVERIES))
    job = OrderLoader(spark, scratch_path(spark, "order-loader"))
    with scratch_scope(spark):
        return backfill(job, Replay(tables.order_lines(spark, data_dir), delivery_key))


@query
def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-customer report incrementally from the order stream."""
    customers = tables.customers(spark, data_dir)
    job = TopCustomers(spark, scratch_path(spark, "top-customers"), customers)
    return _replay_months(job, tables.orders(spark, data_dir))


@query
def stream_daily_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales per state, quarantining orders that are two or more months late."""
    job = DailyStateSales(spark, scratch_path(spark, "daily-sales"))
    return _replay_months(job, tables.orders(spark, data_dir))


@query
def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize orders with a maximum gap of 30 minutes, merging sessions bridged by late orders."""
    job = OrderSessions(spark, scratch_path(spark, "sessions"))
    return _replay_months(job, tables.orders(spark, data_dir))


@query
def stream_dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments, even when duplicates arrive months later."""
    job = UniquePayments(spark, scratch_path(spark, "unique-payments"))
    return _replay_months(job, tables.payments(spark, data_dir))


@query
def stream_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's current payment status from attempts that arrive out of order."""
    job = PaymentStatus(spark, scratch_path(spark, "payment-status"))
    return _replay_months(job, tables.payments(spark, data_dir))


@query
def stream_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decline rates per payment method over sliding 24-hour windows and flag outages."""
    job = DeclineRates(spark, scratch_path(spark, "decline-rates"))
    return _replay_months(job, tables.payments(spark, data_dir))


@query
def stream_declined_legitimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join declined but legitimate payments to their orders, regardless of which arrives first."""
    job = DeclinedOrders(spark, scratch_path(spark, "declined-orders"))
    return _replay_months(
        job, tables.orders(spark, data_dir), tables.payments(spark, data_dir)
    )


@query
def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no approved payment within 72 hours."""
    job = UnpaidOrders(spark, scratch_path(spark, "unpaid-orders"))
    return _replay_months(
        job, tables.orders(spark, data_dir), tables.payments(spark, data_dir)
    )
