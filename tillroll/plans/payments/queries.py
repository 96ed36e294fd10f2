"""Named payment queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.catalog import query
from tillroll.plans.payments import fraud_scores, settlement
from tillroll.sources import tables


def _orders_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.orders(spark, data_dir), tables.payments(spark, data_dir)


@query
def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with payments, including unpaid orders and unmatched payments."""
    return settlement.reconcile(*_orders_and_payments(spark, data_dir))


@query
def payment_method_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discounts and surcharges by payment method."""
    return settlement.method_discounts(*_orders_and_payments(spark, data_dir))


@query
def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the order-to-approval delay by payment method and month."""
    return settlement.delay_percentiles(*_orders_and_payments(spark, data_dir))


@query
def find_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders charged the same amount more than once, ignoring re-sent records."""
    return settlement.find_duplicate_charges(tables.payments(spark, data_dir))


@query
def top_customers_by_paid_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by paid amount, with their ordered amount."""
    customers = tables.customers(spark, data_dir)
    return settlement.top_payers(*_orders_and_payments(spark, data_dir), customers)


@query
def fraud_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraudulent and legitimate payments blocked at each score threshold."""
    return fraud_scores.threshold_metrics(tables.payments(spark, data_dir))


@query
def calibrate_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each provider score to a calibrated fraud probability."""
    return fraud_scores.calibration_curve(tables.payments(spark, data_dir))
