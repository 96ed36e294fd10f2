"""Reconcile payments against order totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total, sum_or_zero, rounded_percent
from tillroll.functions.text import normalize_code
from tillroll.functions.times import month_of
from tillroll.operators.joins import skew_join
from tillroll.operators.quantiles import exact_percentiles
from tillroll.operators.ranking import top_rows
from tillroll.plans.payments.attempts import approved_payments, without_resends
from tillroll.plans.sales.rankings import with_customer_name, customer_totals


def billed_totals(orders: DataFrame) -> DataFrame:
    """Return ``order_total`` per order ID, using the highest total in its latest ``file_month``."""
    latest = F.max(F.struct("file_month", order_total().alias("total")))
    return (
        orders.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(latest["total"].alias("order_total"))
    )


def order_customer_pairs(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of order ID and customer ID."""
    key_cols = ("order_id", "customer_id")
    return orders.filter(all_not_null(*key_cols)).select(*key_cols).distinct()


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the order total, paid amount and ``status`` for each order ID in either table."""
    approved = F.col("approved")
    difference = F.col("difference")
    payment_totals = (
        without_resends(payments.filter(all_not_null("order_id")))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(approved).alias("approvals"),
            sum_or_zero(F.when(approved, F.col("paid_amount"))).alias("paid_amount"),
        )
    )
    status = (
        F.when(F.isnull("ordered"), "no_order")
        .when(F.col("attempts") == 0, "no_payment")
        .when(F.col("approvals") == 0, "not_approved")
        .when(F.isnull("order_total"), "unknown_total")
        .when(difference < 0, "paid_less")
        .when(difference > 0, "paid_more")
        .otherwise("paid_exactly")
    )
    # Both sides are unique on the join key and already partitioned by it.
    return (
        billed_totals(orders)
        .withColumn("ordered", F.lit(True))
        .join(payment_totals, "order_id", "full")
        .withColumns({name: F.zeroifnull(name) for name in ("attempts", "paid_amount")})
        .withColumn("difference", F.col("paid_amount") - F.col("order_total"))
        .select(
            "order_id",
            "order_total",
            "attempts",
            "paid_amount",
            difference,
            status.alias("status"),
        )
    )


def method_discounts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate approved payments by method and rounded percentage of the order total paid."""
    paid_amount = F.col("paid_amount")
    total = F.col("order_total")
    billed_orders = billed_totals(orders).filter(total > 0)
    return (
        skew_join(
            approved_payments(payments, having="paid_amount"),
            billed_orders,
            ["order_id"],
        )
        .groupBy(
            normalize_code("payment_method").alias("payment_method"),
            rounded_percent(paid_amount, total).alias("paid_percent"),
        )
        .agg(
            F.count("*").alias("payments"),
            F.sum(total).alias("order_amount"),
            F.sum(paid_amount).alias("paid_amount"),
        )
        .withColumn("discount_amount", F.col("order_amount") - paid_amount)
    )


def delay_percentiles(
    orders: DataFrame, payments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of order-to-approval seconds by payment method and order month."""
    order_times = (
        orders.filter(all_not_null("order_id", "created_at"))
        .groupBy("order_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    approvals = approved_payments(payments, having="processed_at")
    delays = skew_join(approvals, order_times, ["order_id"]).select(
        normalize_code("payment_method").alias("payment_method"),
        month_of("created_at").alias("order_month"),
        (F.col("processed_at") - F.col("created_at"))
        .cast("decimal(18,6)")
        .alias("seconds"),
    )
    percentile_cols = {
        f"p{percentile}_seconds": percentile for percentile in percentiles
    }
    return exact_percentiles(
        delays, ["payment_method", "order_month"], "seconds", percentile_cols
    ).withColumnRenamed("value_count", "payments")


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find amounts approved for the same order at multiple timestamps, ignoring re-sent records."""
    charge_key = ("order_id", "paid_amount", "processed_at")
    return (
        payments.filter(F.col("approved") & all_not_null(*charge_key))
        .select(*charge_key)
        .distinct()
        .groupBy("order_id", "paid_amount")
        .agg(
            F.count("*").alias("charges"),
            F.min("processed_at").alias("first_charged_at"),
            F.max("processed_at").alias("last_charged_at"),
        )
        .filter("charges > 1")
        .withColumn("excess_amount", F.col("paid_amount") * (F.col("charges") - 1))
    )


def top_payers(
    orders: DataFrame, payments: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top customers by approved payment total, with their ordered amount."""
    approvals = approved_payments(payments, having="paid_amount")
    paid_by_order = approvals.groupBy("order_id").agg(
        F.sum("paid_amount").alias("paid_amount")
    )
    paid_by_customer = (
        skew_join(order_customer_pairs(orders), paid_by_order, ["order_id"])
        .groupBy("customer_id")
        .agg(F.sum("paid_amount").alias("paid_amount"))
    )
    ordered_by_customer = customer_totals(orders).withColumnRenamed(
        "total_amount", "ordered_amount"
    )
    top_customers = top_rows(
        paid_by_customer.join(ordered_by_customer, "customer_id"),
        [F.desc("paid_amount"), F.asc("customer_id")],
        limit,
    )
    return with_customer_name(top_customers, customers).select(
        "place", "customer_id", "name", "paid_amount", "ordered_amount"
    )
