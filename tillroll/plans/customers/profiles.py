"""Customer aggregations over orders, interests and portfolio holdings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total, sum_or_zero
from tillroll.operators.joins import skew_join
from tillroll.operators.quantiles import exact_medians
from tillroll.plans.payments.settlement import order_customer_pairs


def customer_summary(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per account with its order metrics, top product and payment metrics."""
    zero_fill_columns = ("order_rows", "total_amount", "paid_amount", "declined_rows")
    # All three join inputs have one row per customer and are already partitioned by customer_id.
    return (
        customers.select("customer_id")
        .filter(all_not_null("customer_id"))
        .distinct()
        .join(_summarize_orders(orders), "customer_id", "left")
        .join(_summarize_payments(orders, payments), "customer_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in zero_fill_columns})
    )


def _summarize_orders(orders: DataFrame) -> DataFrame:
    per_product = (
        orders.filter(all_not_null("customer_id"))
        .groupBy("customer_id", F.upper("product").alias("product"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(order_total()).alias("amount"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    product_sort_key = F.when(
        F.isnotnull("product"), F.struct(-F.col("rows"), "product")
    )
    return per_product.groupBy("customer_id").agg(
        F.sum("rows").alias("order_rows"),
        F.sum("amount").alias("total_amount"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
        F.min(product_sort_key)["product"].alias("top_product"),
    )


def _summarize_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    approved = F.col("approved")
    per_order = payments.groupBy("order_id").agg(
        F.sum(F.when(approved, F.col("paid_amount"))).alias("paid"),
        F.count_if(~approved).alias("declined"),
    )
    return (
        skew_join(order_customer_pairs(orders), per_order, ["order_id"])
        .groupBy("customer_id")
        .agg(
            F.sum("paid").alias("paid_amount"), F.sum("declined").alias("declined_rows")
        )
    )


def spend_by_interest(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customer count, buyer count and order value by interest.

    Each order counts towards every one of its buyer's interests.
    """
    interests = (
        customers.filter(all_not_null("customer_id"))
        .select("customer_id", F.explode("interests").alias("interest"))
        .withColumn("interest", F.lower(F.trim("interest")))
        .filter(F.col("interest") != "")
        .distinct()
    )
    spend = orders.groupBy("customer_id").agg(
        F.count("*").alias("rows"), F.sum(order_total()).alias("amount")
    )
    return (
        skew_join(interests, spend, ["customer_id"], "left")
        .groupBy("interest")
        .agg(
            F.count("*").alias("customers"),
            F.count("rows").alias("buyers"),
            sum_or_zero("rows").alias("order_rows"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )


def portfolio_by_age(customers: DataFrame, as_of: date) -> DataFrame:
    """Return the count, sum and exact median of holdings by ten-year age band and asset type."""
    birth_date = F.col("birth_date")
    is_before_birthday = (
        F.month(birth_date) * 100 + F.day(birth_date) > as_of.month * 100 + as_of.day
    )
    age = as_of.year - F.year(birth_date) - is_before_birthday.cast("int")
    holdings = customers.select(
        F.when(birth_date <= as_of, age - age % 10).alias("age_band"),
        F.explode("portfolio").alias("asset", "amount"),
    )
    return exact_medians(holdings, ["age_band", "asset"], "amount").withColumnsRenamed(
        {
            "value_count": "holdings",
            "value_sum": "total_amount",
            "median": "median_amount",
        }
    )
