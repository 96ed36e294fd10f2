"""Sales trends by state, product and customer cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total, safe_divide, sum_or_zero
from tillroll.functions.text import normalize_code
from tillroll.functions.times import day_of, month_of, months_apart
from tillroll.operators.cooccurrence import frequent_pairs


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Roll up row counts, units, revenue and exact distinct buyers by month, state and product.

    ``grain`` is 'product', 'state', 'month' or 'all', and distinguishes subtotal rows from null
    grouping keys.
    """
    grains = F.lit(["product", "state", "month", "all"])
    return (
        orders.groupBy(
            month_of("created_at").alias("order_month"),
            normalize_code("state").alias("state"),
            F.upper("product").alias("product"),
            "customer_id",
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("quantity").alias("quantity"),
            F.sum(order_total()).alias("amount"),
        )
        .rollup("order_month", "state", "product")
        .agg(
            F.get(grains, F.bit_count(F.grouping_id())).alias("grain"),
            F.sum("rows").alias("order_rows"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .select(
            "grain",
            "order_month",
            "state",
            "product",
            "order_rows",
            "units",
            "total_amount",
            "buyers",
        )
    )


def product_monthly_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled monthly sales per product, with growth and year-to-date totals."""
    # Aggregating to one row per product and month bounds the window partitions below.
    monthly_sales = (
        orders.filter(all_not_null("product", "created_at"))
        .groupBy(
            F.upper("product").alias("product"), month_of("created_at").alias("sold_in")
        )
        .agg(sum_or_zero(order_total()).alias("sold"))
    )
    product_window = Window.partitionBy("product")
    gap_end = F.add_months(
        F.lead("sold_in").over(product_window.orderBy("sold_in")), -1
    )
    months = F.sequence("sold_in", "gap_end", F.expr("INTERVAL 1 MONTH"))
    amount = F.when(F.col("order_month") == F.col("sold_in"), F.col("sold")).otherwise(
        0
    )
    gap_filled = (
        monthly_sales.withColumn("gap_end", F.coalesce(gap_end, "sold_in"))
        .withColumn("order_month", F.explode(months))
        .select("product", "order_month", amount.alias("total_amount"))
    )

    previous = F.lag("total_amount").over(product_window.orderBy("order_month"))
    ytd_window = Window.partitionBy("product", F.year("order_month")).orderBy(
        "order_month"
    )
    return gap_filled.withColumns(
        {
            "growth": F.when(
                previous > 0, safe_divide(F.col("total_amount") - previous, previous)
            ),
            "year_to_date": F.sum("total_amount").over(ytd_window),
        }
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    # Aggregating to one row per customer and month bounds the window partitions below.
    active = (
        orders.filter(all_not_null("customer_id", "created_at"))
        .groupBy("customer_id", month_of("created_at").alias("month"))
        .agg(F.sum(order_total()).alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active.groupBy(
            "cohort_month", months_apart("cohort_month", "month").alias("months_since")
        )
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("amount").alias("total_amount"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "total_amount",
        )
    )


def products_bought_together(orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs ordered by the same customer on the same day, with their ``lift``."""
    basket_items = orders.filter(
        all_not_null("customer_id", "created_at", "product")
    ).select(
        F.struct("customer_id", day_of("created_at").alias("day")).alias("basket"),
        F.upper("product").alias("item"),
    )
    expected_baskets = F.col("a_baskets") / F.col("all_baskets") * F.col("b_baskets")
    return (
        frequent_pairs(basket_items, min_baskets)
        .withColumn("lift", F.col("pair_baskets") / expected_baskets)
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .drop("all_baskets")
    )
