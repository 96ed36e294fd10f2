"""Rolling order counts and amounts per customer, as of each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total, sum_or_zero
from tillroll.functions.times import epoch_micros, day_of
from tillroll.operators.frames import union_all
from tillroll.operators.joins import salted_join

_HOUR_MICROS = 3_600_000_000


def order_velocity(orders: DataFrame) -> DataFrame:
    """Return the customer's trailing 1h and 24h metrics and previous order time for each order.

    Partitioning by customer alone would send the largest customer to a single task. Instead,
    orders are aggregated to one row per customer and timestamp, and each window partition covers
    one customer-day plus the lookback rows it needs.
    """
    valid_orders = orders.filter(all_not_null("customer_id", "created_at"))
    totals = valid_orders.groupBy("customer_id", "created_at").agg(
        F.count("*").alias("orders"), sum_or_zero(order_total()).alias("amount")
    )
    order_day = day_of("created_at")
    replicated = totals.withColumn(
        "day", F.explode(F.array(order_day, F.date_add(order_day, 1)))
    )
    timeline = union_all([replicated, _last_order_time_before_each_day(valid_orders)])

    window = Window.partitionBy("customer_id", "day").orderBy("micros")

    def cumulative_window(lag_micros: int):
        return window.rangeBetween(Window.unboundedPreceding, -lag_micros)

    def rolling_sum(column: str, hours: int) -> Column:
        # Subtract two cumulative sums: they take one pass, while a sliding frame is recomputed
        # for every row.
        expired = F.sum(column).over(cumulative_window(hours * _HOUR_MICROS))
        return F.sum(column).over(cumulative_window(0)) - F.zeroifnull(expired)

    metrics = (
        timeline.withColumn("micros", epoch_micros("created_at"))
        .select(
            "customer_id",
            "created_at",
            "day",
            rolling_sum("orders", 1).alias("orders_1h"),
            rolling_sum("orders", 24).alias("orders_24h"),
            rolling_sum("amount", 24).alias("amount_24h"),
            F.max("created_at").over(cumulative_window(1)).alias("previous_order_at"),
        )
        .filter(F.col("day") == order_day)
        .drop("day")
    )
    order_keys = valid_orders.select("order_id", "customer_id", "created_at")
    return salted_join(order_keys, metrics, ["customer_id", "created_at"]).select(
        "order_id", *metrics.columns
    )


def _last_order_time_before_each_day(orders: DataFrame) -> DataFrame:
    """For each customer and order day, return the latest order time from an earlier day."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        orders.groupBy("customer_id", day_of("created_at").alias("day"))
        .agg(F.max("created_at").alias("created_at"))
        .withColumn("created_at", F.lag("created_at").over(customer_window))
        .filter(all_not_null("created_at"))
    )
