"""Forecast daily order counts per state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.text import normalize_code
from tillroll.functions.times import day_of, start_of_day
from tillroll.plans.models.fitting import fit_poisson_regression
from tillroll.workspace import materialize

# Ridge prior: shrinks each coefficient towards zero as much as this many days with no effect.
_PRIOR_DAYS = 0.5
# Half-life of the sample weights used to fit seasonality and trend.
_PATTERN_HALF_LIFE_DAYS = 730
# Cumulative share of orders at which a day gets half weight. This keeps mistyped dates far in the
# past from making the years before the shop opened count as zero-demand days.
_OPENING_SHARE = 0.1


def forecast_orders(
    orders: DataFrame, cutoff: date, days: int = 31, half_life_days: float = 60.0
) -> DataFrame:
    """Forecast daily ``expected_orders`` per state for ``days`` days starting at the cutoff.

    Per-state daily counts are too noisy to model, so weekday, seasonal and trend effects are
    fitted globally with one ridge Poisson regression over all days since the first order. Effects
    that a short history cannot support stay near zero. Each state then gets its recency-weighted
    share of the global forecast. Orders on or after the cutoff are never used.
    """
    # ``offset`` is in days relative to the cutoff, so it is negative for all historical rows.
    offset = F.col("offset")
    order_day = F.date_add(F.lit(cutoff), offset)
    state_daily = materialize(
        orders.filter(all_not_null("state"))
        .filter(F.col("created_at") < start_of_day(cutoff))
        .groupBy(
            normalize_code("state").alias("state"),
            F.datediff(day_of("created_at"), F.lit(cutoff)).alias("offset"),
        )
        .agg(F.count("*").alias("orders")),
        "daily-orders",
    )
    min_offset = state_daily.agg(F.min(offset)).first()[0] or -1
    date_spine = orders.sparkSession.range(min_offset, 0).select(
        F.col("id").cast("int").alias("offset"), F.lit(0).alias("orders")
    )
    # These unpartitioned windows are safe because their input has only one row per day.
    running_total = F.sum("orders").over(Window.orderBy("offset"))
    cumulative_share = F.coalesce(
        F.try_divide(running_total, F.sum("orders").over(Window.partitionBy())),
        F.lit(1.0),
    )
    global_daily = materialize(
        date_spine.unionByName(state_daily.drop("state"))
        .groupBy("offset")
        .agg(F.sum("orders").alias("orders"))
        .withColumn(
            "openness", cumulative_share**4 / (cumulative_share**4 + _OPENING_SHARE**4)
        ),
        "shop-days",
    )

    features = [
        # Trend in years, saturating in the distant past to avoid overflow.
        F.tanh(offset / 3650) * 10,
        *(F.weekday(order_day) == weekday for weekday in range(7)),
        *(F.month(order_day) == month for month in range(1, 13)),
    ]
    sample_weight = F.col("openness") * F.pow(2.0, offset / _PATTERN_HALF_LIFE_DAYS)
    prediction = fit_poisson_regression(
        global_daily, features, "orders", sample_weight, _PRIOR_DAYS
    )
    recency_weight = F.col("openness") * F.pow(2.0, offset / half_life_days)
    weighted_total = global_daily.agg(F.sum(prediction * recency_weight)).first()[0]
    return (
        state_daily.join(global_daily.drop("orders"), "offset")
        .groupBy("state")
        .agg((F.sum(F.col("orders") * recency_weight) / weighted_total).alias("share"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "state",
            order_day.alias("order_day"),
            (prediction * F.col("share")).alias("expected_orders"),
        )
    )
