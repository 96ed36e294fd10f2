"""Repeat purchase prediction and customer segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total
from tillroll.functions.times import day_of, start_of_day
from tillroll.plans.models.fitting import fit_logistic_regression, with_clusters
from tillroll.plans.sales.rankings import rfm_metrics
from tillroll.workspace import materialize

_RECENT_WINDOW_DAYS = (30, 90, 180, 365)


def repeat_probabilities(
    orders: DataFrame, cutoff: date, horizon_days: int = 90, rehearsals: int = 4
) -> DataFrame:
    """Predict each customer's probability of ordering within ``horizon_days`` from the cutoff.

    The model is trained on ``rehearsals`` historical cutoffs, one horizon apart, whose outcomes
    are known. The default four 90-day horizons cover a year, which avoids seasonal bias. Orders
    on or after the cutoff are never used.
    """
    daily_orders = (
        orders.filter(all_not_null("customer_id"))
        .filter(F.col("created_at") < start_of_day(cutoff))
        .groupBy(
            "customer_id",
            F.datediff(F.lit(cutoff), day_of("created_at")).alias("days_ago"),
        )
        .agg(F.count("*").alias("rows"), F.max("created_at").alias("last_order_at"))
    )
    # Days from an order to each snapshot's cutoff; ``rehearsal`` 0 is the scoring snapshot.
    age_days = F.col("days_ago") - F.col("rehearsal") * horizon_days
    past_age_days = F.when(age_days > 0, age_days)
    snapshots = materialize(
        daily_orders.withColumn(
            "rehearsal", F.explode(F.sequence(F.lit(0), F.lit(rehearsals)))
        )
        .groupBy("customer_id", "rehearsal")
        .agg(
            F.min(past_age_days).alias("recency"),
            F.max(past_age_days).alias("tenure"),
            F.count(past_age_days).alias("order_days"),
            *(
                F.count_if(past_age_days <= days).alias(f"order_days_{days}")
                for days in _RECENT_WINDOW_DAYS
            ),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("returned"),
            F.sum("rows").alias("past_order_rows"),
            F.max("last_order_at").alias("last_order_at"),
        )
        .filter("order_days > 0"),
        "histories",
    )
    probability = fit_logistic_regression(
        snapshots.filter("rehearsal > 0"), _loyalty_features(), "returned"
    )
    return snapshots.filter("rehearsal = 0").select(
        "customer_id",
        "past_order_rows",
        "last_order_at",
        probability.alias("repeat_probability"),
    )


def _loyalty_features() -> list[Column]:
    order_interval = (F.col("tenure") - F.col("recency") + 30) / F.col("order_days")
    return [
        F.log("recency"),
        F.log("tenure"),
        F.log("order_days"),
        F.log1p(F.col("recency") / order_interval),
        *(F.log1p(f"order_days_{days}") for days in _RECENT_WINDOW_DAYS),
    ]


def customer_segments(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers on standardized log recency, frequency and monetary value (RFM)."""
    rfm = rfm_metrics(orders.filter(order_total() > 0))
    features = [F.log1p("recency_days"), F.log("order_rows"), F.log("total_amount")]
    feature_stats = rfm.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    scaled_features = F.array(
        *(
            (col - mean) / stddev if has_variance else F.lit(0.0)
            for col, (mean, stddev, has_variance) in zip(features, feature_stats)
        )
    )
    return with_clusters(rfm, "customer_id", scaled_features, num_segments, "segment")
