"""Predict an order's fraud risk before its fraud check result is available."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total
from tillroll.functions.text import normalize_code
from tillroll.functions.times import start_of_day
from tillroll.operators.joins import salted_join
from tillroll.plans.models.fitting import fit_logistic_regression
from tillroll.workspace import materialize

# Fraud pseudo-count that smooths each customer's fraud rate towards the global rate.
_PRIOR_FRAUDS = 0.5


def fraud_probabilities(
    orders: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``fraud_probability`` for orders on or after the cutoff, training on earlier orders.

    Features are the order's value and time of day, whether it was placed outside the customer's
    most frequent state, and the fraud labels of the customer's other orders. No payment data from
    the scored orders is used.
    """
    in_scoring_period = F.col("created_at") >= start_of_day(cutoff)
    order_version = F.struct(
        "created_at",
        "customer_id",
        normalize_code("state").alias("state"),
        order_total().alias("total"),
    )
    labels = payments.groupBy("order_id").agg(
        F.max("fraud_check.is_fraud").alias("is_fraud")
    )
    samples = materialize(
        orders.filter(all_not_null("order_id", "created_at"))
        .groupBy("order_id")
        .agg(F.min(order_version).alias("first"))
        .join(labels, "order_id", "left")
        .select("order_id", "first.*", "is_fraud")
        .withColumn("is_fraud", F.when(~in_scoring_period, F.col("is_fraud"))),
        "fraud-cases",
    )
    labeled_count, fraud_count = samples.agg(
        F.count("is_fraud"), F.count_if("is_fraud")
    ).first()
    enriched = materialize(
        salted_join(
            samples, _aggregate_customer_history(samples), ["customer_id"], "left"
        ),
        "fraud-features",
    )
    probability = fit_logistic_regression(
        enriched.filter(all_not_null("is_fraud")),
        _features((fraud_count + 1) / (labeled_count + 2)),
        "is_fraud",
    )
    return enriched.filter(in_scoring_period).select(
        "order_id", probability.alias("fraud_probability")
    )


def _aggregate_customer_history(samples: DataFrame) -> DataFrame:
    return (
        samples.filter(all_not_null("customer_id"))
        .groupBy("customer_id", "state")
        .agg(
            F.count("state").alias("orders"),
            F.count("is_fraud").alias("judged"),
            F.count_if("is_fraud").alias("frauds"),
        )
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("orders", "state"))["state"].alias("usual_state"),
            F.sum("judged").alias("judged"),
            F.sum("frauds").alias("frauds"),
        )
    )


def _features(global_fraud_rate: float) -> list[Column]:
    # Exclude a training order's own label from its customer's history to avoid target leakage.
    other_frauds = F.zeroifnull(
        F.col("frauds") - F.zeroifnull(F.col("is_fraud").cast("int"))
    )
    other_labeled = F.zeroifnull(F.col("judged") - F.isnotnull("is_fraud").cast("int"))
    log_total = F.log("total")
    quarter_of_day = F.floor(F.hour("created_at") / 6)
    return [
        F.zeroifnull(log_total),
        log_total.isNull(),
        (F.col("state") != F.col("usual_state")).eqNullSafe(True),
        F.log(
            (other_frauds + _PRIOR_FRAUDS)
            / (other_labeled * global_fraud_rate + _PRIOR_FRAUDS)
        ),
        *(quarter_of_day == quarter for quarter in range(3)),
    ]
