"""Evaluate and calibrate the provider's fraud score against fraud labels."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import safe_divide, sum_or_zero
from tillroll.operators.ranking import running_totals
from tillroll.plans.payments.attempts import without_resends
from tillroll.workspace import materialize


def fraud_labels_by_score(payments: DataFrame) -> DataFrame:
    """Aggregate the labeled payment count, fraud count and legitimate value per score in [0, 1]."""
    is_fraud = F.col("fraud_check.is_fraud")
    score = F.col("fraud_check.score")
    return (
        without_resends(payments.filter(is_fraud.isNotNull() & score.between(0, 1)))
        .groupBy(score.alias("score"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_fraud).alias("fraud_payments"),
            sum_or_zero(F.when(~is_fraud, F.col("paid_amount"))).alias(
                "legitimate_value"
            ),
        )
    )


def threshold_metrics(payments: DataFrame) -> DataFrame:
    """Compute the precision, recall and cost of blocking payments at or above each score."""
    true_positives = F.col("blocked_fraud")
    measures = {
        "blocked_fraud": F.col("fraud_payments"),
        "blocked_legitimate": F.col("payments") - F.col("fraud_payments"),
        "legitimate_amount": F.col("legitimate_value"),
    }
    return running_totals(
        fraud_labels_by_score(payments), [F.desc("score")], measures
    ).select(
        F.col("score").alias("threshold"),
        "blocked_fraud",
        "blocked_legitimate",
        safe_divide(true_positives, true_positives + F.col("blocked_legitimate")).alias(
            "fraud_precision"
        ),
        safe_divide(true_positives, F.col("blocked_fraud_total")).alias("fraud_recall"),
        "legitimate_amount",
    )


def calibration_curve(payments: DataFrame) -> DataFrame:
    """Map each score to a ``fraud_probability`` using isotonic regression on the fraud labels.

    Spark pools each score range in its own task, so the final pass only merges the resulting steps.
    """
    scores = materialize(
        fraud_labels_by_score(payments).drop("legitimate_value"), "scores"
    )
    if scores.isEmpty():
        return scores.withColumn("fraud_probability", F.lit(0.0))
    training = scores.withColumn("rate", F.col("fraud_payments") / F.col("payments"))
    isotonic = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="payments",
        predictionCol="fraud_probability",
    )
    return isotonic.fit(training).transform(scores)
