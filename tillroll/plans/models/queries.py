"""Named model queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.catalog import query
from tillroll.plans.models import (
    anomalies,
    demand,
    fraud_risk,
    loyalty,
    recommendations,
)
from tillroll.sources import tables

# Models train on data before these dates; later data is held out for evaluation.
TRAINING_CUTOFF = date(2026, 1, 1)
FORECAST_CUTOFF = date(2026, 3, 1)


@query
def predict_order_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fraud risk for each order since 1 January 2026, training on earlier orders."""
    orders = tables.orders(spark, data_dir)
    payments = tables.payments(spark, data_dir)
    return fraud_risk.fraud_probabilities(orders, payments, TRAINING_CUTOFF)


@query
def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's repeat purchase probability for the 90 days from 1 January 2026."""
    return loyalty.repeat_probabilities(tables.orders(spark, data_dir), TRAINING_CUTOFF)


@query
def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return loyalty.customer_segments(tables.orders(spark, data_dir))


@query
def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer that they had not purchased by the end of 2025."""
    return recommendations.recommend(tables.orders(spark, data_dir), TRAINING_CUTOFF)


@query
def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order counts per state for March 2026."""
    return demand.forecast_orders(tables.orders(spark, data_dir), FORECAST_CUTOFF)


@query
def detect_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by anomaly score relative to their customer's and product's other orders."""
    orders = tables.orders(spark, data_dir)
    payments = tables.payments(spark, data_dir)
    return anomalies.score_order_anomalies(orders, payments)
