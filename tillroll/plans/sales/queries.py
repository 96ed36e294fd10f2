"""Named sales queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.catalog import query
from tillroll.plans.sales import estimates, rankings, trends, velocity
from tillroll.plans.sales.refresh import RunningTotals
from tillroll.sources import tables
from tillroll.workspace import scratch_path


@query
def order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, aggregate the customer's orders over the trailing hour and day."""
    return velocity.order_velocity(tables.orders(spark, data_dir))


@query
def sum_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total order value per customer."""
    return rankings.customer_totals(tables.orders(spark, data_dir))


@query
def sort_totals_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer totals in descending order."""
    return rankings.customer_totals(tables.orders(spark, data_dir)).orderBy(
        *rankings.ranking_sort_order()
    )


@query
def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest customer totals in descending order."""
    return rankings.get_top_totals(
        rankings.customer_totals(tables.orders(spark, data_dir))
    )


@query
def join_totals_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer totals to customer name and email, dropping unmatched IDs."""
    totals = rankings.customer_totals(tables.orders(spark, data_dir))
    return rankings.join_customers(totals, tables.customers(spark, data_dir))


@query
def project_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-customer report's four columns directly from the stored tables."""
    return rankings.top_customers(
        tables.orders(spark, data_dir), tables.customers(spark, data_dir)
    )


@query
def rank_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by order value, with name and email."""
    return rankings.full_ranking(
        tables.orders(spark, data_dir), tables.customers(spark, data_dir)
    )


@query
def top_customers_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by order value for each state and month."""
    return rankings.top_customers_by_state_month(
        tables.orders(spark, data_dir), tables.customers(spark, data_dir)
    )


@query
def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as A, B or C, with cutoffs at 80% and 95% of cumulative order value."""
    return rankings.abc_classes(tables.orders(spark, data_dir))


@query
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return rankings.rfm_scores(tables.orders(spark, data_dir))


@query
def refresh_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill past months, load the latest incrementally and return the top ten per batch."""
    orders = tables.orders(spark, data_dir)
    latest_month = orders.agg(F.max("file_month")).first()[0]
    totals = RunningTotals(spark, scratch_path(spark, "customer-totals"))
    totals.refresh(orders.filter(F.col("file_month") < latest_month))
    totals.refresh(orders)
    return totals.leaders()


@query
def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, value and buyers by month, state and product, with subtotals."""
    return trends.sales_rollup(tables.orders(spark, data_dir))


@query
def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly sales, growth and year-to-date total."""
    return trends.product_monthly_trend(tables.orders(spark, data_dir))


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each month's new customers order again in later months."""
    return trends.cohort_retention(tables.orders(spark, data_dir))


@query
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in two or more daily customer baskets, with their lift."""
    return trends.products_bought_together(tables.orders(spark, data_dir))


@query
def approx_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by state and month, with subtotals for each and a grand total."""
    return estimates.buyers_by_state(tables.orders(spark, data_dir))


@query
def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over trailing 7-day and 30-day windows for each day."""
    return estimates.rolling_buyers(tables.orders(spark, data_dir))


@query
def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per state."""
    return estimates.order_total_quantiles(tables.orders(spark, data_dir))


@query
def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that appear in at least 0.5% of orders, with estimated counts."""
    return estimates.frequent_keys(tables.orders(spark, data_dir))
