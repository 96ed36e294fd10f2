"""Named customer queries over the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.catalog import query
from tillroll.plans.customers import links, matching, profiles
from tillroll.sources import tables


@query
def build_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with order metrics, top product and payment metrics."""
    return profiles.customer_summary(
        tables.customers(spark, data_dir),
        tables.orders(spark, data_dir),
        tables.payments(spark, data_dir),
    )


@query
def spend_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, buyer count and order value by declared interest."""
    return profiles.spend_by_interest(
        tables.customers(spark, data_dir), tables.orders(spark, data_dir)
    )


@query
def portfolio_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings by asset type and age band, with ages as of 1 April 2026."""
    return profiles.portfolio_by_age(
        tables.customers(spark, data_dir), date(2026, 4, 1)
    )


@query
def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by shared tax ids or e-mails."""
    return links.account_groups(tables.customers(spark, data_dir))


@query
def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hop count to the nearest account with known fraud."""
    return links.fraud_distances(
        tables.customers(spark, data_dir),
        tables.orders(spark, data_dir),
        tables.payments(spark, data_dir),
    )


@query
def match_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts that share no tax id or e-mail."""
    return matching.find_similar_accounts(tables.customers(spark, data_dir))


@query
def match_counter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve shop accounts and manually entered counter accounts to person ids."""
    counter_customers = tables.counter_customers(spark, data_dir)
    shop_customers = tables.customers(spark, data_dir).select(
        *counter_customers.columns
    )
    return matching.resolve_people(shop_customers.unionByName(counter_customers))
