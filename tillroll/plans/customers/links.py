"""Link accounts that share a tax id or e-mail address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.text import email_key, tax_id_key
from tillroll.operators.graphs import connected_components, nearest_sources
from tillroll.operators.joins import salted_join


def account_keys(customers: DataFrame) -> DataFrame:
    """Return the distinct pairs of account (``node``) and valid tax id or e-mail (``key``).

    E-mails contain an '@' and tax ids contain only digits, so the two key types never collide.
    """
    keys = F.array(tax_id_key("tax_id"), email_key("email"))
    memberships = customers.select(
        F.col("customer_id").alias("node"), F.explode(keys).alias("key")
    )
    return memberships.filter(all_not_null("node", "key")).distinct()


def account_groups(customers: DataFrame) -> DataFrame:
    """Return each account with the lowest id and the size of its connected component."""
    components = connected_components(account_keys(customers))
    return (
        customers.select("customer_id")
        .filter(all_not_null("customer_id"))
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("group_id"),
            F.coalesce("component_size", F.lit(1)).alias("group_size"),
        )
    )


def fraud_distances(
    customers: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each account's hop count to the nearest account with a fraudulent payment.

    Accounts with no path to a flagged account are omitted.
    """
    fraud_order_ids = (
        payments.filter("fraud_check.is_fraud").select("order_id").distinct()
    )
    buyers = salted_join(orders, fraud_order_ids, ["order_id"], "left_semi").select(
        "customer_id"
    )
    flagged = (
        customers.select("customer_id")
        .distinct()
        .join(buyers.distinct(), "customer_id")
    )
    distances = nearest_sources(account_keys(customers), flagged.toDF("node"))
    return distances.withColumnsRenamed(
        {"node": "customer_id", "source": "nearest_flagged_id"}
    )
