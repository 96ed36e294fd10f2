"""Product recommendations based on the purchase history of all customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.times import start_of_day
from tillroll.operators.embedding import embed_rows
from tillroll.operators.joins import skew_join
from tillroll.operators.ranking import top_rows_per_group, with_row_number
from tillroll.plans.models.fitting import with_clusters
from tillroll.workspace import materialize

# Weight of a product's in-cluster buyer count relative to its global buyer count.
_PREFERENCE_CLUSTER_WEIGHT = 20


def recommend(
    orders: DataFrame, cutoff: date, count: int = 10, tastes: int = 12
) -> DataFrame:
    """Rank the top ``count`` products that each customer had not purchased before the cutoff.

    Customers are grouped into ``tastes`` preference clusters by their purchase embeddings, and
    all products are ranked per cluster. This avoids a customer-product cross join: a customer who
    purchased n products only needs their cluster's top n + ``count`` as candidates.
    """
    purchases = materialize(
        orders.filter(F.col("created_at") < start_of_day(cutoff))
        .filter(all_not_null("customer_id", "product"))
        .select("customer_id", F.upper("product").alias("product"))
        .distinct(),
        "purchases",
    )
    customers = purchases.groupBy("customer_id").agg(F.count("*").alias("products"))
    products = materialize(
        purchases.groupBy("product").agg(F.count("*").alias("buyers")), "products"
    )
    customers = materialize(
        _with_preference_cluster(customers, purchases, products, tastes), "tastes"
    )
    rankings = materialize(
        _rank_products_by_cluster(customers, purchases, products, tastes), "catalogues"
    )

    candidate_ranks = customers.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.col("products") + count))
    )
    candidates = skew_join(candidate_ranks, rankings, ["taste", "rank"])
    unpurchased = skew_join(
        candidates, purchases, ["customer_id", "product"], "left_anti"
    )
    recommendations = top_rows_per_group(
        unpurchased, ["customer_id"], [F.asc("rank")], count
    )
    return recommendations.select("customer_id", "place", "product")


def _with_preference_cluster(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, num_clusters: int
) -> DataFrame:
    """Add each customer's preference cluster as ``taste``.

    Heavy buyers and popular products are less informative, so they are down-weighted.
    """
    matrix_entries = skew_join(
        skew_join(purchases, customers, ["customer_id"]), products, ["product"]
    ).select(
        F.col("customer_id").alias("row"),
        F.xxhash64("product").alias("column"),
        (F.pow("products", -0.25) * F.pow("buyers", -0.25)).alias("weight"),
    )
    embeddings = materialize(
        embed_rows(materialize(matrix_entries, "cells")), "directions"
    )
    clustered = with_clusters(
        embeddings, "row", F.col("direction"), num_clusters, "taste"
    )
    return customers.join(
        clustered.select(F.col("row").alias("customer_id"), "taste"), "customer_id"
    )


def _rank_products_by_cluster(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, num_clusters: int
) -> DataFrame:
    """Rank all products within each preference cluster."""
    cluster_scores = skew_join(purchases, customers, ["customer_id"]).select(
        "taste", "product", F.lit(_PREFERENCE_CLUSTER_WEIGHT).alias("votes")
    )
    cluster_ids = F.explode(F.sequence(F.lit(0), F.lit(num_clusters - 1)))
    global_scores = products.withColumnRenamed("buyers", "votes").withColumn(
        "taste", cluster_ids
    )
    scores = (
        cluster_scores.unionByName(global_scores)
        .groupBy("taste", "product")
        .agg(F.sum("votes").alias("votes"))
    )
    ranked = with_row_number(scores, [F.desc("votes"), F.asc("product")], ["taste"])
    return ranked.select("taste", F.col("place").alias("rank"), "product")
