"""Rank orders for manual review by anomaly score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total
from tillroll.functions.text import normalize_code
from tillroll.operators.joins import skew_join
from tillroll.operators.ranking import with_row_number
from tillroll.plans.sales.orders import current_orders, with_order_total
from tillroll.sources.layouts import ORDERS
from tillroll.workspace import materialize

# Smooth sparse customer and product histories with this many pseudo-orders, which follow the
# global distribution.
_PRIOR_ORDERS = 3


def _amount_bucket(amount: Column, log_base: float) -> Column:
    """Bucket amounts on a log scale, with a separate bucket for non-positive values."""
    return F.when(amount <= 0, -1000).otherwise(F.floor(F.log(log_base, amount)))


def _behavior_features() -> list[tuple[Column, dict[str, Column]]]:
    """Return the key and bucketed features of each entity type (product and customer)."""
    product_features = {
        "price": _amount_bucket(F.col("unit_price"), 2.0),
        "quantity": _amount_bucket(F.col("quantity"), 3.0),
    }
    customer_features = {
        "amount": _amount_bucket(order_total(), 3.0),
        "state": normalize_code("state"),
        "time_of_day": F.floor(F.hour("created_at") / 6),
        "payment_method": normalize_code("payment_method"),
    }
    return [
        (F.upper("product"), product_features),
        (F.col("customer_id"), customer_features),
    ]


def score_order_anomalies(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's review rank (``place``), anomaly score and ``main_reason``.

    Uses a histogram-based outlier score: for each feature, the log ratio of the most common
    bucket's frequency to that of the order's bucket, among the other orders of the same customer
    or product. Feature scores are summed, so 0 is an entirely typical order. Only the first
    payment method is taken from the payments; fraud labels are never used.
    """
    current = current_orders(orders).join(
        _first_payment_methods(payments), "order_id", "left"
    )
    current = materialize(
        current.select(*ORDERS.names, "payment_method"), "current-orders"
    )
    scored, features = with_order_total(current), []
    for entity_key, buckets in _behavior_features():
        # Struct equality treats null fields as equal, so null buckets also match in the join.
        bucket_cols = (bucket.alias(feature) for feature, bucket in buckets.items())
        join_key = F.struct(F.xxhash64(entity_key).alias("owner"), *bucket_cols).alias(
            "kind"
        )
        surprisals = _compute_surprisal(current.select(join_key), list(buckets))
        scored = skew_join(
            scored.select("*", join_key), surprisals, ["kind"], "left"
        ).drop("kind")
        features += buckets

    surprisal_cols = [
        F.col(f"{feature}_surprise").alias("surprise") for feature in features
    ]
    top_feature = F.greatest(
        *(
            F.struct(col, F.lit(-i).alias("earliest"))
            for i, col in enumerate(surprisal_cols)
        )
    )
    reason = F.when(
        top_feature["surprise"] > 0, F.get(F.lit(features), -top_feature["earliest"])
    )
    score = sum(map(F.zeroifnull, surprisal_cols)).cast("decimal(18,4)")
    output_cols = ["order_id", "customer_id", "product", "created_at", "total_amount"]
    scored = scored.select(
        *output_cols, score.alias("anomaly_score"), reason.alias("main_reason")
    )
    ranked = with_row_number(scored, [F.desc("anomaly_score"), F.asc("order_id")])
    return ranked.select("place", *scored.columns)


def _first_payment_methods(payments: DataFrame) -> DataFrame:
    first_attempt = F.min(F.struct("processed_at", "payment_method"))
    return (
        payments.filter(all_not_null("order_id", "processed_at", "payment_method"))
        .groupBy("order_id")
        .agg(first_attempt["payment_method"].alias("payment_method"))
    )


def _compute_surprisal(orders: DataFrame, features: list[str]) -> DataFrame:
    """Compute ``<feature>_surprise`` per ``kind``, a struct of an entity and its feature buckets.

    Orders are pre-aggregated, so even a hot key has only one row per bucket combination.
    Surprisals are decimals to keep sums deterministic, and are null when the bucket is null.
    """
    counts = materialize(
        orders.select("kind.*").groupBy("owner", *features).count(), "habits"
    )
    global_priors = _compute_global_priors(counts, features)
    for feature in features:
        priors = global_priors.filter(F.col("aspect") == feature).select(
            "band", "prior", "most"
        )
        priors = priors.toDF("band", f"{feature}_prior", f"{feature}_most")
        bucketed = counts.withColumn("band", F.col(feature).cast("string"))
        counts = skew_join(bucketed, priors, ["band"], "left").drop("band")

    weights, surprisal_cols = {}, []
    for feature in features:
        # Leave-one-out count: score each order against only the entity's other orders.
        other_count = F.sum("count").over(Window.partitionBy("owner", feature)) - 1
        weight_col = f"{feature}_weight"
        weights[weight_col] = other_count + F.col(f"{feature}_prior")
        max_weight = F.max(F.greatest(weight_col, f"{feature}_most")).over(
            Window.partitionBy("owner")
        )
        surprisal = F.log(max_weight / F.col(weight_col)).cast("decimal(8,4)")
        surprisal_cols.append(surprisal.alias(f"{feature}_surprise"))
    weighted = counts.repartition("owner").withColumns(weights)
    join_key = F.struct("owner", *features).alias("kind")
    return materialize(weighted.select(join_key, *surprisal_cols), "surprises")


def _compute_global_priors(counts: DataFrame, features: list[str]) -> DataFrame:
    """Compute each bucket's pseudo-count (``prior``) and the maximum per feature (``most``)."""
    observations = (
        F.struct(
            F.lit(feature).alias("aspect"), F.col(feature).cast("string").alias("band")
        )
        for feature in features
    )
    buckets = counts.select("count", F.inline(F.array(*observations))).filter(
        all_not_null("band")
    )
    buckets = buckets.groupBy("aspect", "band").agg(F.sum("count").alias("orders"))
    totals = buckets.groupBy("aspect").agg(
        (_PRIOR_ORDERS / F.sum("orders")).alias("unit"), F.max("orders").alias("most")
    )
    global_priors = skew_join(buckets, totals, ["aspect"]).selectExpr(
        "aspect", "band", "unit * orders AS prior", "unit * most AS most"
    )
    return materialize(global_priors, "shop-habits")
