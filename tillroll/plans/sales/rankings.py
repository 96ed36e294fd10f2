"""Customers ranked and classed by what they ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total, safe_divide, sum_or_zero
from tillroll.functions.text import normalize_code
from tillroll.functions.times import day_of, month_of
from tillroll.operators.joins import salted_join
from tillroll.operators.quantiles import exact_percentiles
from tillroll.operators.ranking import (
    running_totals,
    top_rows_per_group,
    with_row_number,
)
from tillroll.workspace import materialize

_CONTACT_COLUMNS = ("customer_id", "name", "email")


def ranking_sort_order() -> list[Column]:
    """The order of every ranking: largest total first, ties to the lower id, nulls last."""
    return [F.desc_nulls_last("total_amount"), F.asc_nulls_last("customer_id")]


def customer_totals(orders: DataFrame) -> DataFrame:
    """``total_amount`` per customer id. Null totals are skipped, and null ids form one group.

    Orders that have a ``total_amount`` count with it, and others with price times quantity.
    """
    amount = (
        F.col("total_amount") if "total_amount" in orders.columns else order_total()
    )
    return orders.groupBy("customer_id").agg(F.sum(amount).alias("total_amount"))


def get_top_totals(totals: DataFrame, count: int = 10) -> DataFrame:
    """The first ``count`` customers by total, found without sorting the rest."""
    return totals.orderBy(*ranking_sort_order()).limit(count)


def join_customers(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Put name and e-mail after the id. Unknown ids give no row; repeated ones give several."""
    return salted_join(customers.select(*_CONTACT_COLUMNS), totals, ["customer_id"])


def join_top_customers(
    totals: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """``attach_customers`` for the first ``count`` totals, which are few enough to broadcast.

    The list is cut before customers are attached, so a null or unknown id uses up its place.
    """
    leaders = F.broadcast(get_top_totals(totals, count))
    return customers.select(*_CONTACT_COLUMNS).join(leaders, "customer_id")


def with_customer_name(ranking: DataFrame, customers: DataFrame) -> DataFrame:
    """Add one ``name`` to each row of a short ranking: its customer's lowest, or null.

    The ranking is written out first, so that its size is known and it can filter the customers
    without their being shuffled.
    """
    ranking = materialize(ranking, "ranking")
    names = (
        salted_join(
            customers, ranking.select("customer_id"), ["customer_id"], "left_semi"
        )
        .groupBy("customer_id")
        .agg(F.min("name").alias("name"))
    )
    return ranking.join(names, "customer_id", "left")


def top_customers(
    orders: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """The customers who ordered most by value, with name and e-mail."""
    return join_top_customers(customer_totals(orders), customers, count)


def full_ranking(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer's ``place`` by order value. Null and unknown ids leave gaps."""
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_rows"), F.sum(order_total()).alias("total_amount")
    )
    return join_customers(
        with_row_number(totals, ranking_sort_order()), customers
    ).select("place", "customer_id", "name", "email", "order_rows", "total_amount")


def top_customers_by_state_month(
    orders: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """The best customers of each state and month."""
    totals = (
        orders.filter(all_not_null("customer_id", "created_at"))
        .groupBy(
            normalize_code("state").alias("state"),
            month_of("created_at").alias("order_month"),
            "customer_id",
        )
        .agg(F.sum(order_total()).alias("total_amount"))
    )
    best = top_rows_per_group(
        totals, ["state", "order_month"], ranking_sort_order(), count
    )
    return with_customer_name(best, customers).select(
        "state", "order_month", "place", "customer_id", "name", "total_amount"
    )


def abc_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Class customers with a positive total by the share of all value that ranks above them."""
    totals = customer_totals(orders.filter(all_not_null("customer_id"))).filter(
        "total_amount > 0"
    )
    running = F.col("running")
    grand_total = F.col("running_total")
    above = (running - F.col("total_amount")) * 100
    abc_class = (
        F.when(above < grand_total * a_percent, "A")
        .when(above < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return running_totals(
        totals, ranking_sort_order(), {"running": F.col("total_amount")}
    ).select(
        *totals.columns,
        safe_divide(running, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def rfm_metrics(orders: DataFrame) -> DataFrame:
    """Per customer, ``recency_days`` before the newest order of all, rows and total."""
    figures = materialize(
        orders.filter(all_not_null("customer_id", "created_at"))
        .groupBy("customer_id")
        .agg(
            F.max(day_of("created_at")).alias("last_day"),
            F.count("*").alias("order_rows"),
            sum_or_zero(order_total()).alias("total_amount"),
        ),
        "customer-figures",
    )
    recency = F.datediff(figures.agg(F.max("last_day")).scalar(), "last_day")
    return figures.select(
        "customer_id", recency.alias("recency_days"), "order_rows", "total_amount"
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and value; equal values score alike.

    A score is 1 plus the whole fifths of customers who are strictly worse. That is the number of
    quintile bounds the customer exceeds, so twelve exact bounds stand in for three rankings.
    """
    figures = rfm_metrics(orders)
    merits = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_rows"),
        "monetary_score": F.col("total_amount"),
    }
    fifths = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    values = figures.withColumns(merits).unpivot([], list(merits), "score", "merit")
    bounds = {
        row.score: [row[name] for name in fifths]
        for row in exact_percentiles(values, ["score"], "merit", fifths).collect()
    }
    return figures.withColumns(
        {
            score: sum(
                ((merit > bound).cast("int") for bound in bounds.get(score, ())),
                F.lit(1),
            )
            for score, merit in merits.items()
        }
    )
