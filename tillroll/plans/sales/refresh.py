"""Incrementally refresh customer totals by processing only new months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.conditions import any_of
from tillroll.functions.money import order_total
from tillroll.operators.frames import union_all
from tillroll.operators.ranking import top_rows_per_group
from tillroll.plans.sales.rankings import ranking_sort_order
from tillroll.sources.versioned import VersionedTable
from tillroll.workspace import materialize, scratch_scope


class RunningTotals:
    """A versioned table of customer totals and the top customers as of each applied month.

    Each run commits its totals and leaderboard atomically, and the leaderboard records which
    months were applied. A failed run therefore changes nothing, and no month is counted twice.
    """

    def __init__(self, spark: SparkSession, path: str, count: int = 10) -> None:
        self._table = VersionedTable(spark, path)
        self._count = count

    def totals(self) -> DataFrame | None:
        """Return each customer's total over the applied months, or None before the first run."""
        return self._table.latest()

    def leaders(self) -> DataFrame:
        """Return the top customers as of each applied ``file_month``."""
        return self._table.attached("leaders")

    def applied_months(self) -> list[date]:
        """Return the months included in the totals, in ascending order."""
        return _collect_file_months(self.leaders()) if self._table.versions() else []

    def refresh(self, orders: DataFrame) -> None:
        """Add the unapplied months in ``orders`` to the totals. Each month must be complete.

        Applied months are excluded by a filter pushed down to the scan. Months must arrive in
        order, because a late-arriving month would change published leaderboards.
        """
        applied = self.applied_months()
        new_orders = orders.filter(
            ~any_of(F.col("file_month") == month for month in applied)
        )
        new_months = _collect_file_months(new_orders)
        if applied and not new_months:
            return
        if applied and new_months[0] < applied[-1]:
            raise ValueError(
                f"month {new_months[0]} arrived after {applied[-1]} was applied"
            )

        with scratch_scope(orders.sparkSession):
            history = materialize(
                _build_total_history(new_orders, self.totals()), "steps"
            )
            totals = history.filter(F.isnull("until")).select(
                "customer_id", "total_amount"
            )
            leaders = _monthly_leaders(history, new_months, self._count)
            self._table.commit(totals, self._table.next_version(), leaders=leaders)


def _collect_file_months(df: DataFrame) -> list[date]:
    return sorted(
        row.file_month for row in df.select("file_month").distinct().collect()
    )


def _monthly_leaders(history: DataFrame, months: list[date], count: int) -> DataFrame:
    month = F.col("file_month")
    since = F.col("since")
    until = F.col("until")
    totals = history.withColumn(
        "file_month", F.explode(F.lit(months).cast("array<date>"))
    ).filter((since.isNull() | (month >= since)) & (until.isNull() | (month < until)))
    leaders = top_rows_per_group(totals, ["file_month"], ranking_sort_order(), count)
    return leaders.select(month, "place", "customer_id", "total_amount")


def _build_total_history(
    new_orders: DataFrame, stored_totals: DataFrame | None
) -> DataFrame:
    """Return each customer's running totals with their validity intervals, ``[since, until)``.

    A null bound is open-ended. Each window partition has at most one row per month plus the
    stored total.
    """
    deltas = new_orders.groupBy("customer_id", F.col("file_month").alias("since")).agg(
        F.sum(order_total()).alias("total_amount")
    )
    window = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("since"))
    total = F.sum("total_amount").over(window)
    until = F.lead("since").over(window)
    amounts = deltas if stored_totals is None else union_all([deltas, stored_totals])
    return amounts.withColumns({"total_amount": total, "until": until})
