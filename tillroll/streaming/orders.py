"""Streaming jobs that process orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total, sum_or_zero
from tillroll.functions.text import normalize_code
from tillroll.functions.times import day_of, months_apart
from tillroll.operators.frames import union_all
from tillroll.operators.intervals import with_run_start
from tillroll.operators.ranking import top_rows_per_group
from tillroll.plans.ingest.loads import QUARANTINE_COLUMNS, refused_text, stored_columns
from tillroll.plans.sales.rankings import (
    ranking_sort_order,
    customer_totals,
    join_top_customers,
)
from tillroll.sources.files import read_parquet
from tillroll.sources.layouts import ORDERS
from tillroll.sources.logs import BUCKET, TOMBSTONE, KeyedTable
from tillroll.sources.records import parse_records
from tillroll.sources.sinks import publish_report
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.base import StreamingJob
from tillroll.workspace import materialize


class OrderLoader(StreamingJob):
    """Parses order CSV lines, appends valid records to a table and quarantines the rest."""

    reuses_batch = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = VersionedTable(spark, f"{folder}/accepted")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def transform(self, lines: DataFrame) -> DataFrame:
        parsed_df = parse_records(lines, ORDERS).withColumnRenamed("fault", "reason")
        return parsed_df.withColumn("line", refused_text())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.isnull("reason")
        self.quarantine.commit(
            batch_df.filter(~is_valid).select(*QUARANTINE_COLUMNS), batch_id
        )
        self.output.commit(
            batch_df.filter(is_valid).select(*stored_columns(ORDERS)), batch_id
        )

    def result(self) -> DataFrame:
        """Return the accepted and quarantined row counts and the accepted amount per file."""
        committed_versions = self.output.versions()
        return (
            union_all(
                [
                    self.output.read(committed_versions),
                    self.quarantine.read(committed_versions),
                ]
            )
            .groupBy("file_name")
            .agg(
                F.count_if(F.isnull("reason")).alias("accepted_rows"),
                F.count("reason").alias("quarantined_rows"),
                sum_or_zero(order_total()).alias("accepted_amount"),
            )
        )


class TopCustomers(StreamingJob):
    """Replaces the published top-customer report after each batch.

    Refunds can reduce totals, so totals are stored for all customers, not just the top N. A batch
    emits only the totals that changed. The top N customers of each bucket are also stored, and
    only buckets with changes are re-ranked.
    """

    output_mode = "update"
    reuses_batch = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        count: int = 10,
        buckets: int = 256,
    ) -> None:
        super().__init__(spark, folder)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", ["customer_id"], buckets=buckets
        )
        self.output = VersionedTable(spark, f"{folder}/leaders")
        self.report_path = f"{folder}/report"
        self._customers = customers
        self._count = count

    def transform(self, orders: DataFrame) -> DataFrame:
        return customer_totals(orders)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        in_changed_bucket = self.totals.touched_by(
            self.totals.upsert(batch_df, batch_id)
        )
        totals = self.totals.read(batch_id + 1, in_changed_bucket).select(
            "*", self.totals.bucket()
        )
        top_df = top_rows_per_group(
            totals, [BUCKET], ranking_sort_order(), self._count
        ).drop("place")
        if batch_id:
            top_df = top_df.unionByName(
                self.output.latest(before=batch_id).filter(~in_changed_bucket)
            )
        top_df = materialize(top_df, "leaders")
        report = join_top_customers(top_df.drop(BUCKET), self._customers, self._count)
        publish_report(report, self.report_path)
        self.output.commit(top_df, batch_id)

    def result(self) -> DataFrame:
        return read_parquet(self.spark, self.report_path)


class DailyStateSales(StreamingJob):
    """Maintains daily sales per state, and quarantines orders that arrive after their month closes.

    A month stays open for ``grace_months`` more monthly deliveries. Lateness is based on each
    row's ``file_month`` rather than a watermark, so it doesn't depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_months: int = 1) -> None:
        super().__init__(spark, folder)
        self.output = VersionedTable(spark, f"{folder}/days")
        self.too_late = VersionedTable(spark, f"{folder}/too_late")
        self._grace_months = grace_months

    def transform(self, orders: DataFrame) -> DataFrame:
        is_late = months_apart(day_of("created_at"), "file_month") > self._grace_months
        return orders.filter(all_not_null("created_at")).withColumn("late", is_late)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("late")
        self.too_late.commit(batch_df.filter(is_late).drop("late"), batch_id)
        daily_df = batch_df.groupBy(
            day_of("created_at").alias("order_day"),
            normalize_code("state").alias("state"),
        ).agg(
            F.count_if(~is_late).alias("order_rows"),
            sum_or_zero(F.when(~is_late, order_total())).alias("total_amount"),
            F.count_if(is_late).alias("too_late_rows"),
        )
        previous_df = self.output.latest(before=batch_id)
        if previous_df is not None:
            sums = (F.sum(name).alias(name) for name in daily_df.columns[2:])
            daily_df = (
                daily_df.unionByName(previous_df)
                .groupBy("order_day", "state")
                .agg(*sums)
            )
        self.output.commit(daily_df, batch_id)

    def result(self) -> DataFrame:
        return self.output.read(self.output.versions()[-1:])


class OrderSessions(StreamingJob):
    """Sessionizes each customer's orders, merging sessions when a late order bridges a gap.

    Spark's session windows can't reopen a session once it has been emitted, so sessions are merged
    in the output table. Orders less than ``session_gap`` apart always share a session, so they are
    pre-aggregated into tumbling windows of that length. This bounds the rows per customer by the
    time range rather than the order count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder)
        self.output = KeyedTable(
            spark, f"{folder}/sessions", ["customer_id", "session_start"]
        )
        self._pause = session_gap

    def transform(self, orders: DataFrame) -> DataFrame:
        return orders.filter(all_not_null("customer_id", "created_at")).select(
            "customer_id", "created_at", order_total().alias("total_amount")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tumbling_window = F.window(
            "created_at", f"{int(self._pause.total_seconds())} seconds"
        )
        sessions = batch_df.groupBy("customer_id", tumbling_window).agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count("*").alias("order_rows"),
            F.sum("total_amount").alias("total_amount"),
            F.lit(True).alias("is_new"),
        )
        if batch_id:
            existing_sessions = self.output.look_up(batch_df, before=batch_id)
            sessions = union_all(
                [sessions, existing_sessions.withColumn("is_new", F.lit(False))]
            )
        self.output.upsert(self._changes(sessions), batch_id)

    def _changes(self, sessions: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
        is_merged = ~F.col("is_new") & (F.col("session_start") > F.col("run_start"))
        return (
            with_run_start(
                sessions, "customer_id", "session_start", "session_end", self._pause
            )
            .groupBy("customer_id", "run_start")
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum("order_rows").alias("order_rows"),
                F.sum("total_amount").alias("total_amount"),
                F.bool_or("is_new").alias("changed"),
                F.collect_list(F.when(is_merged, F.col("session_start"))).alias(
                    "absorbed"
                ),
            )
            .filter("changed")
            .withColumn(
                "session_start",
                F.explode(F.array_append("absorbed", F.col("run_start"))),
            )
            .select(
                *(
                    "customer_id",
                    "session_start",
                    "session_end",
                    "order_rows",
                    "total_amount",
                ),
                (F.col("session_start") != F.col("run_start")).alias(TOMBSTONE),
            )
        )
