"""Streaming jobs that match orders with payments, regardless of which arrives first."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import order_total
from tillroll.functions.times import to_interval
from tillroll.operators.frames import union_all
from tillroll.operators.joins import many_to_many_join
from tillroll.plans.payments.attempts import declined_legitimate
from tillroll.sources.logs import TOMBSTONE, BucketedLog, KeyedTable
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.base import StreamingJob
from tillroll.workspace import materialize

_ATTEMPT_COLUMNS = ("payment_method", "processed_at")


def _select_orders(df: DataFrame) -> DataFrame:
    return df.filter(~all_not_null("declined")).drop("declined", *_ATTEMPT_COLUMNS)


def _select_declines(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null("declined")).select("order_id", *_ATTEMPT_COLUMNS)


class _OrderLog(BucketedLog):
    """A log that accepts both orders and declines but keeps only orders on read or compaction."""

    def _settled(self, df: DataFrame, whole: bool) -> DataFrame:
        return _select_orders(df) if "declined" in df.columns else df


class DeclinedOrders(StreamingJob):
    """Appends each declined but legitimate payment with its order, once both have arrived.

    A payment matches if it was processed between ``created_at - before`` and
    ``created_at + after``. Either side may be months late, so state can never be evicted. Spark's
    stream-stream join would hold all orders in state and send a hot order ID to a single task.
    Instead, each side is logged to Parquet, and a batch looks up only its own order IDs in the
    other side's log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        before: timedelta = timedelta(days=1),
        after: timedelta = timedelta(days=30),
    ) -> None:
        super().__init__(spark, folder)
        self.orders = _OrderLog(spark, f"{folder}/orders", "order_id")
        self.declines = BucketedLog(spark, f"{folder}/declines", "order_id")
        self.output = VersionedTable(spark, f"{folder}/pairs")
        self._before = to_interval(before)
        self._after = to_interval(after)

    def transform(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        order_side = orders.filter(all_not_null("order_id", "created_at")).select(
            "order_id", "state", order_total().alias("total_amount"), "created_at"
        )
        payment_side = declined_legitimate(
            payments.filter(all_not_null("order_id", "processed_at"))
        )
        # This flag lets a scan of one side skip the other side's files. Data skipping doesn't
        # work on timestamp_ntz columns.
        payment_side = payment_side.select(
            "order_id", *_ATTEMPT_COLUMNS, F.lit(True).alias("declined")
        )
        return union_all([order_side, payment_side])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        created_at = F.col("created_at")
        processed_at = F.col("processed_at")
        logged_df, id_counts = self._log(batch_df, batch_id)
        new_orders = _select_orders(logged_df)
        new_declines = self.declines.append(_select_declines(logged_df), batch_id)

        # Adding new_order to the join key matches new orders with all declines and old orders
        # with new declines, but never old orders with old declines.
        orders = new_orders.withColumn("new_order", F.lit(True))
        declines = new_declines.withColumn("new_order", F.explode(F.lit([True, False])))
        if batch_id:
            old_orders = self.orders.look_up(
                new_declines, batch_id, id_counts.get("declines")
            )
            old_orders = materialize(old_orders, "old-orders")
            old_declines = self.declines.look_up(
                new_orders, batch_id, id_counts.get("orders")
            )
            old_declines = materialize(old_declines, "old-declines")
            orders = orders.unionByName(
                old_orders.withColumn("new_order", F.lit(False))
            )
            declines = declines.unionByName(
                old_declines.withColumn("new_order", F.lit(True))
            )
        matched_df = (
            many_to_many_join(orders, declines, ["order_id", "new_order"])
            .filter(
                processed_at.between(
                    created_at - self._before, created_at + self._after
                )
            )
            .select(
                "order_id",
                "state",
                "payment_method",
                "total_amount",
                created_at,
                processed_at,
            )
        )
        self.output.commit(matched_df, batch_id)

    def _log(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, dict[str, int]]:
        """Log both sides in one pass, since each action on a batch rereads both streams' files.

        Returns a scan of the logged rows and the approximate distinct order ID count per side.
        Counts are collected during the write, so they are omitted if a previous attempt already
        logged the batch.
        """
        if self.orders.has(batch_id):
            return self.orders.append(batch_df, batch_id), {}
        order_id = F.col("order_id")
        is_declined = all_not_null("declined")
        id_counts = Observation()
        batch_df = batch_df.observe(
            id_counts,
            F.approx_count_distinct(F.when(~is_declined, order_id)).alias("orders"),
            F.approx_count_distinct(F.when(is_declined, order_id)).alias("declines"),
        )
        return self.orders.append(batch_df, batch_id), id_counts.get


class UnpaidOrders(StreamingJob):
    """Maintains a table of overdue orders: those with no approved payment within ``payment_term``.

    The event-time clock is the latest payment timestamp seen. Unpaid orders that aren't due yet
    are held in a small pending table until the clock passes their due time. An on-time payment
    that arrives late removes its order from the overdue table. Batches never read that table.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        payment_term: timedelta = timedelta(hours=72),
    ) -> None:
        super().__init__(spark, folder)
        self.clock = VersionedTable(spark, f"{folder}/clock")
        self.waiting = VersionedTable(spark, f"{folder}/waiting")
        self.output = KeyedTable(spark, f"{folder}/overdue", ["order_id"])
        self._term = to_interval(payment_term)

    def transform(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        events = [
            orders.select("order_id", "created_at").filter(
                all_not_null("order_id", "created_at")
            ),
            # A payment with a null order ID matches no order but still advances the clock.
            payments.select("order_id", "processed_at", "approved").filter(
                all_not_null("processed_at")
            ),
        ]
        return (
            union_all(events)
            .groupBy("order_id")
            .agg(
                F.min("created_at").alias("created_at"),
                F.min(F.when(F.col("approved"), F.col("processed_at"))).alias(
                    "paid_at"
                ),
                F.max("processed_at").alias("clock"),
            )
            .withColumn("due_at", F.col("created_at") + self._term)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = batch_df.select(
            "order_id",
            "created_at",
            "due_at",
            (F.col("paid_at") <= F.col("due_at")).eqNullSafe(True).alias("paid"),
            "clock",
        )
        paid, was_past_due = F.col("paid"), F.lit(False)
        previous_clock = self.clock.latest(before=batch_id)
        if previous_clock is not None:
            orders = _upsert_pending_orders(
                orders, self.waiting.latest(before=batch_id)
            )
            orders = union_all([orders, previous_clock])
            was_past_due = _is_overdue(previous_clock)

        # In a single pass, compute the latest event time and drop orders that neither table needs.
        metrics = Observation()
        orders = orders.observe(
            metrics, F.max("clock").cast("string").alias("clock")
        ).drop("clock")
        needs_write = all_not_null("created_at") & (~paid | was_past_due)
        orders = materialize(orders.filter(needs_write), "batch")
        now = F.lit(metrics.get["clock"]).cast("timestamp_ntz").alias("clock")

        due = _is_overdue(
            self.clock.commit(
                self.spark.range(1, numPartitions=1).select(now), batch_id
            )
        )
        self.waiting.commit(orders.filter(~paid & ~due), batch_id)
        self.output.upsert(
            orders.filter(paid | due).withColumnRenamed("paid", TOMBSTONE), batch_id
        )


def _upsert_pending_orders(orders: DataFrame, pending_orders: DataFrame) -> DataFrame:
    """Return the batch's orders plus the pending orders that they don't replace.

    Order IDs are unique on each side, which bounds the window partition size. A join would sort
    in the tasks that update streaming state, which already use the most memory.
    """
    df = union_all([orders.withColumn("in_batch", F.lit(True)), pending_orders])
    is_unique = F.count("*").over(Window.partitionBy("order_id")) == 1
    return (
        df.withColumn("alone", is_unique)
        .filter("in_batch OR alone")
        .drop("in_batch", "alone")
    )


def _is_overdue(clock_df: DataFrame) -> Column:
    """Return whether ``due_at`` precedes the time in the one-row ``clock_df`` (false if null)."""
    # Collect the timestamp as a string to avoid time zone conversion.
    now = clock_df.select(F.col("clock").cast("string")).first()[0]
    return (F.col("due_at") < F.lit(now).cast("timestamp_ntz")).eqNullSafe(True)
