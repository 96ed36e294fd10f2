"""Streaming jobs that process payment attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.functions.text import normalize_code
from tillroll.sources.logs import KeyedTable
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.base import StreamingJob, is_first_seen, with_batch_time

# In ascending precedence, to break ties between attempts with the same timestamp.
_STATUSES = ["unknown", "declined", "approved"]


class UniquePayments(StreamingJob):
    """Deduplicates payments, appending each when first seen, however late its duplicates arrive.

    Uses an aggregation instead of ``dropDuplicates``, which would shuffle every duplicate of a
    payment to one task and couldn't select the earliest month among the duplicates in a batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = VersionedTable(spark, f"{folder}/payments")

    def transform(self, payments: DataFrame) -> DataFrame:
        dedup_keys = [
            "order_id",
            "payment_method",
            "paid_amount",
            "approved",
            "processed_at",
        ]
        return (
            with_batch_time(payments)
            .groupBy(*dedup_keys, "fraud_check.is_fraud", "fraud_check.score")
            .agg(
                F.min("file_month").alias("first_file_month"),
                is_first_seen().alias("is_new"),
            )
            .filter("is_new")
            .drop("is_new")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.commit(batch_df, batch_id)


class PaymentStatus(StreamingJob):
    """Maintains each order's current payment status from attempts that may arrive out of order.

    State has one small entry per attempt rather than a list per order, so an order may have any
    number of attempts. A batch reads only the status table buckets that contain its orders.
    """

    output_mode = "update"
    reuses_batch = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = KeyedTable(spark, f"{folder}/statuses", ["order_id"])

    def transform(self, payments: DataFrame) -> DataFrame:
        approved = F.max("approved")
        status = (
            F.when(approved, "approved")
            .when(~approved, "declined")
            .otherwise("unknown")
        )
        return (
            with_batch_time(payments.filter(all_not_null("order_id", "processed_at")))
            .groupBy("order_id", F.col("processed_at").alias("last_processed_at"))
            .agg(
                status.alias("status"),
                is_first_seen().cast("long").alias("attempts"),
                (F.count_if("fraud_check.is_fraud") > 0).alias("ever_fraud"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch_df = batch_df.unionByName(
                self.output.look_up(batch_df, before=batch_id)
            )
        precedence = F.array_position(F.lit(_STATUSES), F.col("status"))
        updates_df = batch_df.groupBy("order_id").agg(
            F.max_by("status", F.struct("last_processed_at", precedence)).alias(
                "status"
            ),
            F.max("last_processed_at").alias("last_processed_at"),
            F.sum("attempts").alias("attempts"),
            F.bool_or("ever_fraud").alias("ever_fraud"),
        )
        self.output.upsert(updates_df, batch_id)


class DeclineRates(StreamingJob):
    """Tracks each payment method's decline rate over sliding windows and flags outages.

    ``alert`` is set when a window has at least ``min_payments`` attempts and more than half were
    declined.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        min_payments: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self.output = KeyedTable(
            spark, f"{folder}/windows", ["window_start", "payment_method"]
        )
        self._length, self._slide = length, slide
        self._min_payments = min_payments

    def transform(self, payments: DataFrame) -> DataFrame:
        attempts = F.col("payments")
        declines = F.col("declined")
        return (
            payments.filter(all_not_null("processed_at", "approved"))
            .withColumn("payment_method", normalize_code("payment_method"))
            .groupBy(
                F.window("processed_at", self._length, self._slide), "payment_method"
            )
            .agg(
                F.count("*").alias("payments"),
                F.count_if(~F.col("approved")).alias("declined"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                "payment_method",
                attempts,
                declines,
                (declines / attempts).alias("decline_rate"),
                ((attempts >= self._min_payments) & (declines * 2 > attempts)).alias(
                    "alert"
                ),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.upsert(batch_df, batch_id)
