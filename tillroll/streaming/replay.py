"""Utilities for backfilling a streaming job by replaying stored tables in delivery order."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import filesystem
from tillroll.sources.sinks import overwrite_parquet
from tillroll.streaming.base import StreamingJob, read_parquet_stream
from tillroll.workspace import scratch_path

_DELIVERY = "delivery"


class Replay:
    """Stages a copy of a table, partitioned by delivery, to feed a stream's source directory."""

    def __init__(self, table: DataFrame, delivery_key: Column) -> None:
        self._spark = table.sparkSession
        folder = scratch_path(self._spark, "replay")
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        overwrite_parquet(
            table.withColumn(_DELIVERY, delivery_key), self._waiting, [_DELIVERY]
        )
        if not self.pending():
            # Stage one empty delivery for an empty table, so the job still writes its tables.
            table.write.parquet(f"{self._waiting}/{_DELIVERY}=0")
        filesystem.make_folder(self._spark, self._inbox)
        self.stream = read_parquet_stream(self._spark, self._inbox, table.schema)

    def pending(self) -> list[str]:
        """Return the delivery partitions that haven't been released, in order."""
        names = filesystem.list_names(self._spark, self._waiting)
        return [name for name in names if name.startswith(f"{_DELIVERY}=")]

    def release(self, deliveries: Iterable[str]) -> None:
        """Move the given deliveries into the source directory, skipping any that aren't pending."""
        for name in sorted(set(deliveries).intersection(self.pending())):
            filesystem.move(
                self._spark, f"{self._waiting}/{name}", f"{self._inbox}/{name}"
            )


def by_month(table: DataFrame) -> Replay:
    """Create a replay with one delivery per ``file_month``."""
    return Replay(table, F.col("file_month"))


def backfill(job: StreamingJob, *replays: Replay, runs: int = 3) -> DataFrame:
    """Replay all deliveries in order over at most ``runs`` runs of the job and return its result.

    The job stops after each run and resumes from its checkpoint for the next.
    """
    deliveries = sorted({name for replay in replays for name in replay.pending()})
    deliveries_per_run = max(1, math.ceil(len(deliveries) / runs))
    for start in range(0, len(deliveries), deliveries_per_run):
        for replay in replays:
            replay.release(deliveries[start : start + deliveries_per_run])
        job.catch_up(*(replay.stream for replay in replays))
    return job.result()
