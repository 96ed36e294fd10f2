"""Log-structured tables for streaming appends and key lookups whose cost scales with batch size.

Rows are sorted by the hash bucket of their key and written in small Parquet pages. A lookup filters
on the buckets of its keys, so Parquet can use page statistics to skip the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.operators.joins import skew_join
from tillroll.sources.versioned import VersionedTable

BUCKET = "_bucket"
TOMBSTONE = "_removed"

_VERSION = "_version"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}
# At this many keys per bucket, fewer than 2% of the buckets can be pruned.
_KEYS_TO_FILL_A_BUCKET = 4


class BucketedLog:
    """An append-only, hash-bucketed log with versions numbered from 0.

    Compaction is tiered: every ``fan_in`` versions are merged into a segment, every ``fan_in``
    segments are merged again, and so on. Rewrites per row and directories opened per read are
    therefore logarithmic in the number of versions.
    ``buckets`` and ``fan_in`` must not change for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        buckets: int = 4096,
        fan_in: int = 8,
    ) -> None:
        self.path = path
        self._appended = VersionedTable(spark, f"{path}/appended", _SMALL_PAGE_OPTIONS)
        self._merged = VersionedTable(spark, f"{path}/merged", _SMALL_PAGE_OPTIONS)
        self._key = key
        self._buckets = buckets
        self._fan_in = fan_in

    def bucket(self) -> Column:
        """Return the hash bucket expression for the key column."""
        return (
            F.pmod(F.xxhash64(self._key), F.lit(self._buckets))
            .cast("int")
            .alias(BUCKET)
        )

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version unless it is already committed, and read its rows back."""
        bucketed = df.select(
            "*", self.bucket(), F.lit(version).cast("long").alias(_VERSION)
        )
        committed = self._appended.commit(
            bucketed.sortWithinPartitions(BUCKET), version
        )
        first = self._first_merged(version)
        if first < version:
            compacted = self._settled(
                union_all(self._parts(first, version)), whole=first == 0
            )
            self._merged.commit(compacted.orderBy(BUCKET, self._key, _VERSION), version)
        return committed.select(*df.columns)

    def has(self, version: int) -> bool:
        """Return whether the version is fully committed."""
        return self._appended.has(version)

    def touched_by(self, df: DataFrame, num_keys: int | None = None) -> Column:
        """Build a pushdown predicate on ``BUCKET`` that matches the buckets of the keys in ``df``.

        If ``num_keys``, the estimated distinct key count, is too high for pruning to help, ``df``
        is not scanned and the predicate matches every bucket.
        """
        if num_keys is not None and num_keys >= _KEYS_TO_FILL_A_BUCKET * self._buckets:
            return F.lit(True)
        bucket_ids = sorted(
            row[0] for row in df.select(self.bucket()).distinct().collect()
        )
        return F.expr(f"{BUCKET} IN ({', '.join(map(str, bucket_ids or [-1]))})")

    def read(
        self, before: int | None = None, buckets: Column | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally ``before`` a version or filtered by ``buckets``."""
        last = next(self._appended.newest_first(before), None)
        if last is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        df = union_all(self._parts(0, last))
        df = df if buckets is None else df.filter(buckets)
        return self._settled(df, whole=True).drop(BUCKET, _VERSION, TOMBSTONE)

    def look_up(
        self, df: DataFrame, before: int, num_keys: int | None = None
    ) -> DataFrame:
        """Return rows matching the keys in ``df`` from the snapshot preceding version ``before``.

        ``num_keys``, the estimated distinct key count, may save a scan but never affects results.
        """
        snapshot = self.read(before, self.touched_by(df, num_keys))
        return skew_join(
            snapshot, df.select(self._key).distinct(), [self._key], "left_semi"
        )

    def _settled(self, df: DataFrame, whole: bool) -> DataFrame:
        """Return the live rows of a version range, which is the full history if ``whole``."""
        return df

    def _first_merged(self, version: int) -> int:
        span = 1
        while (version + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return version + 1 - span

    def _parts(self, first: int, last: int) -> Iterator[DataFrame]:
        while last >= first:
            is_compacted = self._first_merged(last) < last and self._merged.has(last)
            yield (self._merged if is_compacted else self._appended).read([last])
            last = (self._first_merged(last) if is_compacted else last) - 1


class KeyedTable(BucketedLog):
    """A merge-on-read table with one row per key, updated by writing only changed rows.

    Rows are bucketed and looked up by the first key column.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], **options: int
    ) -> None:
        super().__init__(spark, path, keys[0], **options)
        self._keys = keys

    def upsert(self, changes: DataFrame, version: int) -> DataFrame:
        """Insert or replace one row per key. A row whose ``TOMBSTONE`` is true deletes its key."""
        if TOMBSTONE not in changes.columns:
            changes = changes.withColumn(TOMBSTONE, F.lit(False))
        return self.append(changes, version)

    def _settled(self, df: DataFrame, whole: bool) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc(_VERSION))
        )
        latest = df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
        # Retain tombstones while an older segment may still contain their keys.
        return latest.filter(~F.col(TOMBSTONE)) if whole else latest
