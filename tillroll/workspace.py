"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and gives
the planner its true size, so that it is broadcast only when it really is small.
"""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.filesystem import OwnedFolder

_NARROW_ROWS_PER_FILE = 500_000

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillroll-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _local_scratch_root()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{_scope.get() or shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, estimated_rows: int | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and return a scan of that table.

    Each task writes a file, so a narrow table in a job partitioned for wide tables produces
    thousands of small files. If ``estimated_rows`` is given, the output is repartitioned into
    full-size files instead, without preserving row order. Upstream parallelism is unchanged.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    if estimated_rows is not None:
        df = df.repartition(estimated_rows // _NARROW_ROWS_PER_FILE + 1)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch tables in a new directory and delete it on exit.

    DataFrames are lazy and may read scratch tables, so write or collect them inside the block.
    """
    scratch_dir = OwnedFolder(spark, shared_root(spark), f"run-{uuid.uuid4().hex}")
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()
