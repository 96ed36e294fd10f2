"""SparkSession helpers. The CLI creates a session; library functions use the caller's."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The default of 100 is too small for jobs that reuse plans across iterations or batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str = "tillroll", options: Mapping[str, object] | None = None
) -> SparkSession:
    """Create or reuse a session. Set the master through ``spark-submit`` or ``options``."""
    settings = {**_DEFAULT_OPTIONS, **(options or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, leaving the original session unchanged."""
    cloned = spark.newSession()
    inherited_conf = cloned.conf.getAll
    for key, value in {**spark.conf.getAll, **options}.items():
        if inherited_conf.get(key) == value:
            continue
        try:
            cloned.conf.set(key, value)
        except AnalysisException:
            # A repeated getOrCreate call can record core and static options that can't be set
            # at runtime, so only fail for explicit overrides.
            if key in options:
                raise
    return cloned


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
