"""Writers for Parquet tables and the CSV and JSON Lines source formats."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillroll import filesystem
from tillroll.sources.files import CsvDialect
from tillroll.sources.layouts import Field, Layout
from tillroll.workspace import scratch_path

# Dialect for reading exported CSV. Values are written unchanged, so they may contain line breaks.
EXPORT_DIALECT = CsvDialect(multiline=True)


def validate_output_path(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise if overwriting the ``output`` directory would delete one of the inputs."""
    for path in inputs:
        if filesystem.contains(spark, output, path):
            raise ValueError(f"writing to {output} would remove the input {path}")


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet directory and read it back.

    Partitioned output is rebalanced first to produce evenly sized files: small partitions get one
    file each, and large ones are split across tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report to a staging directory, move it to ``path`` and read it back.

    The previous report stays in place until the new one is complete. It is then archived in the
    sibling directory ``_<name>.superseded``, and is never deleted.
    """
    spark = report.sparkSession
    parent, name = filesystem.split_path(spark, path)
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging = filesystem.OwnedFolder(spark, parent, f"_{name}.draft-{run_id}")
    archive = f"{parent}/_{name}.superseded"
    try:
        report.write.parquet(f"{staging.path}/{name}")
        if filesystem.exists(spark, path):
            filesystem.make_folder(spark, archive)
            filesystem.move(spark, path, f"{archive}/{run_id}")
        filesystem.move(spark, f"{staging.path}/{name}", path)
    finally:
        if not filesystem.exists(spark, path) and filesystem.exists(
            spark, f"{archive}/{run_id}"
        ):
            filesystem.move(spark, f"{archive}/{run_id}", path)
        staging.remove()
    return spark.read.schema(report.schema).parquet(path)


def export_files(
    df: DataFrame, layout: Layout, path: str, compression: str = "gzip"
) -> None:
    """Export a table to a new directory in its source format, with values unchanged.

    Output is partitioned by ``file_month`` if that column exists. Compressed files aren't
    splittable on read, so rows are rebalanced first to produce evenly sized files.
    """
    partition_columns = ["file_month"] if "file_month" in df.columns else []
    source_columns = (
        _source_value(F.col(field.name), field) for field in layout.fields
    )
    writer = (
        df.hint("rebalance", *partition_columns)
        .select(*source_columns, *partition_columns)
        .write.partitionBy(*partition_columns)
        .option("compression", compression)
        .option("zlib.compress.level", "BEST_SPEED")
    )
    if layout.is_csv:
        writer.csv(
            path,
            sep=layout.separator,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    else:
        writer.json(path, ignoreNullFields=False)


def export_to_scratch(df: DataFrame, layout: Layout, compression: str = "gzip") -> str:
    """Export a table to a scratch directory and return its path."""
    path = scratch_path(df.sparkSession, "export")
    export_files(df, layout, path, compression)
    return path


def _source_value(value: Column, field: Field) -> Column:
    if field.members:
        member_values = (
            _source_value(value[member.name], member) for member in field.members
        )
        value = F.when(value.isNotNull(), F.struct(*member_values))
    elif isinstance(field.dtype, TimestampNTZType):
        value = F.replace(value.cast("string"), F.lit(" "), F.lit("T"))
    return value.alias(field.source_name)
