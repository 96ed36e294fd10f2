"""Readers for source files. A path may be a file, a directory tree or a glob, gzipped or not.

A missing path raises immediately. A malformed record or a corrupt file raises when the files are
first read, which for ``read_csv`` and ``read_json`` is when an action runs. Both accept a built-in
layout or a custom schema, given as a ``StructType`` or a DDL string.
"""

from __future__ import annotations

import logging
from collections.abc import Container
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillroll.functions.times import utc_clock_time
from tillroll.operators.ranking import number_across_blocks
from tillroll.session import clone_session
from tillroll.sources import records
from tillroll.sources.layouts import Layout
from tillroll.workspace import materialize

logger = logging.getLogger(__name__)

# Spark's corrupt record column. Fields are read as strings, so only a wrong field count sets it.
_RAW_LINE = "_raw_line"
_EMPTY_LAYOUT = Layout((), separator=",")


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options for a source.

    ``separator`` overrides the layout's separator or the default comma. ``multiline`` allows line
    breaks in quoted fields, but makes uncompressed files unsplittable, as gzip files always are.
    """

    separator: str | None = None
    header: bool = True
    multiline: bool = False


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Layout | StructType | str,
    dialect: CsvDialect = CsvDialect(),
    *,
    strict: bool = False,
) -> DataFrame:
    """Read CSV files into a typed DataFrame, matching fields by position.

    By default, values that fail type conversion become null. With ``strict``, a header mismatch, a
    wrong field count or an invalid value fails the job, even in a column the job doesn't use.
    """
    layout, columns = layout_and_columns(schema, dialect.separator or ",")
    names = [*layout.source_names, _RAW_LINE]
    raw_df = (
        _csv_reader(spark, layout, dialect)
        .schema(StructType([StructField(name, StringType()) for name in names]))
        .option("columnNameOfCorruptRecord", _RAW_LINE)
        .option("enforceSchema", not strict)
        # Column pruning would prevent the parser from checking each record's field count.
        .option("columnPruning", False)
        .csv(path)
        .toDF(*layout.names, _RAW_LINE)
    )
    if dialect.multiline:
        # In multiline mode, Spark parses a whitespace-only line as a single-field record.
        is_blank = F.isnotnull(layout.names[0]) & F.col(_RAW_LINE).rlike(r"\A\s*\z")
        raw_df = raw_df.filter(~is_blank.eqNullSafe(True))
    df = records.convert_texts(
        raw_df.withColumn("wrong_width", F.isnotnull(_RAW_LINE)), layout
    )
    return (
        (_fail_on_invalid_records(df) if strict else df)
        .select(*layout.names)
        .toDF(*columns)
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: Layout | StructType | str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read JSON Lines files into a typed DataFrame, matching keys by exact name.

    By default, values that fail type conversion become null; with ``strict`` they fail the job.
    """
    layout, columns = layout_and_columns(schema, None)
    df = records.parse_records(_reader(spark).text(path).toDF("line"), layout)
    return (
        (_fail_on_invalid_records(df) if strict else df)
        .select(*layout.names)
        .toDF(*columns)
    )


def layout_and_columns(
    schema: Layout | StructType | str, separator: str | None
) -> tuple[Layout, list[str]]:
    """Resolve a schema to a parsing layout and its output column names."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        schema if isinstance(schema, Layout) else Layout.of(schema, separator)
    ), schema.names


def infer_csv(
    spark: SparkSession,
    path: str,
    layout: Layout = _EMPTY_LAYOUT,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Read CSV files, taking names from the header and inferring types in an extra full scan.

    The optional layout only supplies the separator and English names for the columns it declares.
    Integers are always bigint, so that the schema doesn't change as ids grow.
    """
    # Source timestamps have no time zone. Reading them as UTC keeps Spark from shifting them.
    reader = _csv_reader(spark, layout, dialect).options(
        inferSchema=True, timeZone="UTC"
    )
    df = _read_with_inferred_schema(spark, reader.format("csv"), path)
    converters = {
        "timestamp": utc_clock_time,
        "int": lambda column: column.cast("long"),
    }
    df = df.withColumns(
        {
            name: converters[dtype](df[f"`{name}`"])
            for name, dtype in df.dtypes
            if dtype in converters
        }
    )
    if not dialect.header:
        return df.withColumnsRenamed(dict(zip(df.columns, layout.names)))
    return _translate_names(df, layout)


def infer_json(
    spark: SparkSession, path: str, layout: Layout = _EMPTY_LAYOUT
) -> DataFrame:
    """Read JSON Lines files, inferring the schema in an extra full scan.

    Column names are case-insensitive, so when keys like 'email' and 'Email' collide, only one is
    read: the one declared in the layout, or else the first. The others are logged. A nested object
    with colliding keys is read as a map.
    """
    session = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    inferred = _read_with_inferred_schema(
        session, _reader(session).format("json"), path
    ).schema
    schema = _resolve_case_collisions(inferred, layout.source_names)
    return _translate_names(_reader(spark).schema(schema).json(path), layout)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table or report using its stored schema."""
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name`` (full path), ``line_no`` (1-based) and ``line``.

    Large uncompressed files are read in parallel splits. An empty file, whether zero bytes or an
    empty gzip, produces one blank line so that it is visible to validation checks.
    """
    text_df = _reader(spark).text(path)
    blocks = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("file_name", "block_start", "line")
    lines = number_across_blocks(blocks, "file_name", "block_start", "line_no")
    empty_files = list_input_files(text_df).subtract(
        lines.filter("line_no = 1").select("file_name")
    )
    placeholders = materialize(empty_files, "empty-files").select(
        "file_path", F.lit(1), F.lit("")
    )
    return lines.select("file_name", "line_no", "line").union(placeholders)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file of a DataFrame, including empty files."""
    # For URIs without a host, inputFiles() uses three slashes while _metadata.file_path uses one.
    paths = pa.array(
        (path.replace(":///", ":/", 1) for path in df.inputFiles()), pa.string()
    )
    return df.sparkSession.createDataFrame(pa.table({"file_path": paths}))


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )


def _csv_reader(
    spark: SparkSession, layout: Layout, dialect: CsvDialect
) -> DataFrameReader:
    return _reader(spark).options(
        sep=dialect.separator or layout.separator,
        header=dialect.header,
        multiLine=dialect.multiline,
        escape='"',
    )


def _read_with_inferred_schema(
    spark: SparkSession, reader: DataFrameReader, path: str
) -> DataFrame:
    """Load ``path``, or warn and return an empty, columnless DataFrame if it has no files."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    logger.warning("%s holds no records", path)
    return spark.range(0).drop("id")


def _fail_on_invalid_records(df: DataFrame) -> DataFrame:
    """Fail on the first invalid record, regardless of downstream projections and filters.

    The check is a filter, so column pruning can't remove it. It references the nondeterministic
    ``input_file_name``, so later filters can't be pushed down past it either.
    """
    message = F.concat(
        F.lit("malformed record in "), F.input_file_name(), F.lit(": "), "fault"
    )
    return df.filter(F.assert_true(F.isnull("fault"), message).isNull())


def _resolve_case_collisions(
    schema: StructType, preferred: Container[str]
) -> StructType:
    by_name: dict[str, StructField] = {}
    for field in sorted(schema, key=lambda field: field.name not in preferred):
        selected = by_name.setdefault(field.name.lower(), field)
        if selected is not field:
            logger.warning(
                "key %r is ignored in favour of %r", field.name, selected.name
            )
    return _case_collisions_to_maps(
        StructType([f for f in schema if by_name[f.name.lower()] is f])
    )


def _case_collisions_to_maps(dtype: DataType) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_case_collisions_to_maps(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    types = [_case_collisions_to_maps(field.dataType) for field in dtype]
    if len({name.lower() for name in dtype.names}) == len(types):
        return StructType(list(map(StructField, dtype.names, types)))
    return MapType(StringType(), types[0] if len(set(types)) == 1 else StringType())


def _translate_names(df: DataFrame, layout: Layout) -> DataFrame:
    column_mapping = {field.source_name.lower(): field.name for field in layout.fields}
    return df.toDF(*(column_mapping.get(name.lower(), name) for name in df.columns))
