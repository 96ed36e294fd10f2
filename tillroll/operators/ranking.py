"""Global rankings and running totals without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import skew_join
from tillroll.workspace import materialize

_GROUP = "_group"
_SLICE = "_slice"


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``place``.

    Each task keeps only its local top rows, and only the global top rows are numbered.
    """
    top_df = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def top_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``place``.

    Spark applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` in every task
    before the shuffle, so a skewed group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
    estimated_rows: int | None = None,
) -> DataFrame:
    """Add each measure's inclusive running total, and its group total as ``<name>_total``.

    ``order_by`` must have no ties within a group, and measures must not be null.
    ``estimated_rows`` is the approximate input row count, used to size the scratch table's files.

    Rows are range-partitioned into evenly sized slices, so a large group spans many. Each slice is
    summed independently, then offset by the total of the group's preceding slices. Only the first
    and last group of a slice can span slices, which bounds the broadcast at two rows per slice.
    """
    partitioned = _range_partition_and_sort(df, order_by, group_by).withColumns(
        dict(measures)
    )
    partitioned = materialize(partitioned, "slices", estimated_rows)

    all_slices = Window.partitionBy(_GROUP)
    preceding_slices = all_slices.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = [F.sum(name).alias(name) for name in measures]
    offsets = (
        _summarize_blocks(partitioned, _GROUP, _SLICE, sums, one_group=not group_by)
        .select(
            _GROUP,
            _SLICE,
            F.count("*").over(all_slices).alias("_slices"),
            *(
                F.sum(name).over(preceding_slices).alias(f"_{name}_before")
                for name in measures
            ),
            *(
                F.sum(name).over(all_slices).alias(f"_{name}_whole")
                for name in measures
            ),
        )
        .filter(F.col("_slices") > 1)
    )

    slice_window = Window.partitionBy(_GROUP, _SLICE).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name in measures:
        running_total = F.zeroifnull(f"_{name}_before") + F.sum(name).over(
            running_window
        )
        group_total = F.coalesce(f"_{name}_whole", F.sum(name).over(full_window))
        totals += [running_total.alias(name), group_total.alias(f"{name}_total")]
    with_offsets = partitioned.join(F.broadcast(offsets), [_GROUP, _SLICE], "left")
    return with_offsets.select(*df.columns, *totals)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``place``, globally or within groups of any size."""
    partitioned = _range_partition_and_sort(df, order_by, group_by)
    numbered = number_across_blocks(
        partitioned, _GROUP, _SLICE, "place", one_group=not group_by
    )
    return numbered.drop(_GROUP, _SLICE)


def number_across_blocks(
    df: DataFrame,
    group_col: str,
    block_col: str,
    output_col: str,
    *,
    one_group: bool = False,
) -> DataFrame:
    """Number each group's rows from 1, given rows already sorted into ascending blocks.

    The rows of each (group, block) must be contiguous in one partition. They are numbered locally
    and then offset by the size of the preceding blocks, so only the offsets need to move. With
    ``one_group`` there is one offset per partition, and the offsets are broadcast.
    """
    numbered = materialize(
        df.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )
    cum_count = F.sum("_rows").over(Window.partitionBy(group_col).orderBy(block_col))
    block_stats = [F.count("*").alias("_rows"), F.max(output_col).alias("_last")]
    blocks = _summarize_blocks(
        numbered, group_col, block_col, block_stats, one_group=one_group
    )
    offsets = blocks.select(
        group_col, block_col, (cum_count - F.col("_last")).alias("_shift")
    )
    offsets = F.broadcast(offsets) if one_group else materialize(offsets, "shifts")
    joined = skew_join(numbered, offsets, [group_col, block_col])
    return joined.select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )


def _summarize_blocks(
    df: DataFrame,
    group_col: str,
    block_col: str,
    measures: Sequence[Column],
    *,
    one_group: bool,
) -> DataFrame:
    """Aggregate ``measures`` to one row per group and block.

    A single group has one row per partition, and a window would move these to one task anyway.
    Merging the partial aggregates in that task avoids the window's own shuffle.
    """
    summaries = df.groupBy(group_col, block_col).agg(*measures)
    return summaries.coalesce(1) if one_group else summaries


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column], group_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into evenly sized slices and sort within each.

    Partition boundaries are sampled, so materialize the result before reading it more than once.
    """
    sort_keys = [*group_by, *order_by]
    # Struct equality treats null fields as equal, which makes joins on the group null-safe.
    labels = {_SLICE: F.spark_partition_id(), _GROUP: F.struct(F.lit(0), *group_by)}
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(labels)
    )
