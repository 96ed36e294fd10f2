"""Mix sources to target weights on a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size blocks.
The training order is a sequence of slots. A slot belongs to the source whose cumulative weight
interval contains its van der Corput point, and a source's n-th slot gets its n-th block. As a
result, every contiguous range of slots matches the target proportions, to within a number of
blocks that is logarithmic in its length. Only DataFrame functions are used, text is never moved
between partitions, and a source of any size is distributed across all tasks.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import document_key, join_document_results, word_count
from tillroll.operators.joins import salted_join
from tillroll.operators.ranking import running_totals, with_row_number
from tillroll.workspace import materialize

# Points are matched to sources by a range join on cumulative weights, in bins of 2 ** 10 cells.
_STRETCH_BITS = 10

# Adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mix:
    """A training schedule and per-document usage, with sizes measured in words.

    ``schedule`` has one row per document chunk: its block's ``slot`` (which orders the blocks and
    may have gaps), its ``offset`` in that block, ``source``, ``doc_id``, ``epoch``, and its
    ``start`` and ``length`` in the document. ``usage`` has one row per document: ``doc_id``,
    ``source``, ``size``, ``source_size``, the source's ``target`` and the number of words
    ``taken``, including repeats. Both also have the ``document`` key, and the schedule has the
    document's ``size``.
    """

    schedule: DataFrame
    usage: DataFrame


def named_weights(
    weights: dict[str | None, float], default: float = 0
) -> WeightFunction:
    """Return a function that assigns weights by source name."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that weights sources round-robin, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        ranked = with_row_number(sources, [F.asc_nulls_last("source")])
        return ranked.withColumn(
            "weight", F.get(F.array(*map(F.lit, weights)), index)
        ).drop("place")

    return add_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Build a weighted mix of sources totalling ``budget`` times the corpus word count.

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed
    to the others by weight. Each source contributes its target rounded to whole words, so its last
    block may be partial and its last document truncated. No document repeats until its source is
    exhausted. The result is deterministic regardless of partitioning.

    Texts of any length are counted in full and may span many blocks. A null or empty text has size
    0 and is never selected. A null source is treated like any other, and a source with a null or
    non-positive weight contributes nothing. Rows are deduplicated by id and text, even if the id is
    null, keeping the source that sorts first. Only ``doc_id``, ``text`` and ``source`` are read,
    and empty input gives empty results.
    """
    sizes = docs.select(
        document_key(), "source", word_count(F.col("text")).alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.min("source").alias("source")).alias("origin")
    sizes = materialize(
        sizes.groupBy("document", "size").agg(source_key), "sizes", docs.count()
    )
    sources = sizes.groupBy("origin", "origin.source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(sources, "totals", sizes.count())
    sources = _with_targets(
        materialize(weight_fn(sources), "sources"), budget, max_epochs
    )

    block_start = F.col("block") * block_words
    chunk_start = F.greatest("begin", block_start)
    length = F.least("end", block_start + block_words, "quota") - chunk_start
    schedule = (
        _shuffle_into_blocks(sizes, max_epochs, block_words, seed)
        .join(_rank_slots(sources, block_words), ["origin", "block"])
        .filter(length > 0)
        .select(
            "slot",
            (chunk_start - block_start).alias("offset"),
            "origin.source",
            "document.doc_id",
            "epoch",
            (chunk_start - F.col("begin")).alias("start"),
            length.alias("length"),
            "size",
            "document",
        )
    )
    words_used = schedule.groupBy("document").agg(F.sum("length").alias("taken"))
    usage = salted_join(sizes, sources, ["origin"]).join(words_used, "document", "left")
    columns = (
        "document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "taken",
        "document",
    )
    return Mix(schedule, usage.fillna(0, "taken").select(*columns))


def materialize_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the rows of ``docs`` in schedule order, once per occurrence in the mix.

    Documents are never split: one truncated by its source's target is included in full if at least
    half of it is scheduled.
    """
    occurrences = (
        mix.schedule.repartition("document")
        .groupBy("document", "epoch", "size")
        .agg(
            F.min(F.struct("slot", "offset")).alias("place"),
            F.sum("length").alias("taken"),
        )
        .filter("2 * taken >= size")
        .groupBy("document")
        .agg(F.collect_list("place").alias("places"))
    )
    rows = docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    exploded = join_document_results(rows, occurrences).select(
        "rest", "text", F.explode("places").alias("place")
    )
    return exploded.orderBy("place").select("rest.*", "text").select(*docs.columns)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count by weighted water-filling, up to its cap.

    The level is the number of words per unit of weight. Dividing the budget left by capped sources
    among the others never overestimates it, so it is raised until no further source reaches its
    cap. Each iteration runs one aggregation over the sources.
    """
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight").cast("double")

    def compute_next_level(level: float) -> float:
        is_capped = cap <= weight * level
        remaining_words = float(word_budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        words_per_weight = remaining_words / F.sum(F.when(~is_capped, weight))
        return sources.filter(weight > 0).agg(words_per_weight).first()[0] or 0.0

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    target = F.when(weight > 0, F.least(cap, weight * level)).otherwise(0.0)
    return sources.withColumn("target", target)


def _rank_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Return each ``slot`` with its source's ``origin`` and ``quota``, and its assigned ``block``.

    The first ``2 ** num_bits`` van der Corput points visit each of ``2 ** num_bits`` equal cells
    once. A source has one cell per block, so it gets exactly one slot per block. Slots that map to
    unassigned cells are skipped.
    """
    quotas = sources.select("origin", F.round("target").cast("long").alias("quota"))
    num_blocks = F.ceil(F.col("quota") / block_words)
    ranges = running_totals(
        quotas.filter("quota > 0"), [F.col("origin")], {"stop": num_blocks}
    )
    ranges = ranges.withColumn("first", F.col("stop") - num_blocks)
    ranges = materialize(ranges, "ranges", sources.count())
    num_cells = ranges.agg(F.max("stop")).first()[0] or 1
    num_bits = max((num_cells - 1).bit_length(), 1)

    def get_bin(cell: Column) -> Column:
        return F.shiftright(cell, _STRETCH_BITS)

    bins = F.sequence(get_bin(F.col("first")), get_bin(F.col("stop") - 1))
    return (
        sources.sparkSession.range(1 << num_bits)
        .select(
            F.col("id").alias("slot"),
            _reverse_bits(F.col("id"), num_bits).alias("cell"),
        )
        .withColumn("stretch", get_bin(F.col("cell")))
        .join(ranges.withColumn("stretch", F.explode(bins)), "stretch")
        .filter("cell >= first AND cell < stop")
        .select(
            "slot", "origin", "quota", _count_earlier_slots(num_bits).alias("block")
        )
    )


def _count_earlier_slots(num_bits: int) -> Column:
    """Count the cells in ``[first, stop)`` visited before ``cell``, to rank it without a sort.

    Of two cells, the one with 0 in the lowest differing bit is visited first. Each set bit in
    ``cell`` therefore defines one residue class of earlier cells, counted with two divisions.
    """
    residue = "cell % shiftleft(1L, bit)"
    up_to_stop, up_to_first = (
        f"shiftright({bound} - 1 - {residue}, bit + 1)" for bound in ("stop", "first")
    )
    class_size = f"getbit(cell, bit) * ({up_to_stop} - {up_to_first})"
    return F.expr(
        f"aggregate(sequence(0, {num_bits - 1}), 0L, (earlier, bit) -> earlier + {class_size})"
    )


def _shuffle_into_blocks(
    sizes: DataFrame, epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle documents per epoch and return one row per ``block`` that each occurrence overlaps.

    ``begin`` and ``end`` are the occurrence's word offsets in its concatenated source.
    """
    occurrences = sizes.filter("size > 0").withColumn(
        "epoch", F.explode(F.lit(list(range(epochs))))
    )
    order = [
        F.col("epoch"),
        F.xxhash64(F.lit(seed), "epoch", "document"),
        F.col("document"),
    ]
    sum_cols = {"end": F.col("size")}
    with_end = running_totals(
        occurrences, order, sum_cols, ["origin"], sizes.count() * epochs
    )
    block_ids = F.expr(
        f"sequence(begin div {block_words}, (end - 1) div {block_words})"
    )
    spans = with_end.withColumn("begin", F.col("end") - F.col("size"))
    return spans.withColumn("block", F.explode(block_ids))


def _reverse_bits(number: Column, num_bits: int) -> Column:
    """Return the van der Corput point of a number, in units of ``2 ** -num_bits``."""
    shifted_bits = (
        F.shiftleft(F.shiftright(number, bit) % 2, num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return functools.reduce(operator.add, shifted_bits)
