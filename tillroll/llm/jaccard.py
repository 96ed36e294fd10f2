"""Exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

If ``A`` has a row per document and a column per shingle, ``A`` times its transpose holds the
intersection size of every pair. Bounds derived from the set sizes prune blocks of that product,
and only the remaining blocks are computed. For a threshold ``t`` and a row of ``n`` shingles:

1. Overlap filtering: a matching row shares at least ``t * n`` shingles. The matrix is partitioned
   by column to drop single-entry columns, then by row to drop rows with too few entries left.
2. Prefix filtering: two matching rows share a column that is among both the ``(1 - t) * n + 1``
   rarest of the larger row (its prefix) and the ``(1 - t) / (1 + t) * n + 1`` rarest of the
   smaller row (an anchor). Similarly sized rows with such a column are grouped under a hub, the
   column's lowest anchor id. Common passages sort last, so they generate no candidates.
3. Verification: each hub is split into parts of bounded size, and a pair of parts forms a tile.
   One task counts a tile's overlaps and reduces them to a spanning forest, so pairs are never
   shuffled.

Identical sets are deduplicated before multiplication. In a large hub, all parts are first
multiplied with a single part of anchors. Any edge that could still change the result has both an
endpoint that is an anchor and an endpoint outside the largest tree, so only the smaller of these
two sets is multiplied with all rows. A huge cluster of near-duplicates therefore takes linear
work, and no component is ever split.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    pack_runs,
    rebatch_by_size,
    find_run_offsets,
    make_arrow_mapper,
    unpack_runs,
)
from tillroll.llm.incidence import (
    CsrBlock,
    count_overlaps,
    build_shingle_block,
    find_component_roots,
)
from tillroll.llm.rows import deduplicate_by_id
from tillroll.operators.graphs import connected_components_from_edges
from tillroll.operators.joins import salted_join, skew_join
from tillroll.workspace import materialize

_BATCH_BYTES = 4 << 20
_BLOCK_ENTRIES = 500_000
_PART_ENTRIES = 250_000
_MERGED_EDGES = 500_000
# A shingle is frequent if it occurs in at least this many documents of one batch. The most
# frequent ones are salted across all blocks; any other has only a few entries per batch.
_FREQUENT_SHINGLE_THRESHOLD = 16
_SPREAD_COLUMNS = 100_000


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    part_rows: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Each document is represented by its distinct shingles of ``width`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents match if their Jaccard similarity
    is at least ``threshold``. The comparison uses integers, so pairs exactly at the threshold
    match. ``component_id`` is the lowest id in the document's connected component.
    ``count_links`` adds ``n_links``, the number of direct matches including exact duplicates,
    which requires computing every tile of a near-duplicate cluster.

    Texts are never truncated. A text that is null or has no words has no shingles and matches
    nothing. Rows are deduplicated by id, keeping the greatest text, and rows with a null id are
    dropped. Other columns are ignored, and empty input gives an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    doc_stats, frequent_shingles = _compute_shingle_stats(texts, width)
    classes = doc_stats.filter("size > 0").groupBy("fingerprint", "size")
    classes = classes.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    classes = materialize(classes, "classes", doc_stats.count())

    rows = materialize(
        _find_candidate_rows(texts, classes, frequent_shingles, width, min_similarity),
        "rows",
    )
    members = _assign_hubs(rows, min_similarity, part_rows)
    assignments = members.withColumn(
        "lead_parts", F.col("parts") if count_links else F.lit(1)
    )
    forests = _multiply(rows, assignments, min_similarity, count_links)
    remaining = members.filter("lead_parts > 1")
    if not count_links and not remaining.isEmpty():
        forests = forests.union(
            _multiply(
                rows,
                _repartition_remaining_hubs(remaining, forests),
                min_similarity,
                False,
            )
        )

    edges = forests.select("node", F.col("key").alias("neighbour"))
    star_edges = edges.mapInArrow(
        make_arrow_mapper(_merge_trees, _MERGED_EDGES), edges.schema
    )
    components = connected_components_from_edges(star_edges, forests.count())
    output_cols = {
        "n_shingles": F.col("size"),
        "component_id": F.coalesce("component", "node", "doc_id"),
    }
    if count_links:
        link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
        components = components.join(link_counts, "node")
        output_cols["n_links"] = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull(
            "links"
        )
    duplicates = classes.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    joined = salted_join(doc_stats, duplicates.drop("size"), ["fingerprint"], "left")
    return joined.withColumns(output_cols).select("doc_id", *output_cols)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the lowest id of each ``jaccard_join`` component, plus rows with a null id."""
    duplicates = jaccard_join(docs, width, threshold).filter("doc_id <> component_id")
    duplicates = materialize(duplicates.select("doc_id"), "surplus", docs.count())
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_shingle_stats(texts: DataFrame, width: int) -> tuple[DataFrame, pa.Table]:
    """Return each set's size and fingerprint, and a bounded, sorted table of frequent shingles."""
    stats = texts.mapInArrow(
        make_arrow_mapper(_compute_batch_stats, width),
        "doc_id long, size long, fingerprint binary, crowds array<struct<shingle long, n long>>",
    )
    stats = materialize(stats, "sets")
    shingle_counts = (
        stats.select(F.inline("crowds")).groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    most_frequent = shingle_counts.orderBy(F.desc("n"), "shingle").limit(
        _SPREAD_COLUMNS
    )
    return stats.drop("crowds"), most_frequent.toArrow().sort_by("shingle")


def _compute_batch_stats(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        block = build_shingle_block(batch["text"], width)
        fingerprints = map(
            xxhash.xxh3_128_digest, np.split(block.columns, block.bounds[1:-1])
        )
        shingles, counts = np.unique(block.columns, return_counts=True)
        is_frequent = counts >= _FREQUENT_SHINGLE_THRESHOLD
        frequent_shingles = pa.StructArray.from_arrays(
            [shingles[is_frequent], counts[is_frequent]], ["shingle", "n"]
        )
        # Attach the frequent shingles of the whole batch to its first row.
        offsets = np.minimum(np.arange(batch.num_rows + 1), 1) * len(frequent_shingles)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": block.sizes,
                "fingerprint": list(fingerprints),
                "crowds": pa.ListArray.from_arrays(offsets, frequent_shingles),
            }
        )


def _find_candidate_rows(
    texts: DataFrame, classes: DataFrame, crowded: pa.Table, width: int, least: Fraction
) -> DataFrame:
    """Return the distinct sets with enough shared ``shingles`` to reach similarity ``least``.

    ``leading`` holds each set's prefix, and ``anchored`` the length of its anchor prefix.
    """
    num_entries = classes.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0
    # A prime number of blocks distributes ids evenly regardless of their stride.
    num_blocks = _next_prime(max(num_entries // _BLOCK_ENTRIES, 7))
    packed_schema = (
        "block long, shingles binary, small_steps binary, large_steps binary"
    )
    shared_shingles = (
        texts.mapInArrow(
            make_arrow_mapper(_partition_shingles, width, num_blocks, crowded),
            packed_schema,
        )
        .groupBy("block")
        .applyInArrow(
            lambda rows: _filter_shared_shingles(num_blocks, crowded, rows),
            f"{packed_schema}, levels binary",
        )
    )
    class_blocks = classes.select(
        F.pmod("node", F.lit(num_blocks)).alias("block"), "node", "size", "copies"
    )
    return (
        shared_shingles.groupBy("block")
        .cogroup(class_blocks.groupBy("block"))
        .applyInArrow(
            functools.partial(_filter_candidates, least),
            "node long, size long, copies long, shingles binary, "
            "leading array<long>, anchored long",
        )
    )


def _partition_shingles(
    width: int, blocks: int, crowded: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        batch = batch.sort_by("doc_id")
        block = build_shingle_block(batch["text"], width)
        ids = np.repeat(batch["doc_id"].to_numpy(), block.sizes)
        salts = np.where(_lookup_shingle_counts(crowded, block.columns) > 0, ids, 0)
        yield _pack_entries(
            (block.columns + salts) % blocks, ids, shingles=block.columns
        )


def _filter_shared_shingles(
    blocks: int, crowded: pa.Table, column_block: pa.Table
) -> pa.Table:
    """Drop shingles that occur once and regroup by row block; ``levels`` is log-scale frequency."""
    ids, shingles = _unpack_entries(column_block)
    columns = pa.array(shingles).dictionary_encode().indices.to_numpy()
    known_counts = _lookup_shingle_counts(crowded, shingles)
    counts = np.where(known_counts > 0, known_counts, np.bincount(columns)[columns])
    is_shared = counts > 1
    ids = ids[is_shared]
    levels = (4 * np.log2(counts[is_shared])).astype(np.uint8)
    return pa.table(
        _pack_entries(ids % blocks, ids, shingles=shingles[is_shared], levels=levels)
    )


def _filter_candidates(
    least: Fraction, row_block: pa.Table, classes: pa.Table
) -> pa.Table:
    ids, shingles = _unpack_entries(row_block)
    levels, _ = unpack_runs(row_block["levels"], np.uint8)
    # Duplicates other than the class representative map to a sentinel row that is always dropped.
    rows = pc.index_in(ids, classes["node"]).fill_null(classes.num_rows).to_numpy()
    shared_counts = np.bincount(rows, minlength=classes.num_rows + 1)[:-1]

    def get_prefix_lengths(overlap: Fraction) -> np.ndarray:
        return (
            shared_counts
            + classes["size"].to_numpy() * overlap.numerator // -overlap.denominator
            + 1
        )

    is_candidate = get_prefix_lengths(least) > 0

    indices = np.flatnonzero(np.append(is_candidate, False)[rows])
    rarest_first = shingles[
        indices[np.lexsort((shingles[indices], levels[indices], rows[indices]))]
    ]
    offsets = lengths_to_offsets(shared_counts[is_candidate])
    prefix_lengths = get_prefix_lengths(least)[is_candidate]
    prefixes = rarest_first[expand_ranges(offsets[:-1], prefix_lengths)]
    return (
        classes.select(["node", "size", "copies"])
        .filter(pa.array(is_candidate))
        .append_column("shingles", pack_runs(rarest_first, offsets))
        .append_column(
            "leading",
            pa.ListArray.from_arrays(lengths_to_offsets(prefix_lengths), prefixes),
        )
        .append_column(
            "anchored",
            pa.array(get_prefix_lengths(2 * least / (1 + least))[is_candidate]),
        )
    )


def _assign_hubs(rows: DataFrame, least: Fraction, part_rows: int) -> DataFrame:
    """Assign each ``node`` to its candidate groups (``hub``) and to one ``part`` within each."""

    def get_size_band(size: Column) -> Column:
        return F.length(F.bin(size))

    min_match_size = F.expr(
        f"(size * {least.numerator} - 1) div {least.denominator} + 1"
    )
    bands = F.sequence(get_size_band(min_match_size), get_size_band(F.col("size")))
    entries = rows.select("*", F.posexplode("leading").alias("at", "shingle"))
    entries = entries.withColumn("band", F.explode(bands))
    is_anchor = (F.col("at") < F.col("anchored")) & (
        F.col("band") == get_size_band(F.col("size"))
    )
    hubs = (
        entries.groupBy("shingle", "band")
        .agg(
            F.min(F.when(is_anchor, F.col("node"))).alias("hub"),
            F.count("*").alias("members"),
        )
        .filter("hub IS NOT NULL AND members > 1")
    )
    members = skew_join(entries, hubs, ["shingle", "band"]).groupBy(
        "hub", "node", "size"
    )
    members = materialize(
        members.agg(F.bool_or(is_anchor).alias("is_anchor")), "hubs", rows.count()
    )

    required_parts = F.greatest(F.count("*") / part_rows, F.sum("size") / _PART_ENTRIES)
    num_parts = F.least(F.ceil(required_parts), F.count("*"))
    hub_stats = members.groupBy("hub").agg(
        num_parts.alias("parts"), _fraction_true("is_anchor").alias("anchors")
    )
    assignments = _assign_parts(
        skew_join(members, hub_stats, ["hub"]), F.col("is_anchor"), F.col("anchors")
    )
    return materialize(assignments, "members", members.count())


def _repartition_remaining_hubs(members: DataFrame, forests: DataFrame) -> DataFrame:
    """Reassign the parts of each hub for the second pass.

    The lead parts get either the rows outside the largest tree or the anchors, whichever are fewer.
    """
    # Any tree gives a correct result, so it is safe to count a row once per tile.
    tree_sizes = forests.groupBy("hub", "key").count()
    largest_trees = tree_sizes.groupBy("hub").agg(
        F.max(F.struct("count", "key"))["key"].alias("key")
    )
    tree_members = skew_join(forests, largest_trees, ["hub", "key"]).groupBy(
        "hub", "node"
    )
    flagged = members.join(
        tree_members.agg(F.min("key").alias("key")), ["hub", "node"], "left"
    )
    flagged = materialize(
        flagged.withColumn("is_outside", F.isnull("key")), "trees", members.count()
    )

    remaining_hubs = (
        flagged.groupBy("hub")
        .agg(_fraction_true("is_outside").alias("outside"))
        .filter("outside > 0")
    )
    is_lead = F.expr("if(outside < anchors, is_outside, is_anchor)")
    return _assign_parts(
        skew_join(flagged, remaining_hubs, ["hub"]),
        is_lead,
        F.least("outside", "anchors"),
    )


def _fraction_true(flag_col: str) -> Column:
    return F.avg(F.col(flag_col).cast("int"))


def _assign_parts(
    members: DataFrame, is_lead: Column, lead_fraction: Column
) -> DataFrame:
    """Hash each row to a ``part``, restricting ``is_lead`` rows to the first ``lead_parts``."""
    num_parts = F.when(is_lead, F.col("lead_parts")).otherwise(F.col("parts"))
    with_lead_parts = members.withColumn(
        "lead_parts", F.ceil(F.col("parts") * lead_fraction)
    )
    return with_lead_parts.withColumn("part", F.pmod(F.xxhash64("node"), num_parts))


def _multiply(
    rows: DataFrame, places: DataFrame, least: Fraction, once: bool
) -> DataFrame:
    """Build a spanning forest for each tile that includes one of a hub's first ``lead_parts``.

    If ``once`` is set, a pair that shares several hubs is linked only in the lowest one.
    """
    assignment = F.struct("hub", "part", "parts", "lead_parts")
    partner_parts = F.expr("sequence(0, if(part < lead_parts, parts, lead_parts) - 1)")
    lower_hubs = F.filter("places.hub", lambda hub: F.lit(once) & (hub < F.col("hub")))
    tiles = (
        rows.join(
            places.groupBy("node").agg(F.collect_list(assignment).alias("places")),
            "node",
        )
        .select("*", F.inline("places"))
        .withColumn("partner", F.explode(partner_parts))
        .select(
            *("hub", "part", "node", "size", "copies", "shingles"),
            F.least("part", "partner").alias("left_part"),
            F.greatest("part", "partner").alias("right_part"),
            lower_hubs.alias("lower_hubs"),
        )
        .groupBy("hub", "left_part", "right_part")
    )
    schema = "hub long, node long, links long, key long"
    forests = tiles.applyInArrow(
        lambda tile: _build_spanning_forest(least, tile), schema
    )
    return materialize(forests, "forests", places.count())


def _build_spanning_forest(least: Fraction, tile: pa.Table) -> pa.Table:
    """Return each matched row with its match count in the tile (``links``) and root (``key``)."""
    tile = tile.sort_by([("part", "ascending"), ("node", "ascending")])
    nodes, sizes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "size", "copies", "part")
    )
    left_part = tile["left_part"][0].as_py()
    right_part = tile["right_part"][0].as_py()
    left = np.flatnonzero(parts == left_part)
    right = np.flatnonzero(parts == right_part)

    shingles = CsrBlock(*unpack_runs(tile["shingles"], np.int64))
    overlaps = count_overlaps(shingles.take(left), shingles.take(right))
    unions = sizes[left, None] + sizes[right] - overlaps
    is_match = overlaps * least.denominator >= unions * least.numerator
    hubs = tile["lower_hubs"].combine_chunks()
    if len(hubs.flatten()):
        lower_hubs = CsrBlock(
            hubs.flatten().to_numpy(),
            lengths_to_offsets(hubs.value_lengths().to_numpy()),
        )
        is_match &= count_overlaps(lower_hubs.take(left), lower_hubs.take(right)) == 0
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if left_part == right_part else is_match
    )
    src, dst = left[left_idx], right[right_idx]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = nodes[find_component_roots(len(nodes), src, dst)]
    forest = pa.table(
        {"hub": tile["hub"], "node": nodes, "links": link_counts, "key": roots}
    )
    return forest.filter(pa.array(link_counts > 0))


def _merge_trees(
    pool_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract buffered edges to star graphs locally to reduce work in the distributed steps."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= pool_rows:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = find_component_roots(len(nodes), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "neighbour": nodes[roots]})


def _lookup_shingle_counts(crowded: pa.Table, shingles: np.ndarray) -> np.ndarray:
    """Look up each shingle's count in the frequent-shingle table ``crowded``, defaulting to 0."""
    return (
        crowded["n"]
        .take(pc.index_in(shingles, crowded["shingle"]))
        .fill_null(0)
        .to_numpy()
    )


def _pack_entries(
    blocks: np.ndarray, ids: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per block, delta-encoding ids so their high bytes compress well."""
    order = pc.sort_indices(blocks).to_numpy()
    blocks, ids = blocks[order], ids[order]
    offsets = find_run_offsets(blocks)
    deltas = np.diff(ids, prepend=0)
    deltas[offsets[:-1]] = ids[offsets[:-1]]
    packed = {
        name: pack_runs(column[order], offsets) for name, column in values.items()
    }
    packed["small_steps"] = pack_runs(deltas.astype(np.uint8), offsets)
    packed["large_steps"] = pack_runs(deltas >> 8, offsets)
    return pa.record_batch({"block": blocks[offsets[:-1]], **packed})


def _unpack_entries(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    low_bytes, offsets = unpack_runs(packed["small_steps"], np.uint8)
    prefix_sums = lengths_to_offsets(
        unpack_runs(packed["large_steps"], np.int64)[0] << 8 | low_bytes
    )
    ids = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return ids, unpack_runs(packed["shingles"], np.int64)[0]


def _next_prime(least: int) -> int:
    return next(
        number
        for number in itertools.count(least)
        if all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
    )
