"""Pack documents into full training sequences with balanced compute cost.

With attention restricted to each chunk, ``n`` tokens cost ``n`` in the dense layers and a multiple
of ``n ** 2`` in attention. Two full sequences can therefore differ widely in cost, and the most
expensive one delays its whole training batch. To balance the load, chunks are assigned greedily,
longest first, to the lowest-cost sequence with enough remaining capacity.

Each task packs its own rows, one bounded batch at a time, into the minimum number of sequences.
No shuffle is required, and a batch of a thousand sequences has less than one sequence of padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    pack_runs,
    rebatch_by_size,
    make_arrow_mapper,
)
from tillroll.llm.tokenizing import Encoder, Vocabulary

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)
# The low bits of a sequence id hold its index within the partition.
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    attention_weight: float = 1 / 4096,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per chunk.

    Columns: ``doc_id``; the chunk's ``start`` and ``length`` within the document's ``doc_tokens``;
    its ``sequence_id``, which is unique but not consecutive; its ``offset`` in that sequence, where
    chunks are contiguous; its ``cost``, ``length + attention_weight * length ** 2``; and its token
    ``ids`` as little-endian 32-bit integers. A document is split only if it exceeds the capacity or
    no sequence has enough space left for it.

    Texts are never truncated, and a null or empty text encodes to just the end token. Every row is
    packed, including duplicates and null ids; ties go to the earlier row and sequence. Other
    columns are ignored, and empty input gives an empty result. The layout depends on the
    partitioning of ``docs``, so write the result out before reusing it.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pack = make_arrow_mapper(
        _pack_partition, vocabulary, capacity, attention_weight, pool_bytes
    )
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("part")
    )
    return rows.mapInArrow(pack, _PIECES_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``.

    Each row has the padded ``ids``, the unpadded count of ``tokens``, the total ``cost`` and the
    chunk ``offsets``. A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        "tokens",
        "cost",
        F.col("pieces.offset").alias("offsets"),
    )


def assign_pieces(
    lengths: np.ndarray, capacity: int, attention_weight: float
) -> np.ndarray:
    """Return (document, start, length, sequence, offset) rows, sorted by document and start."""
    # Full-capacity chunks each get their own sequence; only the remainders are load-balanced.
    full_counts, remainders = np.divmod(lengths, capacity)
    free_space = np.full(-(-remainders.sum() // capacity), capacity)
    costs = np.zeros(len(free_space))
    assignments = []
    for doc_idx in np.argsort(-remainders, kind="stable")[
        : np.count_nonzero(remainders)
    ]:
        remaining = remainders[doc_idx]
        while remaining:
            seq_idx = np.where(free_space >= remaining, costs, np.inf).argmin()
            if free_space[seq_idx] < remaining:
                seq_idx = free_space.argmax()
            length = min(remaining, free_space[seq_idx])
            start = lengths[doc_idx] - remaining
            offset = capacity - free_space[seq_idx]
            assignments.append((doc_idx, start, length, seq_idx, offset))
            costs[seq_idx] += _compute_cost(length, attention_weight)
            free_space[seq_idx] -= length
            remaining -= length

    doc_indices = np.repeat(np.arange(len(lengths)), full_counts)
    starts = expand_ranges(np.zeros_like(full_counts), full_counts) * capacity
    full_chunks = np.broadcast_arrays(
        doc_indices, starts, capacity, len(free_space) + np.arange(len(doc_indices)), 0
    )
    chunks = np.concatenate(
        [np.array(assignments, np.int64).reshape(-1, 5), np.column_stack(full_chunks)]
    )
    return chunks[np.lexsort((chunks[:, 1], chunks[:, 0]))]


def _compute_cost(length, attention_weight: float):
    return length + float(attention_weight) * length**2


def _pack_partition(
    vocabulary: Vocabulary,
    capacity: int,
    attention_weight: float,
    pool_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder, num_sequences = Encoder(vocabulary), 0
    for batch in rebatch_by_size(batches, "text", pool_bytes):
        token_ids, doc_offsets = encoder.encode(batch["text"])
        doc_tokens = np.diff(doc_offsets)
        chunks = assign_pieces(doc_tokens, capacity, attention_weight)
        doc_indices, starts, lengths, seq_indices, offsets = chunks.T
        first_sequence_id = (batch["part"][0].as_py() << _SEQUENCE_BITS) + num_sequences
        num_sequences += int(seq_indices.max()) + 1
        packed = pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": first_sequence_id + seq_indices,
                "offset": offsets,
                "cost": _compute_cost(lengths, attention_weight),
                "ids": pack_runs(token_ids, lengths_to_offsets(lengths)),
            }
        )
        yield from rebatch_by_size([packed], "ids", pool_bytes // 8)
        del token_ids, packed
