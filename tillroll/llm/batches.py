"""Array helpers for processing Arrow record batches in Spark tasks."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowMapFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def make_arrow_mapper(
    func: Callable[..., Iterator[pa.RecordBatch]], *args
) -> ArrowMapFunction:
    """Wrap ``func(*args, batches)`` for ``mapInArrow``, releasing unused memory when it finishes.

    Spark reuses Python workers, so each would otherwise retain the peak memory of its largest task
    through all later stages, on top of the executor heap.
    """

    def mapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(*args, batches)
        release_memory()

    return mapper


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy each cache their own and can't share it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int,
    row_overhead: int = 64,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, emitting each once ``column`` reaches ``target_bytes``.

    Each row counts for an extra ``row_overhead`` bytes, which also limits the rows per batch.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths + row_overhead)
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into a flat, ordered word array and per-text offsets. Nulls yield no words."""
    # Leading or trailing whitespace and empty strings would produce empty tokens when split.
    texts = pc.ascii_trim_whitespace(texts)
    texts = pc.if_else(pc.equal(texts, ""), pa.scalar(None, texts.type), texts)
    words = pc.ascii_split_whitespace(texts)
    counts = words.value_lengths().fill_null(0).to_numpy()
    return words.flatten().dictionary_encode(), lengths_to_offsets(counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into a single concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into one binary value, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_runs(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into a numeric array and row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
