"""Blocks of a sparse binary incidence matrix: one row per document, one column per word shingle."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.batches import lengths_to_offsets, expand_ranges, split_words

# Odd multiplier for the polynomial hash that combines a shingle's word hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Columns with more entries than this in a block use batched dense matrix multiplication.
_SPARSE_ENTRIES = 16
_SLAB_COLUMNS = 2048


class CsrBlock(NamedTuple):
    """Compressed sparse row (CSR) block: row ``i`` is ``columns[bounds[i]:bounds[i + 1]]``."""

    columns: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def take(self, rows: np.ndarray) -> CsrBlock:
        """Return a block containing only the given rows."""
        sizes = self.sizes[rows]
        return CsrBlock(
            self.columns[expand_ranges(self.bounds[rows], sizes)],
            lengths_to_offsets(sizes),
        )


def build_shingle_block(texts: pa.Array, shingle_size: int) -> CsrBlock:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text still fills one complete shingle.
    word_counts = np.diff(word_offsets)
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[expand_ranges(starts[:-1], word_counts)] = word_hashes[
        words.indices.to_numpy()
    ]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_size):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIER + padded[position : position + starts[-1]]
        )

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    shingles = window_hashes[expand_ranges(starts[:-1], shingle_counts)].view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        shingles[start:stop].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return CsrBlock(
        shingles[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


def count_overlaps(left: CsrBlock, right: CsrBlock) -> np.ndarray:
    """Count the columns shared by each pair of rows, equivalent to ``left @ right.T``."""
    shape = len(left.sizes), len(right.sizes)
    left_columns, left_rows = _sort_by_column(left)
    right_columns, right_rows = _sort_by_column(right)
    match_starts = np.searchsorted(right_columns, left_columns, "left")
    match_counts = np.searchsorted(right_columns, left_columns, "right") - match_starts

    is_sparse = match_counts <= _SPARSE_ENTRIES
    flat_indices = np.repeat(left_rows[is_sparse] * shape[1], match_counts[is_sparse])
    flat_indices += right_rows[
        expand_ranges(match_starts[is_sparse], match_counts[is_sparse])
    ]
    counts = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)

    dense_columns = np.unique(left_columns[~is_sparse])
    for start in range(0, len(dense_columns), _SLAB_COLUMNS):
        column_batch = dense_columns[start : start + _SLAB_COLUMNS]
        left_dense = _to_dense(left_columns, left_rows, shape[0], column_batch)
        right_dense = _to_dense(right_columns, right_rows, shape[1], column_batch)
        counts += (left_dense @ right_dense.T).astype(np.int64)
    return counts


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the lowest node ID in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _sort_by_column(block: CsrBlock) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(block.columns)
    return block.columns[order], block.rows[order]


def _to_dense(
    columns: np.ndarray, rows: np.ndarray, num_rows: int, column_batch: np.ndarray
) -> np.ndarray:
    entry_range = slice(
        np.searchsorted(columns, column_batch[0]),
        np.searchsorted(columns, column_batch[-1], "right"),
    )
    positions = np.searchsorted(column_batch, columns[entry_range])
    in_batch = column_batch[positions] == columns[entry_range]
    matrix = np.zeros((num_rows, len(column_batch)), np.float32)
    matrix[rows[entry_range][in_batch], positions[in_batch]] = 1
    return matrix
