"""Exact top-k search by integer inner product, score-at-a-time over an impact-ordered index.

Within a shard, rows with the same quantized impact in a dimension form a posting segment. A query
processes segments in descending order of their maximum absolute score contribution (Anh and
Moffat, 2006). Bounds on the unread segments and the quantization error allow most rows to be safely
pruned from the top k. The remaining candidates are rescored exactly.

If the product of two norms doesn't guarantee that a score fits in 64 bits, the pair is scored with
arbitrary-precision integers instead.
"""

from __future__ import annotations

import functools
import math

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.batches import find_run_offsets
from tillroll.llm.vectors import Vectors, select_finite_vectors, search_in_blocks

_IMPACT_LEVELS = 32
_MIN_BATCH_SIZE = 64
# Terminate early once at most this fraction of a shard, or k rows, remain top-k candidates.
_RESCORE_FRACTION = 0.1
_ROUNDING_TOLERANCE = 1e-9
# Slightly below 2 ** 63 to allow for rounding error in the norms.
_MAX_SAFE_SCORE = 9e18


def exact_top_k(
    table: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Each component
    ``x`` is quantized to ``floor(scale * x)``, and missing components are treated as 0. A query
    never matches its own ID, ties go to the smaller ID, and if there are fewer than ``k``
    candidates, all are returned.

    Rows with a null ID are skipped, as are vectors that are null or contain a null or non-finite
    value. Vectors may have any norm; a pair is omitted only if its exact score overflows 64 bits.
    For duplicate IDs, the greatest vector is used. If either DataFrame is empty, the result is
    empty.
    """
    search_fn = functools.partial(_search_shard, scale)
    return search_in_blocks(
        select_finite_vectors(table),
        select_finite_vectors(queries),
        k,
        search_fn,
        shard_rows,
        score_type="long",
    )


class ImpactIndex:
    """Inverted index of one shard's posting segments. Zero values are not indexed."""

    def __init__(self, shard: Vectors) -> None:
        self.shard = shard
        rows, dimensions = np.nonzero(shard.matrix)
        values = shard.matrix[rows, dimensions]
        step = max(1, -(-int(np.abs(values).max(initial=0)) // _IMPACT_LEVELS))
        impacts = np.sign(values) * -(-np.abs(values) // step)

        keys = dimensions * (2 * _IMPACT_LEVELS + 1) + impacts
        order = np.argsort(keys, kind="stable")
        offsets = find_run_offsets(keys[order])
        first_indices = order[offsets[:-1]]
        self.sizes = np.diff(offsets)
        self.postings = np.fromiter(
            np.split(rows[order], offsets[1:-1]), object, len(first_indices)
        )
        self.dimensions = dimensions[first_indices]
        # A segment's values lie within ``error`` of its midpoint; ``extremes`` caps their magnitude.
        self.error = (step - 1) / 2
        self.extremes = impacts[first_indices] * float(step)
        self.middles = self.extremes - np.sign(self.extremes) * self.error

    def possible_members(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return the top-``k`` candidate rows after pruning and the number of postings read."""
        is_eligible = self.shard.ids != query_id
        if is_eligible.sum() <= k:
            return np.flatnonzero(is_eligible), 0
        contribution_bounds = query[self.dimensions] * self.extremes
        unread = np.argsort(-np.abs(contribution_bounds))[
            : np.count_nonzero(contribution_bounds)
        ]
        partial_scores = np.where(is_eligible, 0.0, -np.inf)
        postings_read = 0
        tolerance = _ROUNDING_TOLERANCE * np.abs(contribution_bounds).sum()
        while True:
            batch, unread = np.split(
                unread, [max(_MIN_BATCH_SIZE, 2 * len(unread) // 3)]
            )
            if len(batch):
                rows = np.concatenate(self.postings[batch])
                contributions = query[self.dimensions[batch]] * self.middles[batch]
                partial_scores += np.bincount(
                    rows,
                    np.repeat(contributions, self.sizes[batch]),
                    len(partial_scores),
                )
                postings_read += len(rows)

            # Per dimension, a row is either scored to within the quantization error or still unread.
            max_increase = np.abs(query) * self.error
            max_decrease = np.abs(query) * self.error
            np.maximum.at(
                max_increase, self.dimensions[unread], contribution_bounds[unread]
            )
            np.maximum.at(
                max_decrease, self.dimensions[unread], -contribution_bounds[unread]
            )
            threshold = (
                np.partition(partial_scores, -k)[-k] - max_decrease.sum() - tolerance
            )
            candidates = np.flatnonzero(
                partial_scores + max_increase.sum() >= threshold
            )
            if not len(unread) or len(candidates) <= max(
                k, _RESCORE_FRACTION * len(partial_scores)
            ):
                return candidates, postings_read


def _search_shard(
    scale: int, shard: Vectors, queries: Vectors, k: int
) -> tuple[np.ndarray, ...]:
    quantized, norms = _quantize_with_norms(shard.matrix, scale)
    is_indexed = norms < math.sqrt(_MAX_SAFE_SCORE)
    index = ImpactIndex(
        Vectors(shard.ids[is_indexed], quantized[is_indexed].astype(np.int64))
    )
    max_safe_norm = _MAX_SAFE_SCORE / norms[is_indexed].max(initial=1)

    @functools.cache
    def get_fallback_vectors(uses_index: bool) -> Vectors:
        rows = ~is_indexed if uses_index else slice(None)
        return Vectors(shard.ids[rows], _quantize_exact(shard.matrix[rows], scale))

    results = []
    for query_id, raw_query, query, norm in zip(
        *queries, *_quantize_with_norms(queries.matrix, scale)
    ):
        uses_index = bool(norm < max_safe_norm and is_indexed.any())
        ids, scores = _exact_int64_scores(
            get_fallback_vectors(uses_index), query_id, raw_query, scale
        )
        if uses_index:
            query = query.astype(np.int64)
            rows, _ = index.possible_members(query_id, query, k)
            ids = np.concatenate([ids, index.shard.ids[rows]])
            scores = np.concatenate([scores, index.shard.matrix[rows] @ query])
        # Sort descending with the bitwise complement, which, unlike negation, can't overflow.
        top_k = np.lexsort((ids, ~scores))[:k]
        results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _quantize_with_norms(
    matrix: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantized rows and their norms as doubles, which may overflow to infinity."""
    with np.errstate(over="ignore"):
        quantized = np.floor(matrix * scale)
        return quantized, np.linalg.norm(quantized, axis=1)


def _quantize_exact(values: np.ndarray, scale: int) -> np.ndarray:
    """Quantize values to arbitrary-precision integers."""

    def quantize(value: float) -> int:
        return (
            math.floor(value * scale)
            if math.isfinite(value * scale)
            else int(value) * scale
        )

    with np.errstate(over="ignore"):
        return np.frompyfunc(quantize, 1, 1)(values)


def _exact_int64_scores(
    vectors: Vectors, query_id: int, query: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return IDs and exact scores, excluding the query itself and scores that overflow int64."""
    if not len(vectors.ids):
        return vectors.ids, np.empty(0, np.int64)
    scores = vectors.matrix @ _quantize_exact(query, scale)
    is_valid = (vectors.ids != query_id) & (scores >= -(2**63)) & (scores < 2**63)
    return vectors.ids[is_valid], scores[is_valid].astype(np.int64)
