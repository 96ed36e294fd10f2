"""Approximate nearest neighbour search by inner product, using Gaussian random projections.

Implements SRS (Sun, Wang, Qin, Zhang and Lin, 2014). Gaussian projections are 2-stable: the squared
distance after ``m`` projections is the true squared distance times a chi-square variable with ``m``
degrees of freedom. Each shard indexes its projected points in a kd-tree. Queries retrieve
candidates in expanding shells of projected distance and rescore them on the original vectors. A
query stops once a point as close as its k-th best would have been found with the given confidence.

An extra coordinate maps all vectors of a shard onto a sphere, which reduces maximum inner product
search to nearest neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.vectors import Vectors, select_finite_vectors, search_in_blocks

_LEAF_SIZE = 128
_FIRST_SHELL = 1 / 64
_ROUNDING_TOLERANCE = 1e-12
_MAX_PENDING_PAIRS = 100_000
_SCORING_BATCH_VALUES = 1_000_000


def nearest_neighbours(
    table: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 10,
    confidence: float = 0.95,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every row is indexed,
    and each true neighbour is found with probability at least ``confidence``. The score is the
    double-precision inner product of the original vectors, with missing components treated as 0.
    Self-matches are excluded by id, and ties are broken by the smaller id. If there are fewer than
    ``k`` candidates, all are returned. Results are deterministic.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that contain a
    null or non-finite value. Rows are deduplicated by id, keeping the greatest vector. If either
    input is empty, so is the result.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    is_nonzero = F.exists("vector", lambda value: value != 0)
    vectors, queries = (
        select_finite_vectors(df).filter(is_nonzero) for df in (table, queries)
    )
    search = functools.partial(
        _search_shard, projections, chi_square_quantile(confidence, projections)
    )
    return search_in_blocks(vectors, queries, k, search, shard_rows)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        half = value / 2
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree over the given ``rows`` of ``points``, split at the median of the widest axis."""

    def __init__(self, points: np.ndarray, rows: np.ndarray) -> None:
        self.rows, self.children = rows, []
        self.low = points[rows].min(axis=0)
        self.high = points[rows].max(axis=0)
        if len(rows) > _LEAF_SIZE:
            axis_values = points[rows, np.argmax(self.high - self.low)]
            halves = np.array_split(rows[np.argsort(axis_values, kind="stable")], 2)
            self.children = [KdTree(points, half) for half in halves]

    def leaves_within(
        self, centres: np.ndarray, sq_radii: np.ndarray, active_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(centre indices, rows)`` for each leaf within range of an active centre."""
        deltas = centres[active_idx] - centres[active_idx].clip(self.low, self.high)
        active_idx = active_idx[_squared_norms(deltas) <= sq_radii[active_idx]]
        if len(active_idx) and not self.children:
            yield active_idx, self.rows
        elif len(active_idx):
            for child in self.children:
                yield from child.leaves_within(centres, sq_radii, active_idx)

    def farthest(self, centres: np.ndarray) -> np.ndarray:
        """Return an upper bound on the squared distance from each centre to any point."""
        return _squared_norms(np.maximum(centres - self.low, self.high - centres)) + 1


class _TopKResults:
    """The running top-k rows per query by exact score; empty slots have a score of ``-inf``."""

    def __init__(self, shard: Vectors, queries: Vectors, k: int) -> None:
        self.shard, self.queries = shard, queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.rows = np.zeros((len(queries.ids), k), np.int64)
        self._pending: list[np.ndarray] = []
        self._pending_pairs = 0

    def offer(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        is_not_self = self.queries.ids[query_idx] != self.shard.ids[rows]
        self._pending.append(np.stack([query_idx[is_not_self], rows[is_not_self]]))
        self._pending_pairs += len(rows)
        if self._pending_pairs > _MAX_PENDING_PAIRS:
            self.settle()

    def settle(self) -> None:
        """Score the pending pairs and merge them into the top k.

        Each pair is scored independently so that equal vectors get bit-identical scores.
        """
        if not self._pending:
            return
        pairs = np.concatenate(self._pending, axis=1)
        self._pending, self._pending_pairs = [], 0
        num_batches = (
            1 + pairs.shape[1] * self.shard.matrix.shape[1] // _SCORING_BATCH_VALUES
        )
        pending_scores = [
            (self.queries.matrix[query_idx] * self.shard.matrix[rows]).sum(axis=1)
            for query_idx, rows in np.array_split(pairs, num_batches, axis=1)
        ]
        n_queries, k = self.scores.shape
        query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), pairs[0]])
        rows = np.concatenate([self.rows.ravel(), pairs[1]])
        scores = np.concatenate([self.scores.ravel(), *pending_scores])
        order = np.lexsort((rows, -scores, query_idx))
        top = order[
            np.searchsorted(query_idx[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.rows, self.scores = rows[top], scores[top]


def _search_shard(
    projections: int, quantile: float, shard: Vectors, queries: Vectors, k: int
) -> tuple[np.ndarray, ...]:
    points, centres, max_scores = _project(shard, queries, projections)
    point_sq_norms = _squared_norms(points)
    centre_sq_norms = _squared_norms(centres)
    tree = KdTree(points, np.arange(len(points)))
    top_k = _TopKResults(shard, queries, k)

    active_idx = np.arange(len(centres))
    inner_sq_radii = np.full(len(centres), -np.inf)
    outer_sq_radii = np.full(len(centres), projections * _FIRST_SHELL)
    while len(active_idx):
        for leaf_queries, rows in tree.leaves_within(
            centres, outer_sq_radii, active_idx
        ):
            sq_dists = centre_sq_norms[leaf_queries, None] + point_sq_norms[rows]
            sq_dists -= 2 * centres[leaf_queries] @ points[rows].T
            in_shell = (sq_dists > inner_sq_radii[leaf_queries, None]) & (
                sq_dists <= outer_sq_radii[leaf_queries, None]
            )
            has_candidates = in_shell.any(axis=1)
            leaf_queries = leaf_queries[has_candidates]
            in_shell = in_shell[has_candidates]
            cutoff = (
                top_k.scores[leaf_queries, -1]
                - _ROUNDING_TOLERANCE * max_scores[leaf_queries]
            )
            meets_cutoff = (
                queries.matrix[leaf_queries] @ shard.matrix[rows].T >= cutoff[:, None]
            )
            query_idx, positions = np.nonzero(in_shell & meets_cutoff)
            top_k.offer(leaf_queries[query_idx], rows[positions])
        top_k.settle()

        kth_sq_dists = 2 - 2 * top_k.scores[:, -1] / max_scores
        stop_sq_radii = np.minimum(quantile * kth_sq_dists, tree.farthest(centres))
        active_idx = active_idx[outer_sq_radii[active_idx] < stop_sq_radii[active_idx]]
        inner_sq_radii = outer_sq_radii
        outer_sq_radii = np.minimum(2 * outer_sq_radii, stop_sq_radii)

    query_idx, positions = np.nonzero(top_k.scores > -np.inf)
    rows = top_k.rows[query_idx, positions]
    scores = top_k.scores[query_idx, positions]
    return queries.ids[query_idx], shard.ids[rows], scores


def _project(
    shard: Vectors, queries: Vectors, projections: int
) -> tuple[np.ndarray, ...]:
    """Return the projected rows, the projected queries and each query's score at distance 0."""
    sq_norms = _squared_norms(shard.matrix)
    query_norms = np.sqrt(_squared_norms(queries.matrix))
    unit_vectors = np.column_stack(
        [shard.matrix, np.sqrt(sq_norms.max() - sq_norms)]
    ) / np.sqrt(sq_norms.max())
    # Seed each shard separately, so a poor random projection only hurts recall in that shard.
    rng = np.random.default_rng(abs(int(shard.ids[0])))
    projection_matrix = rng.standard_normal((unit_vectors.shape[1], projections))
    centres = queries.matrix / query_norms[:, None] @ projection_matrix[:-1]
    return (
        unit_vectors @ projection_matrix,
        centres,
        query_norms * np.sqrt(sq_norms.max()),
    )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
