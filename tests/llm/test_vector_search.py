"""Test exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_rows_equal, create_df
from tillroll.llm import queries, tables, vectors
from tillroll.llm.impact_search import ImpactIndex, exact_top_k
from tillroll.llm.projected_search import (
    KdTree,
    chi_square_quantile,
    nearest_neighbours,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [math.inf]),
    (None, [9.0]),
]


def brute_force_top_k(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            row
            for row in np.argsort(-scores, kind="stable").tolist()
            if row != query_id
        ][:k]
        results += [
            (query_id, rank, row, scores[row].item())
            for rank, row in enumerate(top_ids, 1)
        ]
    return results


def compute_recall(actual, expected) -> float:
    pairs = [{(row[0], row[2]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def test_exact_search_across_multiple_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_QUERIES_PER_BLOCK", 25)
    matrix = np.random.default_rng(1).standard_normal((600, 12)).astype(np.float32)
    matrix[::3] = matrix[0]
    df = create_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)
    result_df = exact_top_k(df, df.filter("vec_id % 10 = 0"), k=7, shard_rows=200)
    assert_rows_equal(
        result_df,
        brute_force_top_k(np.floor(1024.0 * matrix).astype(int), range(0, 600, 10), 7),
    )


@given(
    st.integers(0, 10**6),
    st.integers(1, 8),
    st.sampled_from([2, 50, 10**8]),
    st.booleans(),
)
def test_candidates_include_all_top_k_results(seed, k, value_bound, signed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-value_bound * signed, value_bound, (150, 9)) * (
        rng.random((150, 9)) < 0.7
    )
    candidates, _ = ImpactIndex(
        vectors.Vectors(np.arange(150), matrix)
    ).possible_members(0, matrix[0], k)
    assert {row[2] for row in brute_force_top_k(matrix, [0], k)} <= set(candidates) - {
        0
    }


def test_skewed_impacts_allow_early_termination():
    matrix = (np.random.default_rng(2).exponential(size=(5000, 30)) ** 2 * 50).astype(
        int
    )
    candidates, postings_read = ImpactIndex(
        vectors.Vectors(np.arange(5000), matrix)
    ).possible_members(0, matrix[0], 5)
    assert postings_read < np.count_nonzero(matrix) / 2 and len(candidates) <= 500


def test_exact_search_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, -0.0001]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [2.0]),
        (4, [2.0]),
        (5, [3e30]),
    ]
    df = add_conflicting_columns(
        create_df(spark, rows + INVALID_EMBEDDINGS, EMBEDDINGS_SCHEMA),
        "vector shard score rank",
    )
    assert_rows_equal(
        exact_top_k(df, df.filter("vec_id IN (1, 2, 90, 92)")),
        [(1, 1, 4, 2**21), (1, 2, 2, 0), (1, 3, 3, 0)]
        + [(2, 1, 1, 0), (2, 2, 3, 0), (2, 3, 4, 0), (2, 4, 5, 0)],
    )


@pytest.mark.parametrize("k, shard_rows", [(3, 100), (50, 2)])
def test_ranks_all_scores_in_int64_range_regardless_of_norm(spark, k, shard_rows):
    rows = np.random.default_rng(5).standard_normal((30, 2)).tolist()
    rows += [
        [1e7, 0.0],
        [0.0, -1e7],
        [3e30, 3e30],
        [1e308, -1e308],
        [-(2.0**43), 0.0],
        [1.0, 0.0],
    ]
    quantized = [[math.floor(1024 * Fraction(value)) for value in row] for row in rows]
    expected = []
    for query_id, (x, y) in enumerate(quantized):
        scores = {
            vec_id: x * a + y * b
            for vec_id, (a, b) in enumerate(quantized)
            if vec_id != query_id
        }
        in_range_ids = [
            vec_id for vec_id in scores if -(2**63) <= scores[vec_id] < 2**63
        ]
        top_ids = sorted(in_range_ids, key=scores.get, reverse=True)[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    df = create_df(spark, enumerate(rows), "vec_id long, embedding array<double>")
    actual = exact_top_k(df, df, k=k, shard_rows=shard_rows).collect()
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize(
    "shape", ["round", "uneven lengths", "clusters", "one outlier"]
)
def test_approximate_search_has_high_recall_and_exact_scores(spark, shape):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((3000, 32))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(3000, 1))
    elif shape == "clusters":
        matrix = matrix / 10 + matrix[rng.integers(20, size=3000)]
    elif shape == "one outlier":
        matrix[1] *= 1000
    matrix = matrix.astype(np.float32).astype(float)
    df = create_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)

    actual = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), shard_rows=1500
    ).collect()
    assert (
        len(actual) == 3000
        and compute_recall(actual, brute_force_top_k(matrix, range(0, 3000, 20), 20))
        > 0.93
    )
    assert all(
        math.isclose(row.score, matrix[row.query_id] @ matrix[row.vec_id])
        for row in actual
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_recall_on_sample_vectors_increases_with_confidence(spark, data_root):
    df = tables.read_embeddings(spark, f"{data_root}/sf0.1")
    matrix = np.array([row.embedding for row in df.orderBy("vec_id").collect()])
    expected = brute_force_top_k(matrix, range(0, len(matrix), 20), 20)
    actual = queries.approximate_neighbours(spark, f"{data_root}/sf0.1").collect()
    low_confidence_rows = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), confidence=0.2
    ).collect()
    assert (
        compute_recall(low_confidence_rows, expected)
        < 0.9
        < 0.95
        < compute_recall(actual, expected)
    )


def test_approximate_search_handles_ties_and_edge_case_rows(spark):
    rows = [(n, [0.5, 0.25]) for n in range(400, 100, -1)] + [(1, [2.0]), (1, [2.0])]
    rows += [(2, [0.0, -0.0]), (3, []), (4, [-1.0, 0.0]), *INVALID_EMBEDDINGS]
    df = add_conflicting_columns(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), "vector block score place"
    )
    assert_rows_equal(
        nearest_neighbours(df, df.filter("vec_id IN (2, 3, 90, 102)"), k=3),
        [(102, 1, 1, 1.0), (102, 2, 101, 0.3125), (102, 3, 103, 0.3125)],
    )
    subset_df = df.filter("vec_id < 100")
    assert_rows_equal(
        nearest_neighbours(subset_df, subset_df), [(1, 1, 4, -2.0), (4, 1, 1, -2.0)]
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_empty_input_or_single_vector_returns_no_rows(spark, search):
    single_df = create_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    empty_df = create_df(spark, [], EMBEDDINGS_SCHEMA)
    assert [
        search(*inputs).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0] * 3


def test_kd_tree_prunes_only_leaves_outside_search_radius():
    points = np.random.default_rng(4).random((5000, 3))
    leaves = KdTree(points, np.arange(5000)).leaves_within(
        points, np.full(1, 0.01), np.arange(1)
    )
    visited = {row for _, rows in leaves for row in rows}
    within_radius = np.flatnonzero(((points - points[0]) ** 2).sum(axis=1) <= 0.01)
    assert set(within_radius) <= visited and len(visited) < 1000


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 10) == pytest.approx(18.307, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)
