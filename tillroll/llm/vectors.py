"""Top-k vector search, partitioned into blocks that each fit in one task."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import deduplicate_by_id
from tillroll.operators.ranking import top_rows_per_group

_QUERIES_PER_BLOCK = 8192
_SCORE_TYPES = {"long": pa.int64(), "double": pa.float64()}


class Vectors(NamedTuple):
    """Vector ids in ascending order, and a matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray


# Maps (shard, queries, k) to the query ids, vector ids and scores of the shard's top k per query.
ShardSearch = Callable[
    [Vectors, Vectors, int], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def select_finite_vectors(table: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for each id with a finite ``embedding``."""
    vectors = table.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # NaN sorts above infinity, and a null component makes the condition null.
    finite = vectors.filter(F.forall("vector", lambda value: F.abs(value) < math.inf))
    return deduplicate_by_id(finite, "vec_id")


def search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: ShardSearch,
    shard_rows: int,
    score_type: str = "double",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's global top ``k``.

    Vectors are hash-partitioned into shards by id, so duplicate vectors are distributed evenly.
    Each (shard, query block) pair is searched in its own task, which emits ``k`` rows per query.
    Neither side is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards, vector_dim = _get_shard_count_and_dimension(vectors, shard_rows)
    num_blocks, query_dim = _get_shard_count_and_dimension(queries, _QUERIES_PER_BLOCK)

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def group_vectors(df: DataFrame, shard: Column, block: Column):
        bucketed = df.select(
            "vec_id", "vector", shard.alias("shard"), block.alias("block")
        )
        return bucketed.toDF("id", "values", "shard", "block").groupBy("shard", "block")

    candidates = (
        group_vectors(vectors, hash_to_bucket(num_shards), explode_buckets(num_blocks))
        .cogroup(
            group_vectors(
                queries, explode_buckets(num_shards), hash_to_bucket(num_blocks)
            )
        )
        .applyInArrow(
            functools.partial(
                _search_block, search, k, max(vector_dim, query_dim), score_type
            ),
            f"query_id long, vec_id long, score {score_type}",
        )
    )
    top_k = top_rows_per_group(
        candidates, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _get_shard_count_and_dimension(
    vectors: DataFrame, rows_per_shard: int
) -> tuple[int, int]:
    row_count, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(math.ceil(row_count / rows_per_shard), 1), dimension or 1


def _search_block(
    search: ShardSearch,
    k: int,
    width: int,
    score_type: str,
    shard: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    column_types = pa.int64(), pa.int64(), _SCORE_TYPES[score_type]
    results = [], [], []
    if shard.num_rows and queries.num_rows:
        results = search(_as_matrix(shard, width), _as_matrix(queries, width), k)
    return pa.table(
        list(map(pa.array, results, column_types)), ["query_id", "vec_id", "score"]
    )


def _as_matrix(table: pa.Table, width: int) -> Vectors:
    """Convert an Arrow table to a matrix sorted by id, zero-padding vectors to ``width``."""
    table = table.sort_by("id")
    list_array = table["values"].combine_chunks()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((table.num_rows, width), values.dtype)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = values
    return Vectors(table["id"].to_numpy(), matrix)
