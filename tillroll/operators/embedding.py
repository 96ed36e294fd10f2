"""A low-rank embedding of the rows of a large sparse matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import skew_join
from tillroll.workspace import materialize

# Round coordinates so that floating-point summation order doesn't affect the result.
_DECIMALS = 6


def embed_rows(entries: DataFrame, rank: int = 10, iterations: int = 4) -> DataFrame:
    """Embed each ``row`` as ``direction``, a unit vector in the leading singular subspace.

    ``entries`` is a materialized table of ``row``, ``column`` and ``weight``. Uses randomised
    subspace iteration (Halko, Martinsson and Tropp, 2011), where each matrix product is a join and
    a pre-aggregated sum. Alternating least squares would collect a dense row or column in one task.
    """
    axes = [f"axis_{index}" for index in range(rank)]
    random_projection = {axis: F.hash("column", F.lit(axis)) / 2**31 for axis in axes}
    rows = _weighted_sums(entries.withColumns(random_projection), "row", axes)
    for _ in range(iterations):
        columns = _weighted_sums(skew_join(entries, rows, ["row"]), "column", axes)
        basis = _orthonormalize(materialize(columns, "column-vectors"), axes)
        rows = _weighted_sums(skew_join(entries, basis, ["column"]), "row", axes)

    norm = F.sqrt(F.expr(" + ".join(f"{axis} * {axis}" for axis in axes)))
    normalized = (
        F.zeroifnull(F.round(F.try_divide(axis, "length"), _DECIMALS)) for axis in axes
    )
    return rows.withColumn("length", norm).select(
        "row", F.array(*normalized).alias("direction")
    )


def _weighted_sums(entries: DataFrame, key: str, axes: list[str]) -> DataFrame:
    return entries.groupBy(key).agg(
        *(F.expr(f"sum(weight * {axis}) AS {axis}") for axis in axes)
    )


def _orthonormalize(vectors: DataFrame, axes: list[str]) -> DataFrame:
    """Whiten to orthogonal, equal-norm axes with the same span, zeroing degenerate directions."""
    moments = vectors.selectExpr(
        *(f"nvl(avg({a} * {b}), 0)" for a in axes for b in axes)
    ).first()
    eigvals, eigvecs = np.linalg.eigh(np.reshape(moments, (len(axes), len(axes))))
    nonzero = eigvals > eigvals.max() * 1e-9
    whitening = eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]) @ eigvecs[:, nonzero].T
    exprs = (
        " + ".join(f"{w:.17e} * {axis}" for w, axis in zip(row, axes))
        for row in whitening
    )
    return vectors.selectExpr(
        "`column`",
        *(f"round({expr}, {_DECIMALS}) AS {axis}" for expr, axis in zip(exprs, axes)),
    )
