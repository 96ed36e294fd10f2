"""Helpers for fitting Spark ML models on numeric feature columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEED = 7
# K-means partitioning depends only on the data, so that results are reproducible.
_ROWS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4


def _assemble_feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))


def _linear_term(model, features: Sequence[Column]) -> Column:
    weights = map(float, model.coefficients)
    terms = (
        weight * feature.cast("double") for weight, feature in zip(weights, features)
    )
    return sum(terms, F.lit(model.intercept))


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression on a boolean label and return its probability expression.

    Falls back to the smoothed positive rate unless both classes are present.
    """
    row_count, positive_count = df.agg(F.count("*"), F.count_if(label_col)).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    training = df.select(
        _assemble_feature_vector(features).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(training)
    return 1 / (1 + F.exp(-_linear_term(model, features)))


def fit_poisson_regression(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    weight: Column,
    prior_weight: float,
) -> Column:
    """Fit a Poisson regression on a count label and return its prediction expression.

    The ridge penalty is ``prior_weight`` divided by the total sample weight, so it weakens as the
    training set grows.
    """
    training = df.select(
        _assemble_feature_vector(features).alias("features"),
        F.col(label_col).alias("label"),
        weight.alias("weight"),
    )
    penalty = prior_weight / training.agg(F.sum("weight")).first()[0]
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=penalty, tol=1e-4
    )
    return F.exp(_linear_term(regression.fit(training), features))


def with_clusters(
    df: DataFrame, key_col: str, features: Column, num_clusters: int, output_col: str
) -> DataFrame:
    """Run k-means on the numeric ``features`` array and add the cluster ID as ``output_col``.

    K-means initialization depends on row order, so rows are partitioned and sorted by the unique
    ``key_col`` to make it deterministic.
    """
    row_count = df.count()
    if row_count == 0:
        return df.withColumn(output_col, F.lit(0))
    vectorized = df.withColumn("features", array_to_vector(features))
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    training = vectorized.repartition(num_partitions, key_col).sortWithinPartitions(
        key_col
    )
    model = KMeans(
        k=num_clusters, seed=_SEED, maxIter=40, tol=5e-3, predictionCol=output_col
    ).fit(training)
    return model.transform(vectorized).drop("features")
