"""Row key helpers that handle null or duplicate ids and arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import skew_join

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop null ids and deduplicate by ``key``, keeping the greatest row by the other columns.

    The key is checked for duplicates first, to avoid shuffling full rows when it is already unique.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    return (
        non_null_df.groupBy(key).agg(F.max(F.struct("*")).alias("row")).select("row.*")
    )


def document_key() -> Column:
    """Build a null-safe join key from the document id and a hash of its text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs`` by the ``document`` key.

    Result columns are null for unmatched rows and replace existing columns of the same name.
    """
    result_cols = [name for name in results.columns if name != "document"]
    base_df = docs.drop(*result_cols)
    # Temporarily rename the caller's columns to avoid name collisions during the join.
    temp_cols = [f"column_{position}" for position in range(len(base_df.columns))]
    keyed_df = base_df.select("*", document_key()).toDF(*temp_cols, "document")
    joined_df = skew_join(keyed_df, results, ["document"], "left")
    return joined_df.select(*temp_cols, *result_cols).toDF(
        *base_df.columns, *result_cols
    )
