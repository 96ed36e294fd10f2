"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return the ``documents``
schema. Intermediate results are materialized as Parquet in the shared directory, so an executor
failure recomputes at most one stage's tasks. Every stage handles nulls in any column, empty and
very long texts, duplicate rows and empty tables, and drops any extra columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import queries, tables
from tillroll.llm.boilerplate import remove_boilerplate
from tillroll.llm.jaccard import drop_near_duplicates
from tillroll.llm.mixing import materialize_mix
from tillroll.llm.rows import WORD_PATTERN
from tillroll.session import get_or_create_session
from tillroll.workspace import materialize, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The classifier is trained on the input's language labels. If there are none, the result is empty.
    """
    return (
        queries.with_languages(docs.select(*COLUMNS))
        .filter("NOT ambiguous")
        .select(*COLUMNS)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more sources, except from the first document containing them.

    Documents that lose all their words are dropped. Those that had none pass to the later stages.
    """
    cleaned_df = remove_boilerplate(
        docs.select(*COLUMNS), "source", min_sites=5, keep_first=True
    )
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each connected component.

    Documents are linked when their 5-word shingles have a Jaccard similarity of at least 0.8.
    Rows that share a retained ID are also kept, as are rows with a null ID or no words.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order and resample documents according to the standard mix, dropping those without words."""
    docs = docs.select(*COLUMNS)
    return materialize_mix(docs, queries.build_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the pieces with their token IDs."""
    return queries.build_standard_packing(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    with get_or_create_session("corpus-pipeline") as spark, scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
