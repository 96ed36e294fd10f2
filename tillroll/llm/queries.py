"""Queries that run the corpus operators on full tables, given a SparkSession and data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, pii, tables, warc
from tillroll.llm.boilerplate import remove_boilerplate
from tillroll.llm.impact_search import exact_top_k
from tillroll.llm.jaccard import jaccard_join
from tillroll.llm.language import fit_language_model, identify_language
from tillroll.llm.packing import pack_documents
from tillroll.llm.pii_candidates import KINDS
from tillroll.llm.pii_examples import generate_example_documents
from tillroll.llm.projected_search import nearest_neighbours
from tillroll.llm.tokenizing import Vocabulary
from tillroll.workspace import materialize, scratch_path

# DuckDB reference implementations of three of the queries, used by the tests.
DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), widespread AS (
    SELECT content, true AS removed FROM trimmed WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT [source]) >= 5
), cleaned AS (
    SELECT doc_id, count(removed) AS lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '') AS text
    FROM trimmed LEFT JOIN widespread USING (content) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 100 AND page_id > original, original, NULL) AS refers_to
FROM payloads
"""
HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def with_languages(docs: DataFrame) -> DataFrame:
    """Identify the language of every document with a model fitted on the training split."""
    return identify_language(docs, fit_language_model(docs.filter(~is_held_out())))


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix of 1.5x the corpus size, with cyclic weights 5, 2, 1 and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2
    )


def build_standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 subword tokens and checksum each chunk's token ids."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1, word_based=True)
    chunks = pack_documents(docs, vocabulary, capacity=2048).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    placement_cols = "doc_tokens", "sequence_id", "offset"
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", *placement_cols, "cost", "ids"
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    cleaned_df = remove_boilerplate(
        tables.read_documents(spark, data_dir), "source", min_sites=5
    )
    removed_count = F.size("removed_lines").cast("long")
    return cleaned_df.select("doc_id", "text", removed_count.alias("lines_removed"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and compute payload sizes and digests."""
    archive_dir = scratch_path(spark, "archives")
    index_df = warc.write_archives(tables.pages(spark, data_dir), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.read_records(index_df, archive_dir).withColumns(payload_cols)
    records = materialize(records.drop("payload", "url"), "records")
    resolved_df = warc.resolve_revisits(records, records, *payload_cols)
    return resolved_df.select("page_id", *payload_cols, "record_type", "refers_to")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count.

    Documents are linked if their 4-word shingles have a Jaccard similarity of at least 0.85.
    """
    docs = tables.read_documents(spark, data_dir)
    return jaccard_join(docs, width=4, threshold=0.85, count_links=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    return with_languages(tables.read_documents(spark, data_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 neighbours by quantised inner product for every 100th vector."""
    vectors = tables.read_embeddings(spark, data_dir)
    return exact_top_k(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10, scale=1024
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector, using random projections."""
    vectors = tables.read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    model = pii.fit_span_model(generate_example_documents(spark))
    return pii.find_personal_data(tables.read_documents(spark, data_dir), model).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base_spans)).cast("long").alias("n_added"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    usage_df = build_standard_mix(tables.read_documents(spark, data_dir)).usage
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_standard_packing(tables.read_documents(spark, data_dir)).drop("ids")
