"""Corpus jobs over ``documents``, ``labels`` and ``pages``, called as ``query(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import (
    jaccard_join,
    licenses,
    lm_scoring,
    mixing,
    quality,
    sharding,
    warc,
)
from clickloom.llm.bpe import Tokenizer
from clickloom.llm.expressions import text_digest, text_or_empty
from clickloom.llm.shingles import ShingleSimilarity
from clickloom.sources.tables import get_table_path
from clickloom.workspace import materialize, scratch_folder

# Training mix settings: round-robin source weights, target word count relative to the corpus, and
# maximum epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2.0

SHARDS = 24
ROW_HEADER_BYTES = 8
RANK_FILE = "byte_bpe_50k.tiktoken"

SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), visits AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM visits
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir)
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_VOLUME, MAX_EPOCHS)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking texts with at least 85% Jaccard similarity on word 4-grams."""
    docs = read_corpus_table(spark, data_dir)
    return jaccard_join.find_similar_groups(
        docs, ShingleSimilarity(words=4, percent=85)
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with payload deduplication, then read back each record's metadata."""
    warc_dir = scratch_folder(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    pages = warc.resolve_revisits(
        materialize(records), "payload_bytes", "payload_digest"
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating identical texts."""
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ROW_HEADER_BYTES).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    df = materialize(doc_metadata)
    links = sharding.link_within_groups(df, "digest")
    return sharding.assign_shards(df.drop("digest"), links, SHARDS).selectExpr(
        "* EXCEPT (shard, slot)",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on a 90% split and score all documents. Null ids are held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = F.expr(
        "zeroifnull(crc32(CAST(CAST(doc_id AS STRING) AS BINARY))) % 10 = 0"
    )
    model = lm_scoring.train_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return per-document statistics and filter results."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    rules = quality.learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(docs, rules)
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and return digests of its token ids and decoded bytes."""
    encoded = load_tokenizer(spark).encode(
        read_corpus_table(spark, data_dir), decoded=True
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of ``ids`` (as text) and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("ARRAY<STRING>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
