"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quayside.frames import read_table
from quayside.llm import stages, warc
from quayside.llm.language import LanguageModel
from quayside.llm.licenses import WORD_PATTERN, LicenseScanner
from quayside.llm.neighbours import VectorIndex
from quayside.llm.packing import pack_pieces
from quayside.llm.quality import CompressionClassifier
from quayside.llm.repeats import remove_duplicate_spans
from quayside.tables.workspace import new_scratch_path

QUALITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 20


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    score = CompressionClassifier.fit(documents, train_labels).score("text")
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a training sequence, with a checksum of its token ids."""
    pieces = stages.build_checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), stages.SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where("vec_id % 20 = 0")
    index = VectorIndex.exhaustive(embeddings).tuned(queries, NUM_NEIGHBOURS)
    return index.nearest(queries, NUM_NEIGHBOURS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, deduplicating payloads, and return the page index."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.build_page_index(warc.read_chunks(spark, archive_dir)).drop(
        "url", "archive"
    )


ARCHIVED_PAGES_SQL = """
    SELECT * EXCLUDE (first),
        if(payload_bytes >= 100 AND page_id > first, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', first, NULL) AS refers_to
    FROM (
        SELECT
            page_id,
            strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            min(page_id) OVER (PARTITION BY payload_digest) AS first
        FROM pages
    )
"""


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages across all texts, and report what was removed."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_spans(texts, stages.ALL_REPEATS_CONFIG)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document, holding out one third from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    prediction = LanguageModel.fit(documents.where(~is_held_out)).identify("text")
    predictions_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "map_keys(found.mixture) AS languages",
        "map_values(found.mixture) AS proportions",
    )


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability in a balanced mix and whether it was sampled."""
    return stages.compute_mixing_decisions(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document mentions or quotes."""
    return LicenseScanner().scan(read_table(spark, data_dir, "documents"))


LICENSE_PHRASES_SQL = f"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}'
        ) AS words
        FROM documents
    ), places AS (
        SELECT doc_id, place - 1 AS word, CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
            WHEN word = 'general' AND lead(word) OVER onward = 'public'
                AND lead(word, 2) OVER onward = 'license' THEN 'gpl'
        END AS label
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
        )
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY label IS NOT NULL
    )
    SELECT
        doc_id,
        len(words) AS n_words,
        count(word) AS n_base,
        min(word) AS first_word,
        max(word) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id)
    GROUP BY ALL
"""


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
