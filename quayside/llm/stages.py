"""Pipeline stages from raw documents to packed training sequences, with production settings.

Each stage takes ``(spark, documents, data_dir)`` and processes its entire input. All but the last
return rows of ``documents`` with every input column preserved. Null text is treated as empty, and
an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, struct, when

from quayside.frames import column
from quayside.llm import mixing
from quayside.llm.language import LanguageModel
from quayside.llm.packing import pack_pieces
from quayside.llm.repeats import remove_duplicate_spans
from quayside.llm.simhash import near_duplicate_groups
from quayside.llm.text_units import DedupConfig
from quayside.llm.tokens import WordTokenizer, tokenize_into_pieces
from quayside.tables.workspace import materialize

SEQUENCE_TOKENS = 2048
MIN_LANGUAGE_SCORE = 0.3
ALL_REPEATS_CONFIG = DedupConfig(min_words=1)
MIXTURE_DIMENSIONS = ("topic", "lang", "source")
MIXTURE_TOKEN_FRACTION = 0.5


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language model on text and lang, and drop documents that match none of its languages.

    Documents with a null lang are scored on their text like any other. Texts with no letters are
    dropped. If no document has a lang, the result is empty.
    """
    model = LanguageModel.fit(documents)
    return documents.where(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, with the lowest doc_id. Rows with a null doc_id are dropped."""
    canonical_ids = (
        near_duplicate_groups(documents).where("doc_id = component_id").select("doc_id")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    # The window shuffles the documents by id anyway, so broadcasting the ids would save nothing.
    canonical_df = _wrap_in_struct(documents).join(
        canonical_ids.hint("merge"), "doc_id", "left_semi"
    )
    return canonical_df.withColumn("copy", row_number).where("copy = 1").select("row.*")


def cut_repeated_passages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate lines and passages, and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified documents.
    """
    other_columns = struct(*map(column, documents.drop("text").columns)).alias("row")
    deduplicated_df = remove_duplicate_spans(
        documents.select("doc_id", "text", other_columns), ALL_REPEATS_CONFIG
    )
    n_chars = when(col("removed_chars") > 0, length("text")).otherwise(
        col("row.n_chars")
    )
    return (
        deduplicated_df.where("removed_chars = 0 OR text != ''")
        .select("text", col("row").withField("n_chars", n_chars).alias("row"))
        .select("text", "row.*")
        .select(*map(column, documents.columns))
    )


def sample_target_mix(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents sampled by ``compute_mixing_decisions``. Rows with a null doc_id are dropped."""
    sampled_ids = compute_mixing_decisions(documents).where("sampled").select("doc_id")
    return (
        _wrap_in_struct(documents)
        .join(sampled_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Return every document piece with its token ids and its position in a packed sequence."""
    return pack_pieces(build_checksummed_pieces(documents), SEQUENCE_TOKENS)


def compute_mixing_decisions(documents: DataFrame) -> DataFrame:
    """Sample half the tokens, weighting each topic, language and source by the square root of its size."""
    stats = mixing.tokens_and_topic("text", WordTokenizer()).alias("about")
    stats_df = documents.select("doc_id", "source", "lang", stats)
    stats_df = materialize(
        stats_df.select("doc_id", "source", "lang", "about.*"), "token-counts"
    )
    return mixing.sample_mixture(
        stats_df,
        mixing.compute_temperature_targets(stats_df, MIXTURE_DIMENSIONS),
        MIXTURE_TOKEN_FRACTION,
    )


def build_checksummed_pieces(documents: DataFrame) -> DataFrame:
    pieces = tokenize_into_pieces(documents, WordTokenizer(), SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Nest all columns in a struct to avoid name collisions with temporary columns."""
    return documents.select("doc_id", struct("*").alias("row"))
