"""Small test corpora. All text, in every language, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.frames import create_local_df

SYLLABLES = {
    "north": ["kor", "vik", "sten", "hal", "bjør", "nus", "dra", "ulf", "rok", "gen"],
    "south": ["mi", "ña", "lo", "que", "sa", "té", "ció", "pu", "ve", "zi"],
    "east": ["жи", "на", "вост", "ок", "ры", "ба", "лу", "че", "да", "мир"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "1234 !!! ...",
    "no break space \x1c and\x00nul",
    "İstanbul Kelvin ΟΔΟΣ Straße ÉCOLE école",
    "🙂 漢字だけの文 🙂",
    "x" * 20_000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """row copy cell value count score digest start end length shard rank before slot found
    fingerprint component_id units kept words blocks block labels topic n_tokens about payload
    probability sampled removed removed_chars sequence_id offset record_id table place""".split()


def generate_text(seed: int, word_count: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts with zero-based IDs and conflicting columns."""
    df = create_local_df(spark, enumerate(texts), "doc_id bigint, text string")
    return with_conflicting_columns(df).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])
