import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from quayside.frames import create_local_df
from quayside.llm.fingerprints import fingerprint, estimate_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import get_physical_plan


def generalised_jaccard(left, right):
    left_weights, right_weights = (
        Counter(
            {word: 1 + math.log(count) for word, count in Counter(text.split()).items()}
        )
        for text in (left, right)
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


def test_estimated_similarity_approximates_generalised_jaccard(spark):
    pairs = [
        ("a", "a " * 20),
        ("a a a b", "a b b b b b b b b c"),
        ("a b", "c d"),
        (generate_text(1, 300), generate_text(1, 150)),
        (generate_text(2, 200), f"{generate_text(2, 200)} " * 3),
        (generate_text(3, 2_000), generate_text(4, 2_000)),
    ]
    df = create_local_df(spark, pairs, "left string, right string")
    num_samples = 4_096
    fingerprints_df = df.select(
        "*", *(fingerprint(side, num_samples).alias(f"{side}s") for side in df.columns)
    )
    for left, right, estimate in fingerprints_df.select(
        *df, estimate_similarity(fingerprints_df.lefts, fingerprints_df.rights)
    ).collect():
        exact = generalised_jaccard(left, right)
        standard_error = math.sqrt(exact * (1 - exact) / num_samples)
        assert estimate == pytest.approx(
            exact, abs=4 * standard_error + 1 / num_samples
        )


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 50)]
    baseline_rows, extended_rows = (
        collect_sorted_by_id(
            documents(spark, corpus).select("doc_id", fingerprint("text"))
        )
        for corpus in (texts, [*texts, generate_text(6, 9_000), *texts])
    )
    assert baseline_rows == extended_rows[: len(texts)]
    assert [row[1] for row in baseline_rows] == [
        row[1] for row in extended_rows[-len(texts) :]
    ]
    assert [row[1] for row in baseline_rows[:3]] == [bytes(128)] * 3


def test_fingerprint_does_not_truncate_long_text(spark):
    common_prefix = "same " * 1_000_000
    df = documents(
        spark,
        [
            common_prefix + generate_text(7, 500),
            common_prefix + generate_text(8, 500, "south"),
        ],
    )
    first, second = (row[0] for row in df.select(fingerprint("text")).collect())
    assert (
        spark.range(1).select(estimate_similarity(lit(first), lit(second))).first()[0]
        < 0.2
    )


def test_fingerprint_avoids_shuffle_and_handles_empty_input(spark):
    fingerprints_df = spark.range(0).select(fingerprint(col("id").cast("string")))
    assert (
        "Exchange" not in get_physical_plan(fingerprints_df)
        and fingerprints_df.collect() == []
    )
