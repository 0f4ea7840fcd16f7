import pytest

from quayside.frames import create_local_df
from quayside.llm.quality import CompressionClassifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    """Generate text degraded by symbol noise, all caps or word repetition."""
    words = generate_text(seed, 150).split()
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 150)][
        seed % 3
    ]


def score_texts(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted_by_id(
            documents(spark, texts).select("doc_id", model.score("text"))
        )
    ]


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_text(seed, 150) if seed % 2 else generate_low_quality_text(seed)
        for seed in range(600)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(600)]
    labels += [(0, 0), (600, 0), (601, 0), (602, None), (603, 7), (None, 1), (9_999, 1)]
    labels_df = with_conflicting_columns(create_local_df(spark, labels, LABEL_SCHEMA))
    return documents(spark, texts + EDGE_CASE_TEXTS), labels_df


def test_classifies_unseen_texts_without_truncation(spark, training):
    model = CompressionClassifier.fit(*training)
    assert (
        min(
            score_texts(
                spark, model, [generate_text(seed, 150) for seed in range(1_000, 1_030)]
            )
        )
        > 0.8
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [generate_low_quality_text(seed) for seed in range(1_000, 1_030)],
            )
        )
        < 0.2
    )
    clean_prefix_text = generate_text(1, 2_000) + " ".join(
        generate_low_quality_text(seed) for seed in range(1_000, 2_000)
    )
    assert score_texts(spark, model, [clean_prefix_text])[0] < 0.2

    edge_scores = score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert all(0 <= score <= 1 for score in edge_scores)
    assert (
        edge_scores[0] == edge_scores[1]
        and edge_scores[: len(EDGE_CASE_TEXTS)] == edge_scores[len(EDGE_CASE_TEXTS) :]
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    first_model, second_model = (
        CompressionClassifier.fit(
            *(df.repartition(num_partitions) for df in training), 90, 20
        )
        for num_partitions in (1, 7)
    )
    assert first_model == second_model and len(first_model.good) <= 20 * 1024


def test_fit_handles_empty_or_single_class_training_data(spark, training):
    documents_df, labels_df = training
    untrained_model = CompressionClassifier.fit(documents_df, labels_df.limit(0))
    assert score_texts(spark, untrained_model, ["a", None]) == [0.5] * 2
    assert (
        score_texts(
            spark, CompressionClassifier.fit(documents_df.limit(0), labels_df), []
        )
        == []
    )
    positive_only_model = CompressionClassifier.fit(
        documents_df, labels_df.where("quality = 1")
    )
    assert score_texts(spark, positive_only_model, [generate_text(2_000, 150)])[0] > 0.9
