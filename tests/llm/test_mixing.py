import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quayside.frames import create_local_df
from quayside.llm.mixing import (
    sample_mixture,
    rake,
    compute_temperature_targets,
    tokens_and_topic,
)
from quayside.llm.tokens import WordTokenizer
from tests.llm.corpus import collect_sorted_by_id, documents, with_conflicting_columns
from tests.support import get_physical_plan

SCHEMA = "doc_id bigint, n_tokens bigint, source string, lang string, topic int"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"north": 0.5, "south": 0.5},
    "topic": {"1": 0.2, "2": 0.3, "3": 0.5},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(30_000):
        source = rng.choice(["web"] * 6 + ["books"] * 2 + ["forum", None])
        lang = "north" if rng.random() < (0.8 if source == "web" else 0.4) else "south"
        rows.append((doc_id, rng.randint(1, 200), source, lang, rng.randint(1, 3)))
    return with_conflicting_columns(create_local_df(spark, rows, SCHEMA))


def compute_token_shares(mixed_df, dimension, weight_col):
    value = col(dimension).cast("string")
    grouped = mixed_df.groupBy(when(value.isin(*TARGETS[dimension]), value))
    totals = dict(
        grouped.agg(F.sum(col("n_tokens") * col(weight_col).cast("double"))).collect()
    )
    return {value: tokens / sum(totals.values()) for value, tokens in totals.items()}


def test_sample_matches_all_target_marginals(corpus):
    mixed_df = sample_mixture(corpus, TARGETS, kept_share=0.4)
    for dimension, target_shares in TARGETS.items():
        assert compute_token_shares(
            mixed_df, dimension, "probability"
        ) == pytest.approx(target_shares, abs=1e-5)
        assert compute_token_shares(mixed_df, dimension, "sampled") == pytest.approx(
            target_shares, abs=0.02
        )
    kept_share_expr = "sum(n_tokens * probability) / sum(n_tokens)"
    kept_share, max_probability = mixed_df.selectExpr(
        kept_share_expr, "max(probability)"
    ).first()
    assert kept_share == pytest.approx(0.4) and max_probability <= 1
    assert "hashpartitioning" not in get_physical_plan(mixed_df)


def test_sampling_is_deterministic_and_consistent_across_duplicate_rows(corpus):
    def collect_sample(df, seed=0):
        return collect_sorted_by_id(
            sample_mixture(df, TARGETS, 0.1, seed)
            .where("sampled")
            .select("doc_id", "cell")
        )

    baseline = collect_sample(corpus)
    assert collect_sample(corpus.union(corpus).repartition(5)) == sorted(baseline * 2)
    assert collect_sample(corpus, seed=1) != baseline and baseline[0].cell == "cell"


def test_raking_preserves_odds_ratio_between_dimensions():
    tokens = np.array([400.0, 100, 200, 300])
    codes = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    a, b, c, d = tokens * rake(tokens, codes, [np.array([1, 3.0]), np.ones(2)], 0.2)
    assert [a + b, a + c, a * d / (b * c)] == pytest.approx([50, 100, 6])


def test_raking_fully_samples_rare_value_and_drops_zero_weight_value():
    tokens = np.array([10.0, 790, 200])
    codes = np.array([[0, 1, 2]])
    assert rake(tokens, codes, [np.array([1.0, 1, 0])], 0.5) * tokens == pytest.approx(
        [10, 490, 0]
    )


def test_last_target_takes_precedence_on_conflict():
    tokens = np.array([500.0, 500])
    codes = np.array([[0, 1], [0, 1]])
    weights = [np.array([9.0, 1]), np.array([1.0, 3])]
    assert rake(tokens, codes, weights, 0.2) == pytest.approx([0.1, 0.3])


def test_temperature_targets_pool_null_and_long_tail_values(spark):
    token_counts = {"a": 100, "b": 49, "c": 49, "d": 4, None: 400, "e": None, "f": -5}
    df = create_local_df(
        spark,
        [(0, n, source, None, None) for source, n in token_counts.items()],
        SCHEMA,
    )
    targets = compute_temperature_targets(df, ["source", "lang"], named=2)
    assert targets == {"source": {"a": 10, "b": 7, None: 29}, "lang": {None: 602**0.5}}
    assert sample_mixture(df, targets, 0.5).count() == len(token_counts)


def test_long_tail_sources_get_individual_shares(spark):
    token_counts = {f"large{i}": 900 for i in range(70)} | {
        "small": 400,
        "tiny": 100,
        None: 225,
    }
    df = create_local_df(
        spark,
        [(0, n, source, None, None) for source, n in token_counts.items()],
        SCHEMA,
    )
    mixed_df = sample_mixture(
        df, compute_temperature_targets(df, ["lang", "source"]), 0.1
    )
    sampled_tokens = dict(
        mixed_df.selectExpr("source", "n_tokens * probability").collect()
    )
    assert [
        sampled_tokens[source] / sampled_tokens["tiny"] for source in ("small", None)
    ] == pytest.approx([2, 1.5])


def test_preserves_individual_shares_with_over_a_million_combinations(spark):
    data = [(i, (100 + i) ** 2, f"source{i}", f"lang{i}", i) for i in range(101)]
    data = create_local_df(spark, data, SCHEMA)
    mixed_rows = sample_mixture(
        data, compute_temperature_targets(data, list(TARGETS)), 0.1
    ).collect()
    ratios = [row.probability * row.n_tokens**0.5 for row in mixed_rows]
    assert ratios == pytest.approx([ratios[0]] * 101)


def test_distributed_raking_matches_driver_side_raking(spark, monkeypatch):
    token_counts = {
        "hot": (9_000, 7_000),
        "mid": (900, 800),
        "rare": (1, 1),
        None: (400, 300),
    }
    data = [
        (n, source, lang)
        for source, pair in token_counts.items()
        for n, lang in zip(pair, ["a", None])
    ]
    data = [
        (doc_id, *row, None)
        for doc_id, row in enumerate([*data, (50, "hot", "unwanted")])
    ]
    data = with_conflicting_columns(create_local_df(spark, data, SCHEMA))

    def compute_probabilities():
        targets = {
            "lang": {"a": 1, "unwanted": 0, None: 1},
            **compute_temperature_targets(data, ["source"]),
        }
        return [
            row.probability
            for row in collect_sorted_by_id(sample_mixture(data, targets, 0.3))
        ]

    monkeypatch.setattr("quayside.llm.mixing.MAX_BROADCAST_ENTRIES", 3)
    monkeypatch.delattr("quayside.llm.mixing.rake")
    distributed_probs = compute_probabilities()
    monkeypatch.undo()
    assert distributed_probs == pytest.approx(compute_probabilities(), rel=1e-9)
    assert (
        distributed_probs[4:6] == pytest.approx([1, 1], abs=1e-3)
        and distributed_probs[-1] == 0
    )


def test_handles_empty_input_and_rejects_too_many_target_combinations(corpus):
    empty_df = corpus.limit(0)
    assert (
        sample_mixture(
            empty_df, compute_temperature_targets(empty_df, list(TARGETS)), 0.5
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="combinations"):
        sample_mixture(
            corpus,
            {
                dimension: dict.fromkeys(map(str, range(101)), 1)
                for dimension in TARGETS
            },
            0.5,
        )


def test_texts_with_the_same_keyword_share_a_topic(spark):
    df = documents(spark, [None, " ", "the harbour, a Harbour", "harbour in a bay"])
    features_col = tokens_and_topic("text", WordTokenizer(), topics=999)
    actual = [row[1] for row in collect_sorted_by_id(df.select("doc_id", features_col))]
    assert actual[:2] == [(1, None)] * 2 and [
        features.n_tokens for features in actual[2:]
    ] == [6, 5]
    assert actual[2].topic == actual[3].topic is not None
