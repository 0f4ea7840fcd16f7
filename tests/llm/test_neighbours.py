from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from quayside.frames import create_local_df
from quayside.llm.neighbours import VectorIndex
from quayside.llm.stable_hashing import HashTables
from tests.llm.corpus import with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
]


def table(spark, vectors):
    df = create_local_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    )
    return with_conflicting_columns(df).repartition(3)


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-float(np.dot(vectors[query_id], vector)), vec_id)
            for vec_id, vector in enumerate(vectors)
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_buckets_are_probed_in_distance_order():
    hash_tables = HashTables(dimension=5, radius=1.0, hashes=4, probes=30, width=0.7)
    points = hash_tables.query_points(np.random.default_rng(0).normal(size=(1, 5)))
    (query_bucket,), (offsets,), strides = hash_tables._project(points, table=0)

    def score_perturbation(deltas):
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(deltas, offsets)
        )

    top_perturbations = np.array(
        sorted(product([-1, 0, 1], repeat=4), key=score_perturbation)[:30]
    )
    (probed_buckets,) = hash_tables.probed_buckets(points, table=0)
    assert (
        probed_buckets.tolist() == (top_perturbations @ strides + query_bucket).tolist()
    )


@pytest.mark.parametrize("longest", [1, 5])
def test_recall_on_held_out_queries(spark, longest):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_000, 16))
    vectors *= (rng.uniform(1, longest, 2_000) / np.linalg.norm(vectors, axis=1))[
        :, None
    ]
    df = table(spark, vectors.tolist())
    index = replace(VectorIndex.exhaustive(df), cell_values=16 * 500)
    index = index.tuned(df.where("vec_id % 20 = 1"), k=10)
    actual = index.nearest(df.where("vec_id % 20 = 0"), k=10).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 2_000, 20), 10
        )
    }
    recall = len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )
    assert index.hashing.hashes > 8 and len(actual) == len(expected) and recall >= 0.9
    assert index.recall(df.where("vec_id % 20 = 0"), k=10) == pytest.approx(recall)
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )


def test_oversized_cells_with_duplicates_and_ties_match_brute_force(
    spark, like_a_cluster
):
    rng = np.random.default_rng(2)
    vectors = [
        [9.0] * 3 if i % 3 == 0 else rng.integers(1, 10, 3) * 1.0 for i in range(150)
    ]
    df = table(spark, map(list, vectors))
    df = df.union(df.where("vec_id < 30"))
    index = replace(VectorIndex.exhaustive(df), cell_values=3 * 10)
    neighbours_df = index.nearest(df.where("vec_id % 2 = 0"), k=5)
    assert sorted(neighbours_df.collect()) == list(
        brute_force_neighbours(vectors, range(0, 150, 2), 5)
    )


def test_falls_back_to_exhaustive_search_with_too_few_candidates(spark):
    vectors = np.random.default_rng(3).integers(1, 99, (30, 4)) * 1.0
    df = table(spark, vectors.tolist())
    index = VectorIndex.exhaustive(df)
    narrow_bucket_index = replace(
        index, hashing=replace(index.hashing, hashes=8, width=1e-4)
    )
    assert sorted(narrow_bucket_index.nearest(df, k=3).collect()) == list(
        brute_force_neighbours(vectors, range(30), 3)
    )


@pytest.mark.parametrize(
    ("usable", "expected"),
    [([], []), ([[1.0]], []), ([[2.0], [3.0, 4.0]], [(0, 1, 1, 6.0), (1, 1, 0, 6.0)])],
)
def test_ignores_invalid_vectors(spark, usable, expected):
    df = table(spark, usable + INVALID_VECTORS)
    index = VectorIndex.exhaustive(df).tuned(df, 20)
    assert sorted(index.nearest(df, 20).collect()) == expected
