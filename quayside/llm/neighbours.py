"""Approximate nearest neighbour search by inner product, using multiprobe LSH.

Each hash table's buckets are partitioned into cells sized for one task. A query is routed only to
the cells whose buckets it probes and scored exactly against the vectors in those buckets. The top
results are then merged across tables. Skewed cells are split into tiles of vectors and queries, so
buckets never need to be truncated.

Vectors and queries both have ``vec_id`` and ``embedding`` columns. Rows are ignored if the id is
null, or if the embedding is null, all zeros, or has a null or non-finite component. Shorter vectors
are zero-padded. Duplicate rows count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    ceil,
    coalesce,
    count,
    dense_rank,
    desc,
    expr,
    hypot,
    lit,
    xxhash64,
)

from quayside.llm.stable_hashing import HashTables
from quayside.llm.words import offsets, concat_ranges
from quayside.operators.grouping import aggregate_by_key
from quayside.tables.workspace import materialize

_CELL_KEYS = ["table", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "vector_block", "query_block"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index of valid vectors. Each cell holds about ``cell_values`` vector components."""

    vectors: DataFrame
    size: int
    hashing: HashTables
    cell_values: int = 2**22

    @classmethod
    def exhaustive(cls, vectors: DataFrame) -> VectorIndex:
        """Build a brute-force index that compares each query with every vector, block by block."""
        valid_df = _filter_valid_vectors(vectors)
        norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
        size, dimension, radius = valid_df.agg(
            count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        return cls(valid_df, size, HashTables(dimension or 1, radius or 1.0))

    def tuned(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        tables: int = 4,
        probes: int = 256,
        sample_size: int = 256,
    ) -> VectorIndex:
        """Return an index with buckets sized to reach ``recall`` with ``probes`` probes per table.

        Ground truth comes from a brute-force search for ``sample_size`` queries, sampled by hash.
        Only those ``sample_size * k`` pairs are collected to the driver.
        """
        sampled_queries = (
            _filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"))
            .limit(sample_size)
        )
        sampled_queries = materialize(sampled_queries, "tuning-queries")
        ground_truth = self._without_hashes()._search(sampled_queries, k)
        pairs = ground_truth.join(
            broadcast(sampled_queries.toDF("query_id", "query")), "query_id"
        )
        vector_pairs = self.vectors.join(broadcast(pairs), "vec_id")
        vector_pairs = vector_pairs.select("query", "embedding").toArrow()
        if not vector_pairs.num_rows:
            return self
        matrices = (
            _to_matrix(col.combine_chunks(), self.hashing.dimension)
            for col in vector_pairs.columns
        )
        hashing = replace(self.hashing, tables=tables, probes=probes).tuned(
            *matrices, recall
        )
        return replace(self, hashing=hashing)

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` as query_id, rank (1-based), vec_id and score.

        The score is the exact inner product. The vector with the query's own id is excluded, and
        ties are broken by the smaller id. Queries with fewer than ``k`` results fall back to
        exhaustive search, so each gets ``k`` neighbours if that many exist.
        """
        queries = _filter_valid_vectors(queries)
        neighbours = materialize(self._search(queries, k), "neighbours")
        complete_ids = neighbours.where(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        incomplete_queries = queries.join(complete_ids, "vec_id", "left_anti")
        if not self.hashing.hashes or incomplete_queries.isEmpty():
            return neighbours
        fallback_neighbours = self._without_hashes()._search(incomplete_queries, k)
        return _select_top_k(neighbours.union(fallback_neighbours).drop("rank"), k)

    def recall(self, queries: DataFrame, k: int) -> float | None:
        """Return recall@k against exhaustive search, or None if the queries have no neighbours."""
        retrieved = self.nearest(queries, k).select(
            "query_id", "vec_id", lit(1).alias("hit")
        )
        ground_truth = self._without_hashes().nearest(queries, k)
        hits = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        return hits.agg(avg(coalesce("hit", lit(0)))).first()[0]

    def _without_hashes(self) -> VectorIndex:
        return replace(
            self, hashing=HashTables(self.hashing.dimension, self.hashing.radius)
        )

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        rows_per_cell = max(1, self.cell_values // self.hashing.dimension)
        routing_kwargs = {
            "hashing": self.hashing,
            "cells": max(1, math.ceil(self.size / rows_per_cell)),
        }
        entries = _route_to_cells(
            self._contenders(k), partial(_entries, **routing_kwargs), "bucket bigint"
        )
        probes = _route_to_cells(
            queries,
            partial(_generate_probes, **routing_kwargs),
            "buckets array<bigint>",
        )

        num_blocks = ceil(count("*") / (2 * rows_per_cell))
        block_counts = aggregate_by_key(
            entries, _CELL_KEYS, num_blocks.alias("vector_blocks")
        ).join(
            aggregate_by_key(probes, _CELL_KEYS, num_blocks.alias("query_blocks")),
            _CELL_KEYS,
        )
        skewed_cells = materialize(
            block_counts.where("vector_blocks * query_blocks > 1"), "crowded-cells"
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            return (
                df.join(skewed_cells, _CELL_KEYS, "left")
                .withColumn(
                    salt_col, expr(f"pmod(xxhash64(vec_id), nvl({salt_col}s, 1))")
                )
                .withColumn(
                    replica_col,
                    expr(f"explode(sequence(0, nvl({replica_col}s, 1) - 1))"),
                )
                .drop("vector_blocks", "query_blocks")
                .groupBy(*_TILE_KEYS)
            )

        dimension = self.hashing.dimension
        candidates = (
            group_by_tile(entries, "vector_block", "query_block")
            .cogroup(group_by_tile(probes, "query_block", "vector_block"))
            .applyInArrow(
                lambda tile_entries, tile_probes: _rerank(
                    tile_entries, tile_probes, dimension, k
                ),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        return _select_top_k(candidates, k)

    def _contenders(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest ids per distinct embedding; no others can reach a top ``k``."""
        rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
        return (
            self.vectors.withColumn("place", rank)
            .where(F.col("place") <= k + 1)
            .drop("place")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, part -> part IS NOT NULL AND abs(part) < double('Infinity'))"
    )
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part != 0)"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(F.col("rank") <= k).distinct()


def _route_to_cells(df: DataFrame, route_fn, bucket_ddl: str) -> DataFrame:
    embedding_type = df.schema["embedding"].dataType.simpleString()
    schema = f"vec_id bigint, embedding {embedding_type}, table bigint, cell bigint, {bucket_ddl}"
    return df.mapInArrow(route_fn, schema)


def _entries(batches: Iterator[pa.RecordBatch], hashing: HashTables, cells: int):
    for batch in batches:
        points = hashing.indexed_points(
            _to_matrix(batch["embedding"], hashing.dimension)
        )
        for table in range(hashing.tables):
            buckets = hashing.buckets(points, table)
            yield _append_cell_columns(batch, table, buckets % cells, bucket=buckets)


def _generate_probes(
    batches: Iterator[pa.RecordBatch], hashing: HashTables, cells: int
):
    """Yield batches with one row per query, table and cell, listing the buckets to probe."""
    for input_batch in batches:
        for batch in pa.table(input_batch).to_batches(_QUERY_BATCH_SIZE):
            points = hashing.query_points(
                _to_matrix(batch["embedding"], hashing.dimension)
            )
            for table in range(hashing.tables):
                buckets = hashing.probed_buckets(points, table)
                query_cell_keys = (
                    np.arange(len(points))[:, None] * cells + buckets % cells
                ).ravel()
                unique_keys, counts = np.unique(query_cell_keys, return_counts=True)
                grouped_buckets = buckets.ravel()[
                    np.argsort(query_cell_keys, kind="stable")
                ]
                bucket_lists = pa.ListArray.from_arrays(
                    offsets(counts), grouped_buckets
                )
                yield _append_cell_columns(
                    batch.take(unique_keys // cells),
                    table,
                    unique_keys % cells,
                    buckets=bucket_lists,
                )


def _append_cell_columns(
    batch: pa.RecordBatch, table: int, cells: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    columns = {name: batch[name] for name in batch.schema.names}
    return pa.record_batch(
        {**columns, "table": np.full(len(cells), table), "cell": cells, **extra_columns}
    )


def _rerank(entries: pa.Table, probes: pa.Table, dimension: int, k: int) -> pa.Table:
    """Score each query against the entries in its probed buckets and return its top ``k``."""
    if not (entries.num_rows and probes.num_rows):
        return _RESULT_SCHEMA.empty_table()
    _, unique_indices = np.unique(entries["vec_id"].to_numpy(), return_index=True)
    entries = entries.take(unique_indices).sort_by("bucket")
    ids = entries["vec_id"].to_numpy()
    buckets = entries["bucket"].to_numpy()
    vectors, queries = (
        _to_matrix(table["embedding"].combine_chunks(), dimension)
        for table in (entries, probes)
    )
    results = []
    query_ids = probes["vec_id"].to_numpy()
    bucket_lists = probes["buckets"].to_numpy()
    for query_id, query, probed_buckets in zip(query_ids, queries, bucket_lists):
        starts = np.searchsorted(buckets, probed_buckets)
        rows = concat_ranges(
            starts, np.searchsorted(buckets, probed_buckets, side="right") - starts
        )
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[rows], query)
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(list(map(np.concatenate, zip(*results))), schema=_RESULT_SCHEMA)


def _to_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimension]
