"""Connected components of a graph by iterative contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from quayside.operators.grouping import aggregate_by_key
from quayside.tables.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node that has an edge to another node.

    ``edges_df`` is an undirected, two-column edge list. A component is labelled by one of its nodes.

    Each iteration maps every node to a representative, the node with the minimum hash within two
    hops, and contracts the edges onto the representatives. The hash changes per iteration, so the
    graph shrinks by a constant factor regardless of topology: a path of a million edges takes about
    a dozen iterations, each cheaper than the last. Iterations are materialized to truncate lineage
    and survive executor loss.
    """
    remaining_edges_df = _materialize_edges(edges_df.toDF("node", "neighbour"))
    mapping_dfs = []
    for iteration in itertools.count():
        mapping_dfs.append(
            materialize(_choose(remaining_edges_df, iteration), "component-choices")
        )
        remaining_edges_df = _materialize_edges(
            _contract_edges(remaining_edges_df, mapping_dfs[-1])
        )
        if remaining_edges_df.isEmpty():
            break

    labels_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        final_labels_df = labels_df.toDF("component", "final")
        labels_df = mapping_df.join(final_labels_df, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_edges_df = edges_df.where("node != neighbour").selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return materialize(canonical_edges_df.distinct(), "component-links")


def _choose(edges_df: DataFrame, iteration: int) -> DataFrame:
    def build_rank_key(name: str) -> Column:
        return struct(
            xxhash64(lit(iteration), name).alias("rank"), col(name).alias("node")
        )

    symmetric_edges_df = edges_df.union(edges_df.select("neighbour", "node"))
    min_endpoint = least(build_rank_key("node"), build_rank_key("neighbour"))
    one_hop_min_df = aggregate_by_key(
        symmetric_edges_df, ["neighbour"], F.min(min_endpoint).alias("best")
    )
    # A neighbour's minimum already includes the node itself, so a star contracts in one iteration.
    candidates_df = symmetric_edges_df.join(one_hop_min_df, "neighbour")
    return aggregate_by_key(
        candidates_df, ["node"], F.min("best")["node"].alias("component")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(mapping_df.toDF("node", "new_node"), "node")
        .join(mapping_df.toDF("neighbour", "new_neighbour"), "neighbour")
        .selectExpr("new_node AS node", "new_neighbour AS neighbour")
    )
