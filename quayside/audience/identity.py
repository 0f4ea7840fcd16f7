"""Cluster people who are transitively linked by shared email hashes in the ID map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from quayside.audience.memberships import explode_id_map
from quayside.operators.components import connected_components
from quayside.operators.grouping import aggregate_by_key


def cluster_people(id_map: DataFrame) -> DataFrame:
    """Return person_id, cluster_id (the minimum person_id in the cluster) and cluster_size.

    Each person is linked only to the minimum person_id of each of their hashes, so the edge count
    is linear rather than quadratic in the number of people per hash.
    """
    pairs_df = explode_id_map(id_map.where("email_hash != ''")).where(
        "person_id IS NOT NULL"
    )
    anchors_df = aggregate_by_key(
        pairs_df, ["email_hash"], F.min("person_id").alias("anchor")
    )
    edges_df = pairs_df.join(anchors_df, "email_hash").select("person_id", "anchor")
    components_df = connected_components(edges_df).toDF("person_id", "component")
    clusters_df = aggregate_by_key(
        components_df,
        ["component"],
        F.min("person_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
    )
    people_df = pairs_df.select("person_id").distinct()
    return people_df.join(
        components_df.join(clusters_df, "component"), "person_id", "left"
    ).select(
        "person_id",
        coalesce("cluster_id", "person_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
