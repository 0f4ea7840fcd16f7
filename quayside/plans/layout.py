"""Data skipping jobs for large tables: clustering, lookup indexes and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from quayside.frames import read_table, union_with_label
from quayside.operators import clustering
from quayside.operators.lookup import FileLookupIndex
from quayside.operators.sampling import (
    sample_partitions,
    sample_by_row_hash,
    sample_rows,
)
from quayside.tables.workspace import Workspace

# Lookups scan whole files, so indexed tables are written as many small files.
_SEARCH_FILE_OPTIONS = {"files": 64, "file_bytes": 16 * 1024 * 1024}

# Maps each reported column to its table and the column that identifies a row's load batch.
_CLUSTERING_REPORT_COLUMNS = {
    "event_date": ("topic_feed", "loaded_at"),
    "topic": ("topic_feed", "loaded_at"),
    "created_at": ("pixel_feed", "ingested_at"),
}


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the topic feed clustered by date and topic, and report the file range for each key.

    Queries that filter on date and topic can then skip most files. Files are numbered in key order,
    and their key ranges never interleave.
    """
    table = Workspace(spark).table("topic_feed")
    cluster_keys = ["event_date", "topic"]
    clustering.write_clustered(
        read_table(spark, data_dir, "topic_feed"), table, cluster_keys
    )
    return (
        clustering.read_with_file_number(table)
        .groupBy(*cluster_keys)
        .agg(
            count("*").alias("row_count"),
            F.min("file_number").alias("first_file"),
            F.max("file_number").alias("last_file"),
        )
    )


def clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the clustering overlap and depth of the feeds' load batches on three columns.

    Each load batch is treated as one file. Depth is the number of files a point lookup may have to
    read, so 1 is ideal. Returns a histogram of depths per column.
    """
    file_ranges = {}
    for column, (table, batch_column) in _CLUSTERING_REPORT_COLUMNS.items():
        file_ranges[column] = clustering.compute_file_ranges(
            read_table(spark, data_dir, table), column, file=col(batch_column)
        )
    return clustering.report(file_ranges)


_FILE_RANGES_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {batch_column} AS file, min({column})::VARCHAR, max({column})::VARCHAR
    FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL
    """ for column, (table, batch_column) in _CLUSTERING_REPORT_COLUMNS.items())
CLUSTERING_REPORT_SQL = f"""
    WITH ranges(column_name, file, low, high) AS ({_FILE_RANGES_SQL}), points AS (
        SELECT column_name, point, count(*) AS covering
        FROM (SELECT DISTINCT column_name, low AS point FROM ranges) JOIN ranges USING (column_name)
        WHERE point BETWEEN low AND high
        GROUP BY ALL
    ), files AS (
        SELECT
            column_name,
            low = high AS is_constant,
            (
                SELECT count(*) - 1 FROM ranges AS other
                WHERE other.column_name = own.column_name
                    AND other.low <= own.high AND own.low <= other.high
            ) AS overlap_count,
            (
                SELECT max(covering) FROM points
                WHERE points.column_name = own.column_name AND point BETWEEN own.low AND own.high
            ) AS depth
        FROM ranges AS own
    )
    SELECT DISTINCT
        column_name,
        depth,
        count(*) OVER (PARTITION BY column_name, depth) AS files_at_depth,
        count(*) OVER per_column AS file_count,
        count(*) FILTER (is_constant) OVER per_column AS constant_files,
        avg(overlap_count) OVER per_column AS average_overlaps,
        avg(depth) OVER per_column AS average_depth
    FROM files
    WINDOW per_column AS (PARTITION BY column_name)
"""


def point_lookup_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search page visits for five cookie IDs and a URL substring, scanning only candidate files.

    The table is clustered by time, which helps neither search, so a lookup index prunes the files
    that cannot match. The results are the same as for a full scan.
    """
    workspace = Workspace(spark)
    visits_table = workspace.table("page_visits")
    visits_df = read_table(spark, data_dir, "page_visits")
    clustering.write_clustered(
        visits_df, visits_table, ["created_at"], **_SEARCH_FILE_OPTIONS
    )
    lookup_index = FileLookupIndex(
        visits_table,
        workspace.table("visit_lookup"),
        equality=["cookie_sync_id"],
        substring=["url"],
    )
    cookies_df = (
        read_table(spark, data_dir, "pixel_feed")
        .select("partner_uid")
        .dropna()
        .distinct()
    )
    cookie_ids = [
        row.partner_uid for row in cookies_df.orderBy(desc("partner_uid")).take(5)
    ]
    search_results = {
        "equality": lookup_index.equal_to("cookie_sync_id", cookie_ids).rows,
        "substring": lookup_index.containing("url", "ref=a").rows,
    }
    matches_df = union_with_label("search_kind", search_results)
    return matches_df.select(
        "search_kind", "cookie_sync_id", "pixel_id", "url", "created_at"
    )


POINT_LOOKUP_SEARCH_SQL = """
    SELECT 'equality' AS search_kind, cookie_sync_id, pixel_id, url, created_at
    FROM page_visits
    WHERE cookie_sync_id IN (
        SELECT DISTINCT partner_uid FROM pixel_feed ORDER BY partner_uid DESC NULLS LAST LIMIT 5
    )
    UNION ALL
    SELECT 'substring', cookie_sync_id, pixel_id, url, created_at
    FROM page_visits
    WHERE contains(url, 'ref=a')
"""


def row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a reproducible 3% Bernoulli sample of the topic feed for testing.

    Every row is sampled independently, including duplicates, so frequent keys keep their proportion.
    """
    sample_df = sample_rows(
        read_table(spark, data_dir, "topic_feed"), percent=3, seed=82
    )
    return Workspace(spark).store("topic_sample", sample_df)


def block_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 10% sample of the topic feed's load partitions, without reading the others.

    This is far cheaper than row sampling but less uniform, since whole partitions are selected.
    """
    workspace = Workspace(spark)
    partitioned_table = workspace.table("topic_feed", partition_by="loaded_at")
    partitioned_table.replace(
        read_table(spark, data_dir, "topic_feed").hint("rebalance", "loaded_at")
    )
    return workspace.store(
        "topic_sample", sample_partitions(partitioned_table, percent=10, seed=52)
    )


def join_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% sample of orders joined with their customers, for test runs."""
    orders_df, customers_df = (
        read_table(spark, data_dir, name) for name in ("orders", "customer")
    )
    joined_df = orders_df.join(customers_df, col("o_custkey") == col("c_custkey"))
    projected_df = joined_df.select(
        "o_orderkey", "o_orderdate", "o_totalprice", "c_custkey", "c_mktsegment"
    )
    return sample_by_row_hash(projected_df, percent=5, seed=82)
