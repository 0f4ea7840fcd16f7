"""Column-level and row-level data profiling of full tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quayside.frames import read_table, union_with_label
from quayside.functions.fingerprint import fingerprint
from quayside.operators import profiling
from quayside.operators.profiler import FillRateJob
from quayside.plans import fragments as sql
from quayside.tables.workspace import Workspace


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame], DataFrame],
    *table_names: str,
) -> DataFrame:
    profiles = {
        name: profile_fn(read_table(spark, data_dir, name)) for name in table_names
    }
    return union_with_label("table_name", profiles)


def fill_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-column fill rates for the requested tables and log invalid requests.

    A drop in fill rate is an early sign of a broken delivery. A malformed or unknown table name
    produces no result and does not block the remaining tables.
    """
    workspace = Workspace(spark)
    job = FillRateJob(
        read=partial(read_table, spark, data_dir),
        results=workspace.table("fill_rates", partition_by="table_name"),
        error_log=workspace.table("fill_rate_errors"),
    )
    job.run_all(
        [
            "person_profiles",
            "pixel_feed",
            "no_such_table",
            "bad name;",
            "patient_records",
        ]
    )
    return job.results.read()


FILL_RATE_JOB_SQL = f"""
    SELECT
        table_name,
        column_name,
        count(*) AS row_count,
        count(value) AS filled_count,
        {sql.divide_and_round("count(value)", "count(*)")}::DECIMAL(3,2) AS fill_rate
    FROM ({sql.cells("person_profiles", "pixel_feed", "patient_records")})
    GROUP BY ALL
"""


def transpose_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot patient records to long format, overriding the patient name, and write the result.

    Long format lets a single check run against any column. Values are cast to strings, and rows
    with null values are retained.
    """
    patients = read_table(spark, data_dir, "patient_records")
    unpivoted_df = profiling.transpose(
        patients, ["record_id"], {"patient_name": lit("JOHN")}
    )
    return Workspace(spark).store("patient_values", unpivoted_df)


TRANSPOSE_ROWS_SQL = """
    SELECT record_id, column_name, if(column_name = 'patient_name', 'JOHN', value) AS column_value
    FROM (SELECT record_id, COLUMNS(* EXCLUDE record_id)::VARCHAR FROM patient_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
"""


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for the feed columns and rank them as clustering key candidates.

    A clustering key should start with the lowest-cardinality column.
    """
    return _profile_tables(
        spark, data_dir, profiling.clustering_candidates, "topic_feed", "pixel_feed"
    )


CARDINALITY_PROFILE_SQL = f"""
    SELECT
        *,
        distinct_count / row_count AS cardinality,
        (row_number() OVER (PARTITION BY table_name ORDER BY distinct_count, column_name))::INT
            AS key_order
    FROM (
        SELECT table_name, column_name, count(*) AS row_count, count(DISTINCT value) distinct_count
        FROM ({sql.cells("topic_feed", "pixel_feed")})
        GROUP BY ALL
    )
"""


def cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column of the largest and widest tables.

    Scans each table once and shuffles only sketches. Estimates are typically within 1-2%, while
    row counts are exact.
    """
    table_names = ("topic_feed", "person_profiles")
    return _profile_tables(spark, data_dir, profiling.distinct_estimates, *table_names)


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pixel feed with a row hash for change detection and deduplication.

    The hash depends only on the column values and distinguishes nulls from empty strings.
    """
    feed_df = read_table(spark, data_dir, "pixel_feed")
    hashed_df = feed_df.withColumn("row_hash", fingerprint(feed_df.columns))
    return Workspace(spark).store("pixel_feed", hashed_df)
