"""Helpers that stage input files for plans from deliveries archived in the staged_lines table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.frames import read_table
from quayside.loading.feed import Feed
from quayside.sources.archive import unpack_to_stage
from quayside.sources.stage import Stage
from quayside.tables.table import Table
from quayside.tables.workspace import Workspace


def read_archived_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_lines").where(
        col("file_path").startswith(folder)
    )


def create_feed_stage(
    spark: SparkSession, data_dir: str, feed: Feed, condition: Column | str = "true"
) -> tuple[Workspace, Stage]:
    """Return a new workspace and a stage containing the feed's raw files."""
    workspace = Workspace(spark)
    lines = read_archived_lines(spark, data_dir, feed.folder).where(condition)
    return workspace, unpack_to_stage(lines, workspace, feed.gzip)


def load_feed(spark: SparkSession, data_dir: str, feed: Feed, table_name: str) -> Table:
    """Load all of a feed's files into a new table, recording rejects and load history."""
    workspace, stage = create_feed_stage(spark, data_dir, feed)
    table = workspace.table(table_name)
    feed.load(stage, table)
    return table
