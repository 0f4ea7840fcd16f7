"""Unpack deliveries that were archived as a table with one row per line of text."""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame

from quayside.sources.stage import Stage
from quayside.tables.filesystem import FileSystem
from quayside.tables.workspace import Workspace

_MAX_CONCURRENT_RENAMES = 8


def unpack_to_stage(
    lines_df: DataFrame, workspace: Workspace, gzip: bool = False
) -> Stage:
    """Write rows of (file_path, line_no, line_text) as files in a new stage of the workspace.

    Each file is streamed by a single task from a sort that can spill to disk, then renamed to its
    original path. With ``gzip``, files are compressed and get the ``.gz`` suffix, which Spark uses
    to detect compressed input.
    """
    temp_dir = workspace.path("unpacking")
    stage_root = workspace.path("stage")
    (
        lines_df.repartition(
            workspace.spark.sparkContext.defaultParallelism, "file_path"
        )
        .sortWithinPartitions("file_path", "line_no")
        .select("file_path", "line_text")
        .write.partitionBy("file_path")
        .option("maxRecordsPerFile", 0)
        .text(temp_dir, compression="gzip" if gzip else "none", lineSep="\n")
    )
    fs = FileSystem(workspace.spark, stage_root)

    def move_to_stage(partition_dir: str) -> None:
        (part_file,) = fs.names(f"{temp_dir}/{partition_dir}")
        destination = f"{stage_root}/{_validate_stage_path(unquote(partition_dir.partition('=')[2]))}"
        fs.make_folder(posixpath.dirname(destination))
        fs.rename(
            f"{temp_dir}/{partition_dir}/{part_file}",
            destination + (".gz" if gzip else ""),
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                move_to_stage, [name for name in fs.names(temp_dir) if "=" in name]
            )
        )
    return Stage(workspace.spark, stage_root, ignored="")


def _validate_stage_path(path: str) -> str:
    if ".." in path.split("/"):
        raise ValueError(f"archived path leaves the stage: {path}")
    return path
