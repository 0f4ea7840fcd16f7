"""Scratch space on the shared storage that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quayside.tables.filesystem import FileSystem, DeleteCallback
from quayside.tables.keyed_table import KeyedTable
from quayside.tables.table import Table

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    If none is configured, local mode falls back to a temporary folder deleted at process exit.
    On a cluster this raises an error, because executors could not access such a folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="quayside-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. See :func:`freeing_scratch` for cleanup."""
    prefix = f"{shared_folder(spark)}/{label}"
    if (cleanup := _cleanup_stack.get()) is None:
        return f"{prefix}-{uuid.uuid4().hex}"
    return f"{cleanup.enter_context(FileSystem(spark, prefix).temporary_folder(prefix))}/{label}"


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage, freezes values that depend on partitioning, and survives executor
    loss. Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Write out any results before then."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


class Workspace:
    """A new folder for the stages and tables of one run.

    ``remove`` deletes a path inside the workspace and rejects paths outside it.
    """

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.root = new_scratch_path(spark, label)
        self.remove: DeleteCallback = FileSystem(spark, self.root).make_owned_folder(
            self.root
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    def keyed_table(self, name: str, *key: str, unique: bool = False) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key, unique=unique)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return its stored rows."""
        table = self.table(name)
        table.replace(df)
        return table.read()
