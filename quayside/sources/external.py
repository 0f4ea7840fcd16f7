"""Tables and views over files that are queried in place, without being loaded."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from quayside.functions.paths import delivery_day
from quayside.sources.formats import DelimitedFormat
from quayside.sources.stage import Stage, collect_files
from quayside.sources.unload import ExportFormat, read_export
from quayside.tables.table import Table


@dataclass(frozen=True)
class FileInventory:
    """A snapshot of a stage's file listing at the last refresh, persisted in the ``stored`` table.

    With ``by_content``, updates are detected by checksum, which requires reading every file.
    Otherwise they are detected by size and modification time, and no file is opened.
    """

    stored: Table
    by_content: bool = True

    def refresh(self, stage: Stage, prefix: str = "") -> DataFrame:
        """Store the current listing and return its diff against the previous one."""
        listing_df = stage.listing(prefix)
        if self.by_content:
            listing_df = stage.with_checksums(listing_df)
        else:
            listing_df = listing_df.withColumn("md5", lit(None).cast("string"))
        previous_df = (
            self.stored.read() if self.stored.exists() else listing_df.limit(0)
        )
        self.stored.replace(listing_df)
        return self._compare(previous_df, self.stored.read())

    def _compare(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        compare_col = "md5" if self.by_content else "modified_at"
        is_unchanged = expr(
            f"old.size = new.size AND old.{compare_col} = new.{compare_col}"
        )
        status = (
            when(col("old.size").isNull(), "new")
            .when(col("new.size").isNull(), "removed")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        metadata_cols = [
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("size", "md5")
            for side in ("old", "new")
        ]
        joined_df = old_df.alias("old").join(new_df.alias("new"), "file_path", "full")
        return joined_df.select("file_path", status.alias("status"), *metadata_cols)


@dataclass(frozen=True)
class ExternalTable:
    """An external table over delimited files. New files appear only after :meth:`refresh`.

    Each row has file_path, line_no, delivered_on, all raw fields as the array ``record``, the first
    ``field_count`` fields as ``c1`` to ``cn``, and the ``computed`` columns derived from them.
    """

    stage: Stage
    prefix: str
    file_format: DelimitedFormat
    field_count: int
    computed: Mapping[str, Column]
    inventory: FileInventory

    def refresh(self) -> DataFrame:
        return self.inventory.refresh(self.stage, self.prefix)

    def read(self, files_where: Column | None = None) -> DataFrame:
        """Return the records of the files whose listing row matches ``files_where``.

        Other files are pruned without being opened.
        """
        listing_df = self.inventory.stored.read()
        if files_where is not None:
            listing_df = listing_df.where(files_where)
        field_cols = {
            f"c{position}": self.file_format.value(col("record"), position)
            for position in range(1, self.field_count + 1)
        }
        return (
            self.file_format.read(self.stage, collect_files(listing_df))
            .drop("line")
            .withColumns({"delivered_on": delivery_day(col("file_path")), **field_cols})
            .withColumns(dict(self.computed))
        )


@dataclass(frozen=True)
class FileView:
    """A view over the exports in a folder, including files added after the view was defined.

    Spark lists files when a DataFrame is created, so each read creates a new DataFrame.
    """

    spark: SparkSession
    folder: str
    export_format: ExportFormat
    schema: StructType | str

    def read(self) -> DataFrame:
        return read_export(self.spark, self.folder, self.export_format, self.schema)
