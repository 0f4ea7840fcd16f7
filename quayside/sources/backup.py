"""Back up and restore tables as files to copy them between accounts, with completeness checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.compare import CheckFailed, assert_same_rows
from quayside.sources.unload import ExportFormat, read_export, unload
from quayside.tables.filesystem import DeleteCallback
from quayside.tables.table import Table


@dataclass(frozen=True)
class Backup:
    """The exported files of one table, with the schema needed to read them."""

    folder: str
    export_format: ExportFormat
    schema: StructType

    @classmethod
    def create(
        cls,
        df: DataFrame,
        folder: str,
        export_format: ExportFormat,
        overwrite: DeleteCallback | None = None,
    ) -> Backup:
        unload(df, folder, export_format, overwrite=overwrite)
        return cls(folder, export_format, df.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_export(spark, self.folder, self.export_format, self.schema)

    def require_row_count(self, source_df: DataFrame) -> None:
        """Raise ``CheckFailed`` if the backup's row count differs from that of ``source_df``."""
        backup_count = self.read(source_df.sparkSession).count()
        source_count = source_df.count()
        if backup_count != source_count:
            raise CheckFailed(
                f"{self.folder} holds {backup_count} rows instead of {source_count}"
            )

    def restore(self, target: Table, expected: DataFrame | None = None) -> None:
        """Replace ``target`` with the backup, first validating it against ``expected`` if given."""
        draft, restored_df = target.draft(self.read(target.spark))
        if expected is not None:
            assert_same_rows(expected, restored_df, f"restored table {target.name}")
        target.switch_to(draft)
