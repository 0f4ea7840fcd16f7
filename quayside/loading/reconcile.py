"""Reconcile completed loads with their source files and prepare rejected records for repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, get, size, struct

from quayside.frames import create_local_df, union_with_label
from quayside.loading.loader import Loader, LoadResult
from quayside.operators.compare import CheckFailed
from quayside.sources.formats import DelimitedFormat
from quayside.sources.stage import FileSizes, Stage


def staged_rows(
    stage: Stage, files: FileSizes, file_format: DelimitedFormat, names: Sequence[str]
) -> DataFrame:
    """Return file_path, line_no and each record's leading fields as named string columns."""
    fields = _extract_named_fields(col("record"), names)
    return file_format.read(stage, files).select("file_path", "line_no", *fields)


def missing_rows(
    staged_df: DataFrame, loaded_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each file's distinct values of ``columns`` that are missing from the table.

    The comparison is null-safe and matches table rows regardless of their source file.
    """
    values = struct(*columns).alias("values")
    return (
        staged_df.select("file_path", values)
        .distinct()
        .join(loaded_df.select(values).distinct(), "values", "left_anti")
        .select("file_path", "values.*")
    )


def reconcile(
    files: FileSizes, staged_df: DataFrame, loaded_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare files with the table, counting staged, loaded and missing rows per file_path."""
    dfs_by_kind = {
        "listed": create_local_df(
            staged_df.sparkSession, zip(files), "file_path string"
        ),
        "staged": staged_df.select("file_path"),
        "loaded": loaded_df.select("file_path"),
        "missing": missing_rows(staged_df, loaded_df, columns).select("file_path"),
    }
    counts = [
        count_if(col("kind") == kind).alias(f"{kind}_rows")
        for kind in ("staged", "loaded", "missing")
    ]
    per_file = union_with_label("kind", dfs_by_kind).groupBy("file_path").agg(*counts)
    return per_file.withColumn("reconciled", col("staged_rows") == col("loaded_rows"))


def assert_load_reconciled(
    loader: Loader, stage: Stage, latest_load: LoadResult
) -> None:
    """Raise unless the latest load's staged count equals its appended plus rejected counts."""
    if not latest_load.files:
        return
    staged = loader.file_format.read(stage, latest_load.files).count()
    appended = loader.target.read_added([loader.target.version().number]).count()
    rejected = loader.log.rejects(latest_load.load_id).count()
    if staged != appended + rejected:
        raise CheckFailed(
            f"{staged} records staged, but {appended} appended, {rejected} rejected"
        )


def split_rejects(
    rejects: DataFrame, file_format: DelimitedFormat, names: Sequence[str]
) -> DataFrame:
    """Parse stored rejects into field_count and named string columns for correction."""
    record = col("record")
    parsed_df = rejects.withColumn("record", file_format.parse(col("rejected_record")))
    return parsed_df.select(
        "file_path",
        "line_no",
        size(record).alias("field_count"),
        *_extract_named_fields(record, names),
    )


def _extract_named_fields(record: Column, names: Sequence[str]) -> list[Column]:
    return [get(record, index).alias(name) for index, name in enumerate(names)]
