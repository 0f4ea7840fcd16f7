"""Load delimited files that contain multiple record layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.functions import col, size, when

from quayside.frames import cached
from quayside.sources.formats import DelimitedFormat
from quayside.sources.stage import FileSizes, Stage
from quayside.tables.table import Table


def split_by_field_count(
    stage: Stage,
    files: FileSizes,
    file_format: DelimitedFormat,
    targets: Mapping[Table, Sequence[str]],
    rejects: Table,
    batch: str | None = None,
) -> None:
    """Append each record to the target whose column count matches its field count.

    ``targets`` maps each table to its string columns. Unmatched records go to ``rejects`` as raw
    lines. All rows keep file_path and line_no. An interrupted named ``batch`` is safe to retry.
    """
    column_counts = [len(names) for names in targets.values()]
    if len(set(column_counts)) != len(column_counts):
        raise ValueError("layouts with the same number of fields cannot be told apart")
    field_count = size("record")
    records = file_format.read(stage, files)
    unmatched_line = when(~field_count.isin(*column_counts), col("line"))
    with cached(
        records.withColumn("rejected_record", unmatched_line).drop("line")
    ) as records:
        for target, names in targets.items():
            fields = [
                f"record[{index}] AS `{name}`" for index, name in enumerate(names)
            ]
            matched_df = records.where(field_count == len(names))
            target.append(
                matched_df.selectExpr("file_path", "line_no", *fields), batch=batch
            )
        unmatched_df = records.where("rejected_record IS NOT NULL").select(
            "file_path", "line_no", field_count.alias("field_count"), "rejected_record"
        )
        rejects.append(unmatched_df, batch=batch)
