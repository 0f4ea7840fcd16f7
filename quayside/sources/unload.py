"""Export tables to files and read them back losslessly."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, octet_length, replace, struct, to_json
from pyspark.sql.types import StructType

from quayside.frames import column, get_string_columns
from quayside.functions.fingerprint import EXACT_TIME_OPTIONS
from quayside.tables.filesystem import FileSystem, DeleteCallback

# Strings in CSV backups are escaped so that each record is one line and no value collides with the
# null marker \N. Backslashes are encoded in octal to keep the escape sequences unambiguous.
_CSV_ESCAPES = (("\\", r"\134"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\000"))
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPED_CSV_OPTIONS = {"nullValue": r"\N", "quoteAll": True}
_STANDARD_CSV_READ_OPTIONS = {
    "multiLine": True,
    "lineSep": "\n",
    # A null marker that never occurs in the data lets Spark distinguish nulls from empty strings.
    "nullValue": uuid4().hex,
    # The default is the NUL character, which would then be dropped from string values.
    "charToEscapeQuoteEscaping": '"',
}


@dataclass(frozen=True)
class ExportFormat:
    """A Spark data source (csv, json, parquet, orc, or avro if installed) and its options.

    CSV follows RFC 4180 with an optional ``header``: null is an empty field and an empty string is
    a quoted empty field. ``escaped`` CSV is a backup format meant only for :func:`read_export`.
    ``keep_nulls`` writes null JSON fields, which are omitted by default.
    """

    source: str
    compression: str
    header: bool = False
    escaped: bool = False
    keep_nulls: bool = False

    def options(self) -> dict[str, object]:
        if self.source == "csv":
            escape_options = _ESCAPED_CSV_OPTIONS if self.escaped else {}
            return {
                **EXACT_TIME_OPTIONS,
                **_CSV_OPTIONS,
                **escape_options,
                "header": self.header,
            }
        if self.source == "json":
            return {**EXACT_TIME_OPTIONS, "ignoreNullFields": not self.keep_nulls}
        return {}

    def reading_options(self) -> dict[str, object]:
        if self.source == "csv" and not self.escaped:
            return self.options() | _STANDARD_CSV_READ_OPTIONS
        return self.options()


GZIP_CSV = ExportFormat("csv", "gzip")
BACKUP_CSV = ExportFormat("csv", "gzip", escaped=True)
GZIP_JSON = ExportFormat("json", "gzip")
PARQUET = ExportFormat("parquet", "snappy")
ORC = ExportFormat("orc", "snappy")


def unload(
    rows: DataFrame,
    folder: str,
    export_format: ExportFormat = GZIP_CSV,
    *,
    max_rows_per_file: int | None = None,
    single_file: bool = False,
    overwrite: DeleteCallback | None = None,
) -> None:
    """Export ``rows`` to files in a new folder.

    Raises ``FileExistsError`` if the folder exists, unless ``overwrite`` provides a callback to
    delete it. The callback runs only after the new export is fully written to a temporary sibling
    folder, since ``rows`` may read from the old export. ``single_file`` writes everything in one
    task, so it only suits small exports. To limit file size in bytes, see
    :func:`estimate_rows_per_file`.
    """
    if single_file and max_rows_per_file:
        raise ValueError("a single file cannot also have a size limit")
    fs = FileSystem(rows.sparkSession, folder)
    folder_exists = fs.exists(folder)
    if folder_exists and overwrite is None:
        raise FileExistsError(f"{folder} already holds an export")
    if export_format.escaped:
        rows = _replace_in_string_columns(rows, _CSV_ESCAPES)
    if single_file:
        rows = rows.repartition(1)
    write_path = f"{folder.rstrip('/')}.new-{uuid4().hex}" if folder_exists else folder
    rows.write.save(
        write_path,
        format=export_format.source,
        compression=export_format.compression,
        maxRecordsPerFile=max_rows_per_file or 0,
        **export_format.options(),
    )
    if folder_exists:
        overwrite(folder)
        fs.rename(write_path, folder)


def estimate_rows_per_file(rows: DataFrame, target_file_bytes: int) -> int:
    """Estimate the ``max_rows_per_file`` for a target uncompressed file size."""
    (avg_row_bytes,) = rows.agg(avg(octet_length(to_json(struct("*"))) + 1)).first()
    return max(1, int(target_file_bytes / (avg_row_bytes or 1)))


def read_export(
    spark: SparkSession,
    folder: str,
    export_format: ExportFormat,
    schema: StructType | str,
) -> DataFrame:
    """Read all exports under ``folder``, matching columns by position for CSV, otherwise by name."""
    rows = spark.read.load(
        folder,
        format=export_format.source,
        schema=schema,
        recursiveFileLookup=True,
        mode="FAILFAST",
        **export_format.reading_options(),
    )
    if export_format.escaped:
        return _replace_in_string_columns(
            rows, [pair[::-1] for pair in reversed(_CSV_ESCAPES)]
        )
    return rows


def _replace_in_string_columns(
    rows: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    literals = [(lit(old), lit(new)) for old, new in replacements]

    def apply_replacements(text: Column) -> Column:
        for old, new in literals:
            text = replace(text, old, new)
        return text

    return rows.withColumns(
        {name: apply_replacements(column(name)) for name in get_string_columns(rows)}
    )
