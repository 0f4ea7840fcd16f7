"""Extract metadata from source file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index


def file_name(path: Column) -> Column:
    """Return the last component of the path."""
    return substring_index(path, "/", -1)


def delivery_day(path: Column) -> Column:
    """Return the date of the path's ``dt=YYYYMMDD`` partition, or null if missing or invalid."""
    digits = regexp_extract(path, "(?:^|/)dt=((?!0000)[0-9]{8})/", 1)
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def strip_compression_suffix(path: Column) -> Column:
    """Remove a trailing ``.gz`` extension from the path."""
    return regexp_replace(path, r"\.gz\z", "")
