"""Row hashing for change detection and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json

from quayside.frames import column

# Without these formats, Spark's JSON and CSV writers truncate timestamps to milliseconds.
EXACT_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hex digest that depends only on the values of ``columns``.

    Values are hashed as JSON keyed by position. This distinguishes null from an empty string, nulls
    in different columns, and ("ab", "c") from ("a", "bc"). Spark's ``hash`` functions skip nulls.
    """
    values = struct(
        *(column(name).alias(str(index)) for index, name in enumerate(columns))
    )
    return sha2(to_json(values, EXACT_TIME_OPTIONS), 256)
