"""Arithmetic on ``timestamp_ntz`` values that represent UTC.

Spark's epoch and truncation functions first convert to the session time zone. These functions do
not, so their results are independent of that setting.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, month, year

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_MICROSECONDS_PER_UNIT = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def utc_now() -> datetime:
    """Return the current UTC time as a naive ``datetime``."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_literal(timestamp: datetime) -> Column:
    """Return a naive ``datetime`` as a literal; ``F.lit`` would treat it as system local time."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def from_epoch(count: Column, unit: str = "second") -> Column:
    """Return the timestamp ``count`` units after the Unix epoch."""
    return (
        expr(_EPOCH)
        + expr(f"INTERVAL {_MICROSECONDS_PER_UNIT[unit]} MICROSECOND") * count
    )


def to_epoch(timestamp: Column, unit: str = "second") -> Column:
    """Return the number of units since the Unix epoch, rounded toward negative infinity."""
    if unit in _MONTHS_PER_UNIT:
        return floor(
            ((year(timestamp) - 1970) * 12 + month(timestamp) - 1)
            / _MONTHS_PER_UNIT[unit]
        )
    microseconds = (timestamp - expr(_EPOCH)).cast("decimal(18,6)") * 1_000_000
    return floor(
        microseconds.cast("decimal(19,0)") / _MICROSECONDS_PER_UNIT[unit]
    ).cast("bigint")


def count_unit_boundaries(unit: str, start: Column, end: Column) -> Column:
    """Count the unit boundaries crossed: 10:00:59 to 10:01:00 is one minute."""
    return to_epoch(end, unit) - to_epoch(start, unit)
