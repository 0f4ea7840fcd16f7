"""Strict string parsers. Each returns null for invalid input.

Spark's casts are too lenient for ingestion: they accept ``' 7 '``, ``'1e3'`` or the date ``'2024'``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    try_to_timestamp,
    unix_seconds,
    when,
)

from quayside.functions.text import empty_to_null, escape_regex, is_full_match
from quayside.functions.times import from_epoch

_YEAR_PATTERN = "(?!0000)[0-9]{4}"

# JavaScript Date.toString() format: Tue Feb 06 2024 14:03:22 GMT-0330 (zone name).
_TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_BROWSER_TIMESTAMP_PATTERN = (
    rf"(?s)\A\S+ ([A-Z][a-z]{{2}} [0-9]{{2}} {_YEAR_PATTERN} {_TIME_OF_DAY_PATTERN} GMT[+-][0-9]{{2}}[0-5][0-9])"
    r"(?: \(.*\))?\z"
)

# Maps each datetime pattern field to its regex and the default used when a pattern omits it.
_TIME_FIELDS = {
    "yyyy": (_YEAR_PATTERN, "1970"),
    "MM": ("[0-9]{2}", "01"),
    "dd": ("[0-9]{2}", "01"),
    "HH": ("[01][0-9]|2[0-3]", "00"),
    "mm": ("[0-5][0-9]", "00"),
    "ss": ("[0-5][0-9]", "00"),
}

# Inclusive bounds of the years 1 to 9999, in Unix epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return when(is_full_match(text, "-?[0-9]+"), text.try_cast("bigint"))


def number(text: Column, data_type: str = "double") -> Column:
    """Parse digits with an optional minus sign and fraction. Decimals round half away from zero."""
    return when(is_full_match(text, r"-?[0-9]+(?:\.[0-9]+)?"), text.try_cast(data_type))


def boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return when(is_full_match(text, "(?i)true|false"), text.try_cast("boolean"))


def iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(
        is_full_match(text, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def calendar_date(text: Column) -> Column:
    """Parse a valid date in M/d/yyyy or yyyy-MM-dd format."""
    us_date_regex = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})"
    us_date = regexp_replace(text, us_date_regex, "$3-$1-$2").try_cast("date")
    return when(is_full_match(text, us_date_regex), us_date).otherwise(iso_date(text))


def parse_formatted_timestamp(text: Column, pattern: str) -> Column:
    """Parse a valid ``timestamp_ntz`` that exactly matches a pattern like dd/MM/yyyy HH:mm:ss."""
    parts = re.split(f"({'|'.join(_TIME_FIELDS)})", pattern)
    if re.search("[A-SU-Za-z]", "".join(parts[::2])):
        raise ValueError(
            f"{pattern} may use only T and the fields {', '.join(_TIME_FIELDS)}"
        )
    regex = "".join(
        (
            f"(?<{part}>{_TIME_FIELDS[part][0]})"
            if part in _TIME_FIELDS
            else escape_regex(part)
        )
        for part in parts
    )
    fields = (
        f"${{{name}}}" if name in parts else default
        for name, (_, default) in _TIME_FIELDS.items()
    )
    iso_text = regexp_replace(text, regex, "{}-{}-{} {}:{}:{}".format(*fields))
    return when(is_full_match(text, regex), iso_text.try_cast("timestamp_ntz"))


def epoch_seconds(text: Column) -> Column:
    """Parse integer Unix epoch seconds as a UTC timestamp within the years 1 to 9999."""
    seconds = whole_number(text)
    return when(seconds.between(_FIRST_SECOND, _LAST_SECOND), from_epoch(seconds))


def browser_time(text: Column) -> Column:
    """Parse a JavaScript date string as a UTC timestamp, ignoring the weekday and zone name."""
    timestamp_text = regexp_extract(text, _BROWSER_TIMESTAMP_PATTERN, 1)
    instant = try_to_timestamp(
        empty_to_null(timestamp_text), lit("MMM dd yyyy HH:mm:ss 'GMT'Z")
    )
    return from_epoch(unix_seconds(instant))


def browser_offset(text: Column) -> Column:
    """Extract the UTC offset from a JavaScript date string, in signed minutes."""
    offset = substring(
        regexp_extract(text, _BROWSER_TIMESTAMP_PATTERN, 1), -5, 5
    ).try_cast("int")
    return (offset / 100).cast("int") * 60 + offset % 100


def number_matrix(text: Column) -> Column:
    """Parse a JSON array of numeric arrays, rejecting nulls, strings and trailing content."""
    regex = r"\s*\[(?:[\s,]*+\[[-+0-9.eE,\s]*+\])*+\s*\]\s*"
    return when(is_full_match(text, regex), from_json(text, "array<array<double>>"))
