"""Detect columns containing salaries, birth dates, countries and coordinates.

These values look like any other number, date or string, so a category requires both a keyword in
the column name and values that pass validation. Columns without a keyword are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, isnan, lit, struct
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quayside.frames import column
from quayside.functions import parsing
from quayside.functions.text import is_full_match
from quayside.governance.classification import (
    QUASI_IDENTIFIER,
    SENSITIVE,
    Category,
    suggest_categories,
)

MIN_BIRTH_DATE = date(1900, 1, 1)


@dataclass(frozen=True)
class ColumnNameCategory(Category):
    """Match ``words`` to a column name's underscore-separated tokens; ``fits`` validates values."""

    words: Collection[str]
    fits: Callable[[StructField], Column]

    def is_named_by(self, field: StructField) -> bool:
        return not set(self.words).isdisjoint(field.name.lower().split("_"))


def build_column_name_categories(today: date) -> list[ColumnNameCategory]:
    def is_salary(field: StructField) -> Column:
        return (_as_number(field) > 0) & ~isnan(_as_number(field))

    def is_birth_date(field: StructField) -> Column:
        return _as_date(field).between(MIN_BIRTH_DATE, today)

    def is_country(field: StructField) -> Column:
        return is_full_match(_as_string(field), "[^0-9]++")

    def make_range_check(max_degrees: int) -> Callable[[StructField], Column]:
        return lambda field: _as_number(field).between(-max_degrees, max_degrees)

    return [
        ColumnNameCategory("SALARY", SENSITIVE, ["salary"], is_salary),
        ColumnNameCategory("DATE_OF_BIRTH", QUASI_IDENTIFIER, ["birth"], is_birth_date),
        ColumnNameCategory("COUNTRY", QUASI_IDENTIFIER, ["country"], is_country),
        ColumnNameCategory(
            "LATITUDE", QUASI_IDENTIFIER, ["lat", "latitude"], make_range_check(90)
        ),
        ColumnNameCategory(
            "LONGITUDE", QUASI_IDENTIFIER, ["lon", "longitude"], make_range_check(180)
        ),
    ]


def scan_columns(df: DataFrame, categories: Sequence[ColumnNameCategory]) -> DataFrame:
    """Classify every column in one aggregation. See :func:`suggest_categories` for the output."""

    def count_matches(field: StructField) -> Column:
        candidates = [
            category for category in categories if category.is_named_by(field)
        ]
        return struct(
            lit(field.name).alias("column_name"),
            count(column(field.name) if candidates else lit(None)).alias(
                "filled_count"
            ),
            *(
                count_if(
                    category.fits(field) if category in candidates else lit(False)
                ).alias(category.name)
                for category in categories
            ),
        )

    counts_df = df.agg(array(*map(count_matches, df.schema)).alias("columns"))
    return suggest_categories(counts_df.select(inline("columns")), categories)


def _as_string(field: StructField) -> Column:
    return column(field.name).cast("string")


def _as_number(field: StructField) -> Column:
    is_numeric = isinstance(field.dataType, NumericType)
    return column(field.name) if is_numeric else parsing.number(_as_string(field))


def _as_date(field: StructField) -> Column:
    is_temporal = isinstance(
        field.dataType, DateType | TimestampType | TimestampNTZType
    )
    return (
        column(field.name).cast("date")
        if is_temporal
        else parsing.calendar_date(_as_string(field))
    )
