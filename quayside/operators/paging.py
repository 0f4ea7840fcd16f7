"""Stable pagination: number all pages at once, or fetch one page by offset or keyset cursor.

Pages are ordered by the given columns, ascending with nulls last. They are stable if those columns
are unique or are the only columns returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_first, expr, lit, row_number
from pyspark.sql.types import TimestampNTZType

from quayside.functions.times import utc_literal
from quayside.operators.ordering import OrderedRows, ascending

# Pages within this many rows use a top-k query that ends in one task. Deeper pages number all rows.
MAX_TOP_K_ROWS = 100_000


def paginate(rows: DataFrame, order_by: Sequence[str], page_size: int) -> DataFrame:
    """Prepend 1-based row_no and page_no columns."""
    numbered_df = OrderedRows.by(rows, order_by).with_row_number("row_no").rows()
    page_no = expr(f"(row_no - 1) div {page_size:d} + 1")
    return numbered_df.select("row_no", page_no.alias("page_no"), *rows.columns)


def get_page_by_offset(
    rows: DataFrame, order_by: Sequence[str], offset: int, page_size: int
) -> DataFrame:
    """Return the page after the first ``offset`` rows, with each row's row_no."""
    if offset + page_size <= MAX_TOP_K_ROWS:
        sort_keys = ascending(order_by)
        row_no = row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
        numbered_df = (
            rows.orderBy(*sort_keys)
            .limit(offset + page_size)
            .withColumn("row_no", row_no)
        )
    else:
        numbered_df = OrderedRows.by(rows, order_by).with_row_number("row_no").rows()
    is_on_page = col("row_no").between(offset + 1, offset + page_size)
    return numbered_df.where(is_on_page).select("row_no", *rows.columns)


@dataclass(frozen=True)
class Cursor:
    """A keyset cursor: the next page starts at ``key``, skipping ``seen`` rows with that key.

    ``key`` holds values for the leading sort columns; an initial cursor often has only a timestamp.
    """

    key: tuple = ()
    seen: int = 0


def get_page_by_cursor(
    rows: DataFrame, order_by: Sequence[str], cursor: Cursor, page_size: int
) -> DataFrame:
    """Return the page at ``cursor``, with row_no from 1. The cost does not grow with page depth."""
    page_df = get_page_by_offset(
        rows.where(_build_keyset_predicate(rows, order_by, cursor)),
        order_by,
        cursor.seen,
        page_size,
    )
    return page_df.withColumn("row_no", col("row_no") - cursor.seen)


def get_next_cursor(
    page_df: DataFrame, order_by: Sequence[str], cursor: Cursor
) -> Cursor | None:
    """Return the cursor after the page fetched at ``cursor``, or ``None`` if the page is empty.

    Rows that tie with the page's last row are neither skipped nor repeated.
    """
    last_group = (
        page_df.groupBy(*order_by)
        .count()
        .orderBy(*map(desc_nulls_first, order_by))
        .first()
    )
    if last_group is None:
        return None
    *last_key, tie_count = last_group
    return Cursor(
        tuple(last_key),
        tie_count + (cursor.seen if tuple(last_key) == cursor.key else 0),
    )


def _build_keyset_predicate(
    rows: DataFrame, order_by: Sequence[str], cursor: Cursor
) -> Column:
    predicate = lit(True)
    for name, value in reversed(list(zip(order_by, cursor.key))):
        sort_column = col(name)
        if value is None:
            predicate = sort_column.isNull() & predicate
            continue
        is_timestamp_ntz = (
            isinstance(value, datetime)
            and rows.schema[name].dataType == TimestampNTZType()
        )
        lower_bound = utc_literal(value) if is_timestamp_ntz else lit(value)
        predicate = (
            (sort_column > lower_bound)
            | sort_column.isNull()
            | ((sort_column == lower_bound) & predicate)
        )
    return predicate
