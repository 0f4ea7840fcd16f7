"""Helper for reusing an expensive subexpression within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once per row.

    Spark does not eliminate subexpressions common to the condition and the branches of a CASE.
    """
    return get(transform(array(value), func), 0)
