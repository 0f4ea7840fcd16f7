"""Exact sums and division for monetary amounts and rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

WIDE_INTEGER_TYPE = "decimal(38,0)"


def exact_sum(value: Column) -> Column:
    """Sum integers as decimals to avoid 64-bit overflow."""
    return F.sum(value.cast(WIDE_INTEGER_TYPE))


def divide_rounded(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers to ``decimal(18,2)``, rounding half away from zero; null on division by 0.

    Decimal division would round at its own scale first, so 0.0049999996 would end up as 0.01.
    Truncating the exact quotient to three decimal places avoids this double rounding.
    """
    divisor = lit(denominator).cast(WIDE_INTEGER_TYPE)
    thousandths = call_function(
        "div", numerator.cast(WIDE_INTEGER_TYPE) * 1000, when(divisor != 0, divisor)
    )
    return F.round(thousandths * lit(Decimal("0.001")), 2).cast("decimal(18,2)")
