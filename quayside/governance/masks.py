"""Composable column masks that map a stored value to the value a restricted role sees."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, expr, lit, substring, when

from quayside.functions.text import escape_regex

Mask = Callable[[Column], Column]


def constant(replacement: object) -> Mask:
    """Replace every value, including null, with a constant. The source column is never read."""
    return lambda value: lit(replacement)


NULL_MASK = constant(None)


def prefix(length: int, padding: str = "") -> Mask:
    """Keep the first ``length`` characters and append ``padding``. Nulls are preserved."""
    return lambda value: concat(substring(value, 1, length), lit(padding))


def for_values(*rules: tuple[Collection[object], Mask]) -> Mask:
    """Apply the mask of the first rule that lists the value, leaving other values unchanged."""

    def apply_mask(value: Column) -> Column:
        result = value
        for match_values, mask in reversed(rules):
            result = when(value.isin(*match_values), mask(value)).otherwise(result)
        return result

    return apply_mask


def for_prefixes(prefixes: Collection[str], mask: Mask) -> Mask:
    """Apply ``mask`` to values that start with any of the prefixes."""
    pattern = (
        "|".join(rf"\A{escape_regex(value_prefix)}" for value_prefix in prefixes)
        or "(?!)"
    )
    return lambda value: when(value.rlike(pattern), mask(value)).otherwise(value)


def where(condition: Column | str, mask: Mask) -> Mask:
    """Apply ``mask`` to rows matching ``condition``, which is evaluated on unmasked columns."""

    def apply_mask(value: Column) -> Column:
        predicate = expr(condition) if isinstance(condition, str) else condition
        return when(predicate, mask(value)).otherwise(value)

    return apply_mask


def sql_function(name: str, *arguments: Column | str) -> Mask:
    """Call a named SQL function on the value, passing unmasked columns as extra arguments."""
    return lambda value: call_function(name, value, *arguments)
