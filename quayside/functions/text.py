"""String matching, splitting and cleaning."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, replace, split, translate, when


def escape_regex(text: str) -> str:
    """Escape regex metacharacters so that ``text`` is matched literally."""
    return re.sub(r"([\\.\[\]{}()*+?^$|&-])", r"\\\1", text)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; ``rlike`` alone also accepts a partial match."""
    return text.rlike(rf"\A(?:{pattern})\z")


def tokens(text: Column, separator: str = ",") -> Column:
    """Split on ``separator`` and drop empty tokens, without trimming. Null input returns null."""
    return array_remove(split(text, escape_regex(separator)), "")


def without(text: Column, *substrings: str) -> Column:
    """Remove every occurrence of each substring, in the order given."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only; ``upper`` also converts accented letters and expands some."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
