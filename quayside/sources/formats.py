"""Reusable file formats that define how a line of text is parsed into a record.

Formats are immutable; use ``with_options`` to create a copy with per-call overrides.
"""

from __future__ import annotations

import dataclasses
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    transform,
    when,
)

from quayside.functions import json_values, parsing
from quayside.functions.text import escape_regex, is_full_match
from quayside.functions.xml_values import parse_xml
from quayside.sources.multiline import (
    BETWEEN,
    ENCLOSED,
    ESCAPED,
    assemble_multiline_records,
)
from quayside.sources.stage import WHOLE_FILE_SEPARATOR, FileSizes, Stage


@dataclass(frozen=True, kw_only=True)
class FileFormat(ABC):
    """Base format with one record per line. Skips empty lines and the first ``header_lines``."""

    header_lines: int = 0
    line_end: str | None = None

    def with_options(self, **options) -> Self:
        return dataclasses.replace(self, **options)

    @property
    def joins_lines(self) -> bool:
        """Whether records can span lines, which requires numbering the lines before parsing."""
        return False

    def lines(self, stage: Stage, files: FileSizes) -> DataFrame:
        """Return file_path, line_no and the raw line for every record, header and empty line."""
        return stage.lines(files, self.line_end)

    def with_records(self, lines_df: DataFrame) -> DataFrame:
        """Parse the ``line`` column into a new ``record`` column."""
        return lines_df.withColumn("record", self.parse(col("line")))

    def read(self, stage: Stage, files: FileSizes) -> DataFrame:
        """Read staged files in place as file_path, line_no, line and the parsed ``record``."""
        is_record = (col("line_no") > self.header_lines) & (col("line") != "")
        return self.with_records(self.lines(stage, files).where(is_record))

    @abstractmethod
    def parse(self, line: Column) -> Column:
        """Return the parsed record, or null if the line is malformed."""

    @abstractmethod
    def value(self, record: Column, source: int | str) -> Column:
        """Extract a raw field value from a parsed record, or null if the field is missing."""

    def as_text(self, value: Column) -> Column:
        return value

    @property
    def expectation(self) -> str:
        """Description of the expected input, used in error messages for malformed lines."""
        return "a record"


@dataclass(frozen=True, kw_only=True)
class DelimitedFormat(FileFormat):
    """Text with a single-character delimiter. Records are arrays and sources are 1-based indexes.

    ``enclosure`` is the quote character. Inside a quoted field, the delimiter is literal and a
    doubled quote represents a single one. A quoted field is never null, so ``""`` and ``"NULL"``
    remain strings. Lines are tokenized with a regex because Spark's CSV parser exposes neither
    that distinction nor a record's field count.

    Attributes:
        escape: Character that makes the next character literal, in quoted or unquoted fields.
        trim: Strip unescaped leading and trailing spaces and tabs from each field.
        multiline: Allow quoted or escaped line breaks within fields. This requires a shuffle.
            A quote is only recognized at the start of a field, so ``5" nail`` is unquoted text.
        date_format, timestamp_format: The patterns used by :meth:`date` and :meth:`timestamp`.
    """

    delimiter: str = ","
    enclosure: str | None = '"'
    escape: str | None = None
    null_tokens: tuple[str, ...] = ("", "NULL", "null")
    trim: bool = False
    multiline: bool = False
    date_format: str = "yyyy-MM-dd"
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss"

    def __post_init__(self):
        chars = [
            char
            for char in (self.delimiter, self.enclosure, self.escape)
            if char is not None
        ]
        if any(len(char) != 1 for char in chars) or len(set(chars)) != len(chars):
            raise ValueError(
                "delimiter, enclosure and escape must be different single characters"
            )

    @property
    def joins_lines(self) -> bool:
        return self.multiline

    @property
    def expectation(self) -> str:
        return "part of a record whose fields are all closed"

    def lines(self, stage: Stage, files: FileSizes) -> DataFrame:
        lines_df = super().lines(stage, files)
        if not self.multiline:
            return lines_df
        # Simulate each start state with a prefix, so a continuation line parses as if it had
        # opened the field itself.
        prefixes = ("", self.enclosure or "", (self.escape or "") * 2)
        end_states = [
            self._end_state(concat(lit(prefix), "line")) for prefix in prefixes
        ]
        return assemble_multiline_records(lines_df, end_states, self.line_end or "\n")

    def with_records(self, lines_df: DataFrame) -> DataFrame:
        if not self.multiline:
            return super().with_records(lines_df)
        record = when(~col("unclosed"), self.parse(col("line")))
        return lines_df.withColumn("record", record).drop("unclosed")

    def parse(self, line: Column) -> Column:
        tokens = self._tokens(line)
        if self.trim:
            tokens = transform(tokens, self._trimmed)
        return transform(tokens, self._decode)

    def value(self, record: Column, source: int | str) -> Column:
        return get(record, int(source) - 1)

    def date(self, text: Column) -> Column:
        return parsing.parse_formatted_timestamp(text, self.date_format).cast("date")

    def timestamp(self, text: Column) -> Column:
        return parsing.parse_formatted_timestamp(text, self.timestamp_format)

    @property
    def _padding(self) -> str:
        return "[" + " \t".replace(self.delimiter, "") + "]*+" if self.trim else ""

    def _end_state(self, text: Column) -> Column:
        """Return the parser state at the end of ``text``, assuming it starts a new record."""
        delimiter = escape_regex(self.delimiter)
        state = when(col("line_no") <= self.header_lines, BETWEEN)
        if self.enclosure is not None:
            quote = escape_regex(self.enclosure)
            pad = self._padding
            unclosed = quote + self._text_up_to(quote)
            closed = f"{pad}(?:{unclosed}{quote})*+"
            field = f"{closed}(?!{quote}){self._text_up_to(delimiter)}{delimiter}"
            # Append a newline in place of the stripped line terminator, which may be escaped.
            terminated = concat(text, lit("\n"))
            state = state.when(
                is_full_match(terminated, f"(?s)(?:{field})*+{closed}{unclosed}"),
                ENCLOSED,
            )
        if self.escape is not None:
            trailing_escapes = F.length(text) - F.length(rtrim(text, lit(self.escape)))
            state = state.when(trailing_escapes % 2 == 1, ESCAPED)
        return state.otherwise(BETWEEN)

    def _tokens(self, line: Column) -> Column:
        delimiter = escape_regex(self.delimiter)
        split_tokens = split(line, delimiter)
        has_special = [
            line.contains(char)
            for char in (self.enclosure, self.escape)
            if char is not None
        ]
        if not has_special:
            return split_tokens
        field = self._text_up_to(delimiter)
        if self.enclosure is not None:
            quote = escape_regex(self.enclosure)
            pad = self._padding
            field = f"{pad}(?:{quote}{self._text_up_to(quote)}{quote})++{pad}|{field}"
        terminated = concat(line, lit(self.delimiter))
        regex_tokens = regexp_extract_all(terminated, lit(f"(?s)({field}){delimiter}"))
        return when(reduce(or_, has_special), regex_tokens).otherwise(split_tokens)

    def _trimmed(self, token: Column) -> Column:
        if self.escape is None:
            return btrim(token, lit(" \t"))
        escape = escape_regex(self.escape)
        content_pattern = rf"(?:[ \t]*+(?:[^ \t{escape}]++|{escape}.?+))*+"
        return regexp_extract(token, rf"(?s)\A[ \t]*+({content_pattern})", 1)

    def _text_up_to(self, terminator: str) -> str:
        # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
        if self.escape is None:
            return f"[^{terminator}]*+"
        escape = escape_regex(self.escape)
        return rf"(?:[^{terminator}{escape}]++|{escape}(?:.(?!\z))?+)*+"

    def _decode(self, token: Column) -> Column:
        value = when(token.isin(*self.null_tokens), None)
        if self.enclosure is not None:
            quote, length = self.enclosure, F.length(token)
            is_quoted = token.startswith(quote) & token.endswith(quote) & (length > 1)
            unquoted = substring(token, 2, length - 2)
            value = value.when(is_quoted, self._unescape(unquoted, quote))
        return value.otherwise(self._unescape(token))

    def _unescape(self, text: Column, quote: str = "") -> Column:
        if self.escape is not None:
            return regexp_replace(
                text, f"(?s)[{escape_regex(self.escape + quote)}](.)", "$1"
            )
        return replace(text, lit(quote * 2), lit(quote)) if quote else text


@dataclass(frozen=True, kw_only=True)
class JsonFormat(FileFormat):
    """One JSON object per line. Records are variants and sources are JSON paths like ``$.a.b``.

    With ``outer_arrays``, a line may also be an array of documents.
    """

    outer_arrays: bool = False

    def with_records(self, lines_df: DataFrame) -> DataFrame:
        json_values.allow_duplicate_keys(lines_df.sparkSession)
        return super().with_records(lines_df)

    def parse(self, line: Column) -> Column:
        return json_values.parse_document(line, allow_arrays=self.outer_arrays)

    def value(self, record: Column, source: int | str) -> Column:
        return json_values.get_value(record, str(source))

    def as_text(self, value: Column) -> Column:
        return json_values.text(value)

    @property
    def expectation(self) -> str:
        return "a JSON object or array" if self.outer_arrays else "a JSON object"


@dataclass(frozen=True, kw_only=True)
class JsonFileFormat(JsonFormat):
    """One JSON object or array per file. The record is an array of the file's objects."""

    line_end: str | None = WHOLE_FILE_SEPARATOR
    outer_arrays: bool = True

    def parse(self, line: Column) -> Column:
        return json_values.parse_objects(line)

    def value(self, record: Column, source: int | str) -> Column:
        return record

    def as_text(self, value: Column) -> Column:
        return value


@dataclass(frozen=True, kw_only=True)
class XmlFormat(FileFormat):
    """One XML document per line. ``schema`` defines the root's children; sources are their names."""

    schema: str

    def parse(self, line: Column) -> Column:
        return parse_xml(line, self.schema)

    def value(self, record: Column, source: int | str) -> Column:
        return record[source]

    @property
    def expectation(self) -> str:
        return "well-formed XML"


CSV = DelimitedFormat()
CSV_WITH_HEADER = DelimitedFormat(header_lines=1)
JSON_LINES = JsonFormat()

# Database exports in which every semicolon is a delimiter and quotes are literal text.
SEMICOLON_EXPORT = DelimitedFormat(
    header_lines=1,
    delimiter=";",
    enclosure=None,
    null_tokens=("", "NULL", "null", '"null"'),
)
