"""Field mappings and validation rules for converting file records to typed table rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    isnull,
    length,
    lit,
    size,
    struct,
    substring,
    when,
)

from quayside.functions.paths import delivery_day
from quayside.operators.ordering import range_partition_and_sort
from quayside.sources.formats import FileFormat

Conversion = Callable[[Column], Column]

# Error categories in priority order. A record with multiple errors reports only the first.
PARSING = "parsing"
CONVERSION = "conversion"
MISSING = "missing"
TOO_LONG = "too_long"

# Columns added by :meth:`Layout.check`.
LINE = "_line"
IS_RECORD = "_is_record"
ERROR = "_error"

_SOURCE_COLUMNS = ("file_path", "line_no")
_CORRUPT_RECORD_COLUMN = "_malformed"


@dataclass(frozen=True)
class Field:
    """The specification of one target table column.

    The raw value is read from ``source`` (by default the field's position) and passed through
    ``clean`` and then ``convert``; without a conversion it is loaded as a string. If a non-null
    value converts to null, the record is rejected unless the field is ``lenient``.
    """

    name: str
    convert: Conversion | None = None
    _: KW_ONLY
    source: int | str | None = None
    clean: Conversion | None = None
    lenient: bool = False
    required: bool = False
    max_length: int | None = None


def text_fields(*names: str, **options) -> list[Field]:
    """Return string fields that share the same options."""
    return [Field(name, **options) for name in names]


def with_delivery_day(
    name: str, data_type: str = "date"
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the delivery date from each row's ``dt=`` partition."""
    return lambda df: df.withColumn(
        name, delivery_day(col("file_path")).cast(data_type)
    )


@dataclass(frozen=True)
class Layout:
    """A record's field specifications and record-level load options.

    Attributes:
        exact_field_count: Reject delimited records with too few or too many fields, instead of
            padding with nulls or ignoring the extra fields.
        truncate: Truncate strings to ``max_length`` instead of rejecting the record.
        defaults: SQL expressions for target columns that are absent from the files.
        cluster_by: Columns used to sort a load's rows across and within its output files.
        transform: A final transform of the valid rows. Its input includes file_path and line_no.
        keep_source: Store file_path and line_no with each row.
    """

    fields: Sequence[Field]
    _: KW_ONLY
    exact_field_count: bool = False
    truncate: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)
    cluster_by: Sequence[str] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None
    keep_source: bool = False

    def check(self, lines: DataFrame, file_format: FileFormat) -> DataFrame:
        """Parse, convert and validate lines in one pass, keeping all lines and position columns.

        Adds the typed fields, ``LINE``, ``IS_RECORD`` and ``ERROR`` (null, or a struct of category,
        column_name and message). Apply :func:`mask_header_lines` once the lines are numbered.
        """
        position_cols = lines.drop("line", "unclosed").columns
        record = col("record")
        metadata_cols = [*position_cols, LINE, IS_RECORD]
        raw_df = file_format.with_records(lines).select(
            *position_cols,
            col("line").alias(LINE),
            (col("line") != "").alias(IS_RECORD),
            self._malformed(record, file_format).alias(_CORRUPT_RECORD_COLUMN),
            *self._raw_values(record, file_format),
        )
        typed_df = raw_df.withColumns(
            {
                spec.name: (spec.convert or file_format.as_text)(
                    col(_raw_column_name(spec))
                )
                for spec in self.fields
            }
        )
        error = when(col(IS_RECORD), coalesce(*self._errors()))
        return typed_df.select(
            *metadata_cols, *(spec.name for spec in self.fields), error.alias(ERROR)
        )

    def good_rows(self, parsed_df: DataFrame) -> DataFrame:
        """Return table rows for the valid records in the output of :meth:`check`."""
        df = parsed_df.where(f"{IS_RECORD} AND {ERROR} IS NULL").drop(
            LINE, IS_RECORD, ERROR
        )
        to_truncate = [
            spec
            for spec in self.fields
            if self.truncate and spec.max_length is not None
        ]
        df = df.withColumns(
            {
                spec.name: substring(spec.name, 1, spec.max_length)
                for spec in to_truncate
            }
            | {name: expr(default) for name, default in self.defaults.items()}
        )
        if self.cluster_by:
            df = range_partition_and_sort(
                df, [*self.cluster_by, *_SOURCE_COLUMNS], unique=True
            )
        if self.transform is not None:
            df = self.transform(df)
        return df if self.keep_source else df.drop(*_SOURCE_COLUMNS)

    def _raw_values(self, record: Column, file_format: FileFormat) -> Iterator[Column]:
        for position, spec in enumerate(self.fields, start=1):
            value = file_format.value(record, spec.source or position)
            yield (spec.clean(value) if spec.clean else value).alias(
                _raw_column_name(spec)
            )

    def _malformed(self, record: Column, file_format: FileFormat) -> Column:
        message = when(record.isNull(), f"the line is not {file_format.expectation}")
        if self.exact_field_count:
            expected = len(self.fields)
            actual = size(record)
            mismatch_message = format_string(
                f"expected {expected} fields but found %d", actual
            )
            message = message.when(actual != expected, mismatch_message)
        return message

    def _errors(self) -> Iterator[Column]:
        yield _error(
            col(_CORRUPT_RECORD_COLUMN).isNotNull(),
            PARSING,
            None,
            col(_CORRUPT_RECORD_COLUMN),
        )
        for spec in self.fields:
            if spec.convert and not spec.lenient:
                raw = col(_raw_column_name(spec))
                message = concat(lit("unreadable value: "), raw.cast("string"))
                yield _error(
                    raw.isNotNull() & isnull(spec.name), CONVERSION, spec.name, message
                )
        for spec in self.fields:
            if spec.required:
                yield _error(
                    isnull(spec.name), MISSING, spec.name, lit("a value is required")
                )
        for spec in self.fields:
            if spec.max_length is not None and not self.truncate:
                message = lit(f"text is longer than {spec.max_length} characters")
                yield _error(
                    length(spec.name) > spec.max_length, TOO_LONG, spec.name, message
                )


def mask_header_lines(parsed_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Clear the record flag and error on header lines. Requires parsed, numbered lines."""
    is_data_line = col("line_no") > file_format.header_lines
    return parsed_df.withColumns(
        {
            IS_RECORD: col(IS_RECORD) & is_data_line,
            ERROR: when(is_data_line, col(ERROR)),
        }
    )


def extract_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return file_path, line_no, category, column_name, message and rejected_record per reject."""
    return parsed_df.where(f"{ERROR} IS NOT NULL").selectExpr(
        *_SOURCE_COLUMNS, f"{ERROR}.*", f"{LINE} AS rejected_record"
    )


def _raw_column_name(spec: Field) -> str:
    return f"_raw_{spec.name}"


def _error(
    condition: Column, category: str, column_name: str | None, message: Column
) -> Column:
    details = struct(
        lit(category).alias("category"),
        lit(column_name).cast("string").alias("column_name"),
        message.alias("message"),
    )
    return when(condition, details)
