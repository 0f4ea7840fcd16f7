"""CSV feed definitions for employee, population, taxi trip and parking ticket data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.functions import parsing
from quayside.functions.paths import file_name
from quayside.functions.text import empty_to_null, without
from quayside.loading.feed import Feed
from quayside.loading.layout import Field, Layout, text_fields
from quayside.sources.formats import CSV, CSV_WITH_HEADER, DelimitedFormat

EMPLOYEE_TEXT_COLUMNS = ("first_name", "last_name", "email", "street_address", "city")

EMPLOYEES = Feed(
    "employees/",
    CSV,
    Layout(
        [
            *text_fields(*EMPLOYEE_TEXT_COLUMNS),
            Field("start_date", parsing.calendar_date),
        ],
        exact_field_count=True,
        keep_source=True,
    ),
)


def _add_file_and_row_columns(rows: DataFrame) -> DataFrame:
    file_name_col = file_name(col("file_path")).alias("file_name")
    return rows.select(file_name_col, (col("line_no") - 1).alias("file_row"), "*")


# Some files lack three columns. Fields are mapped by position, so those rows are right-padded.
POPULATION = Feed(
    "population/",
    CSV_WITH_HEADER,
    Layout(
        [
            *text_fields("country", "census_year", "population"),
            Field("yearly_pct_change", clean=lambda text: without(text, "%")),
            *text_fields(
                "yearly_change", "migrants_net", "median_age", "fertility_rate"
            ),
            *text_fields("density", "urban_pct", "urban_population"),
            *text_fields("world_share", "world_population", "world_rank"),
        ],
        transform=_add_file_and_row_columns,
    ),
    pattern=r".*\.csv",
)

# Every field is quoted, so a missing origin is read as an empty string.
TAXI_TRIPS = Feed(
    "taxi/",
    CSV_WITH_HEADER,
    Layout(
        [
            Field("trip_id", parsing.whole_number),
            Field("call_type"),
            Field("origin_call", parsing.whole_number, clean=empty_to_null),
            Field("origin_stand", parsing.whole_number, clean=empty_to_null),
            Field("taxi_id", parsing.whole_number),
            Field("start_epoch", parsing.whole_number),
            Field("day_type"),
            Field("missing_data", parsing.boolean),
            Field("polyline", parsing.number_matrix),
        ]
    ),
    gzip=True,
)

TICKETS = Feed(
    "tickets/",
    CSV_WITH_HEADER,
    Layout(
        [
            Field("summons_number", parsing.whole_number),
            *text_fields("plate_id", "registration_state", "plate_type"),
            Field("issue_date", parsing.calendar_date),
            Field("violation_code", parsing.whole_number),
            *text_fields("vehicle_make", "street_name"),
        ]
    ),
)

# Database dump format: fields are unquoted, and a backslash escapes commas and line breaks.
_ESCAPED_DUMP_FORMAT = DelimitedFormat(
    header_lines=1,
    line_end="\n",
    enclosure=None,
    escape="\\",
    null_tokens=("", r"\N", "NULL", "null"),
    trim=True,
    multiline=True,
    date_format="dd/MM/yyyy",
    timestamp_format="dd/MM/yyyy HH:mm:ss",
)

CONTACTS = Feed(
    "contacts/",
    _ESCAPED_DUMP_FORMAT,
    Layout(
        [
            Field("contact_id", parsing.whole_number),
            *text_fields("full_name", "company_name", "address"),
            Field("employee_count", parsing.whole_number),
            Field("verified_on", _ESCAPED_DUMP_FORMAT.date),
            Field("updated_at", _ESCAPED_DUMP_FORMAT.timestamp),
            Field("notes"),
        ],
        exact_field_count=True,
        keep_source=True,
    ),
    gzip=True,
)

# Files that contain two record types, and the target table columns for each type.
MIXED_FOLDER = "mixed/"
MIXED_LAYOUTS = {
    "staff": tuple(f"field_{position}" for position in range(1, 38)),
    "bank": ("date", "description", "deposits", "withdrawals", "balance"),
}
