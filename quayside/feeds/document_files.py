"""Feeds in which each file is a single, possibly multiline, JSON or XML document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode, transform

from quayside.functions import json_values, parsing
from quayside.functions.text import empty_to_null
from quayside.loading.feed import Feed
from quayside.loading.layout import Field, Layout
from quayside.loading.loader import Loader
from quayside.operators.grouping import aggregate_by_key
from quayside.sources.formats import JsonFileFormat, XmlFormat
from quayside.sources.stage import WHOLE_FILE_SEPARATOR


def _explode_records(documents: DataFrame) -> DataFrame:
    return documents.select(
        "file_path", posexplode("records").alias("record_index", "record")
    )


def _extract_persons(documents: DataFrame) -> DataFrame:
    person = col("record")
    children = json_values.get_array_elements(person, "$.children")
    return _explode_records(documents).select(
        "file_path",
        "record_index",
        json_values.text(person, "$.fullName").alias("full_name"),
        json_values.text(person, "$.phoneNumber.areaCode").alias("area_code"),
        transform(children, lambda child: json_values.text(child, "$.name")).alias(
            "child_names"
        ),
    )


def _extract_announcements(documents: DataFrame) -> DataFrame:
    def get_first_value(tag: str) -> Column:
        return empty_to_null(get(f"record.{tag}", 0))

    return _explode_records(documents).select(
        "file_path",
        "record_index",
        get_first_value("SecurityType").alias("security_type"),
        parsing.calendar_date(get_first_value("MaturityDate")).alias("maturity_date"),
        parsing.number(get_first_value("OfferingAmount")).alias("offering_amount"),
        get_first_value("Remarks").alias("remarks"),
    )


FAMILY_FILES = Feed(
    "family_docs/",
    JsonFileFormat(),
    Layout([Field("records")], transform=_extract_persons, keep_source=True),
    keep_raw=True,
)

# XML elements can repeat, so each is read as an array and only the first value is used.
_ANNOUNCEMENTS_SCHEMA = """AuctionAnnouncement array<struct<
    SecurityType: array<string>,
    MaturityDate: array<string>,
    OfferingAmount: array<string>,
    Remarks: array<string>
>>"""

AUCTION_FILES = Feed(
    "auction_docs/",
    XmlFormat(schema=_ANNOUNCEMENTS_SCHEMA, line_end=WHOLE_FILE_SEPARATOR),
    Layout(
        [Field("records", source="AuctionAnnouncement")],
        transform=_extract_announcements,
        keep_source=True,
    ),
    keep_raw=True,
)


def get_records_with_file_status(loader: Loader) -> DataFrame:
    """Return the loaded records with their status, and a row for each rejected or empty file."""
    records_df = loader.target.read()
    unloaded_files_df = loader.log.history().join(
        aggregate_by_key(records_df, ["file_path"]), "file_path", "left_anti"
    )
    status = expr("if(errors_seen > 0, 'rejected', 'empty') AS status")
    return unloaded_files_df.select("file_path", status).unionByName(
        records_df.withColumn("status", lit("loaded")), allowMissingColumns=True
    )
