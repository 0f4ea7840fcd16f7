"""Feeds with one JSON or XML document per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, posexplode

from quayside.functions import json_values, parsing
from quayside.functions.text import empty_to_null
from quayside.loading.feed import Feed
from quayside.loading.layout import Field, Layout
from quayside.sources.formats import JSON_LINES, XmlFormat

BOOKS = Feed(
    "books/",
    JSON_LINES,
    Layout(
        [
            Field("oid", source="$._id"),
            Field("author", source="$.author"),
            Field("title", source="$.title"),
            Field("booktitle", source="$.booktitle"),
            Field("book_year", json_values.whole_number, source="$.year"),
            Field("book_type", source="$.type"),
        ]
    ),
    keep_raw=True,
)

POSTS = Feed(
    "posts/",
    JSON_LINES,
    Layout(
        [
            Field("oid", source="$._id['$oid']"),
            Field("post_text", source="$.text"),
            Field("user_name", source="$.user.name"),
            Field(
                "followers_count",
                json_values.whole_number,
                source="$.user.followers_count",
            ),
            Field(
                "friends_count", json_values.whole_number, source="$.user.friends_count"
            ),
            Field("user_location", source="$.user.location"),
            Field("user_description", source="$.user.description"),
        ]
    ),
    gzip=True,
)

# XML elements can repeat, so each is read as an array and only the first value is used.
_AUCTION_SCHEMA = """AuctionAnnouncement array<struct<
    SecurityType: array<string>,
    MaturityDate: array<string>,
    OfferingAmount: array<string>,
    MatureSecurityAmount: array<string>
>>"""


def _explode_announcements(auctions: DataFrame) -> DataFrame:
    def get_first_value(tag: str) -> Column:
        return empty_to_null(get(f"announcement.{tag}", 0))

    return auctions.select(
        posexplode("announcements").alias("announcement_index", "announcement")
    ).select(
        "announcement_index",
        get_first_value("SecurityType").alias("security_type"),
        parsing.calendar_date(get_first_value("MaturityDate")).alias("maturity_date"),
        parsing.number(get_first_value("OfferingAmount")).alias("offering_amount"),
        parsing.number(get_first_value("MatureSecurityAmount")).alias(
            "mature_security_amount"
        ),
    )


AUCTIONS = Feed(
    "auctions/",
    XmlFormat(schema=_AUCTION_SCHEMA),
    Layout(
        [Field("announcements", source="AuctionAnnouncement")],
        transform=_explode_announcements,
    ),
    keep_raw=True,
)
