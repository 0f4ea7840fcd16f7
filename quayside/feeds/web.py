"""Monthly tracking database exports: semicolon-delimited, with stray quotes and JS timestamps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column

from quayside.functions import parsing
from quayside.functions.text import without
from quayside.loading.feed import Feed
from quayside.loading.layout import Field, Layout, text_fields, with_delivery_day
from quayside.sources.formats import SEMICOLON_EXPORT


def _strip_quotes(text: Column) -> Column:
    return without(text, '"')


# Titles and URLs can legitimately contain quotes, so those fields are not stripped.
_PAGE_FIELDS = [
    Field("account_id", clean=_strip_quotes),
    *text_fields("title", "page_path", "url"),
]

VISITS = Feed(
    "visits/",
    SEMICOLON_EXPORT,
    Layout(
        [
            *_PAGE_FIELDS,
            *text_fields("cookie_sync_id", "pixel_id", clean=_strip_quotes),
            Field("lat", parsing.number, clean=_strip_quotes, lenient=True),
            Field("lon", parsing.number, clean=_strip_quotes, lenient=True),
            Field("created_at", parsing.browser_time, clean=_strip_quotes),
        ]
    ),
)

# The page visits table does not store account_id.
STORED_VISITS = replace(
    VISITS, layout=replace(VISITS.layout, transform=lambda df: df.drop("account_id"))
)

# Spark timestamps do not store a UTC offset, so each offset gets a separate column.
TRACK = Feed(
    "track/",
    SEMICOLON_EXPORT,
    Layout(
        [
            *_PAGE_FIELDS,
            *text_fields(
                "analytics_id", "cookie_sync_id", "pixel_id", clean=_strip_quotes
            ),
            Field("created_at", parsing.browser_time, source=8, clean=_strip_quotes),
            Field(
                "created_offset", parsing.browser_offset, source=8, clean=_strip_quotes
            ),
            Field("updated_at", parsing.browser_time, source=9, clean=_strip_quotes),
            Field(
                "updated_offset", parsing.browser_offset, source=9, clean=_strip_quotes
            ),
        ]
    ),
)

RESOLVED_COOKIES = Feed(
    "feed/",
    SEMICOLON_EXPORT,
    Layout(
        [
            *text_fields(
                "feed_id", "partner_uid", "pixel_id", "email_hash", clean=_strip_quotes
            ),
            Field("email", source=6, clean=_strip_quotes),
            Field("created_at", parsing.browser_time, source=5, clean=_strip_quotes),
        ],
        transform=with_delivery_day("ingested_at", "timestamp_ntz"),
    ),
)
