"""Feeds from audience data suppliers."""

from __future__ import annotations

from functools import partial

from quayside.functions import json_values, parsing
from quayside.functions.text import empty_to_null, tokens, without
from quayside.loading.feed import Feed
from quayside.loading.layout import Field, Layout, text_fields, with_delivery_day
from quayside.sources.formats import CSV_WITH_HEADER, JSON_LINES


def _amount_field(name: str, *strip_tokens: str) -> Field:
    """Build an integer field that strips currency signs, separators or units; null if invalid."""
    return Field(
        name,
        parsing.whole_number,
        clean=lambda text: without(text, *strip_tokens),
        lenient=True,
    )


# Interest signals. The second field, a score, is dropped.
TOPICS = Feed(
    "topics/",
    CSV_WITH_HEADER,
    Layout(
        [Field("email_hash"), Field("topic", source=3)],
        transform=with_delivery_day("event_date"),
    ),
    gzip=True,
)

# Maps each email hash to its person IDs. Every delivery is a full snapshot.
ID_MAP = Feed(
    "idmap/",
    JSON_LINES,
    Layout(
        [
            Field("email_hash", source="$.SHA256_LC_HEM"),
            Field("person_ids", json_values.texts, source="$.UP_IDS", lenient=True),
        ],
        transform=with_delivery_day("delivered_on"),
    ),
    gzip=True,
)

# Person profiles, clustered by age because most audiences filter on it.
PERSONS = Feed(
    "persons/",
    CSV_WITH_HEADER,
    Layout(
        [
            *text_fields(
                "person_id",
                "first_name",
                "last_name",
                "personal_email",
                "additional_emails",
                "state_code",
                "zip_code",
                clean=empty_to_null,
            ),
            Field("exact_age", parsing.whole_number, clean=empty_to_null),
            Field("last_updated", parsing.epoch_seconds, clean=empty_to_null),
        ],
        cluster_by=["exact_age"],
    ),
    gzip=True,
)

# Email hashes observed at each IP address, best match first.
IP_MAP = Feed(
    "ipmap/",
    CSV_WITH_HEADER,
    Layout(
        [
            Field("ip_address"),
            Field(
                "distribution_pct", partial(parsing.number, data_type="decimal(10,4)")
            ),
            Field("email_hash"),
            Field("hash_count", parsing.whole_number),
            Field("hashes", tokens),
        ]
    ),
    gzip=True,
)

# Resolved visitors. The same identity_id can repeat within and across deliveries.
RESOLUTIONS = Feed(
    "resolutions/",
    CSV_WITH_HEADER,
    Layout(
        [
            Field("identity_id", required=True),
            Field("seen_date", parsing.iso_date, lenient=True),
            *text_fields("request_uri", "zip_code", "email"),
            _amount_field("msrp", "$", ","),
            _amount_field("max_payload", ",", " lbs"),
            _amount_field("msa_code", "MSA"),
        ],
        transform=with_delivery_day("delivered_on"),
        keep_source=True,
    ),
)
