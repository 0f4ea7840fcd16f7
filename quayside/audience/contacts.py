"""Search and match person profiles by their contact details."""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    sort_array,
    transform,
    trim,
)

from quayside.frames import quote_identifier
from quayside.operators.grouping import aggregate_by_key
from quayside.operators.joins import generate_group_pairs
from quayside.operators.ordering import with_row_id

_SINGLE_EMAIL_COLUMNS = ("personal_email", "business_email")
_EMAIL_LIST_COLUMNS = ("additional_emails", "programmatic_emails")

# Spark inlines SQL UDFs into the calling query, so they cost no more than built-in functions.
_EMAIL_SQL_FUNCTIONS = (
    f"""clean_address(address STRING) RETURNS STRING
    RETURN translate(trim(address), '{string.ascii_uppercase}', '{string.ascii_lowercase}')""",
    """personal_addresses(main STRING, others STRING) RETURNS TABLE (address_no INT, address STRING)
    RETURN SELECT posexplode(concat(array(main), coalesce(split(others, ','), array())))""",
)


def search_businesses(
    profiles: DataFrame, industry_code: str, size_bands: Collection[str]
) -> DataFrame:
    """Filter profiles by industry code (substring match) and company size band."""
    return profiles.where(
        col("company_sic").contains(industry_code)
        & col("company_size").isin(*size_bands)
    )


def match_contacts(
    profiles: DataFrame, contacts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` and matched_emails for each profile row with an email in ``contacts``.

    ``contacts`` must have an email column and may be as large as ``profiles``. Primary emails and
    the trimmed elements of the email lists are compared by exact match.
    """
    extra_emails = transform(
        F.split(concat_ws(",", *_EMAIL_LIST_COLUMNS), ","), lambda email: trim(email)
    )
    all_emails = array_distinct(concat(array(*_SINGLE_EMAIL_COLUMNS), extra_emails))
    indexed_df = with_row_id(
        profiles.select(*columns, all_emails.alias("addresses")), "profile_row"
    )
    contact_emails_df = aggregate_by_key(contacts.where("email != ''"), ["email"])
    return (
        indexed_df.select("profile_row", *columns, explode("addresses").alias("email"))
        .join(contact_emails_df, "email")
        .groupBy("profile_row", *columns)
        .agg(sort_array(collect_list("email")).alias("matched_emails"))
        .drop("profile_row")
    )


def find_shared_hashes(profiles: DataFrame) -> DataFrame:
    """Return each email_hash shared by multiple people, with their count and minimum person_id."""
    by_hash = _get_hash_person_pairs(profiles).groupBy("email_hash")
    counts_df = by_hash.agg(
        count("*").alias("people"), F.min("person_id").alias("first_person")
    )
    return counts_df.where("people > 1")


def find_person_pairs_by_hash(profiles: DataFrame) -> DataFrame:
    """Return email_hash, person_a and person_b for every pair of people who share a hash.

    Output size is quadratic in the people per hash. Use :func:`find_shared_hashes` to estimate it.
    """
    return generate_group_pairs(
        _get_hash_person_pairs(profiles), "email_hash", "person_id"
    ).toDF("email_hash", "person_a", "person_b")


def register_email_functions(spark: SparkSession) -> None:
    """Register the SQL scalar function clean_address and table function personal_addresses."""
    for definition in _EMAIL_SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def hash_personal_emails(
    profiles: DataFrame, split: str = "personal_addresses", clean: str = "clean_address"
) -> DataFrame:
    """Return person_id, address_no, the normalized email and its address_hash per personal email.

    ``split`` and ``clean`` name SQL or Python functions registered in the session. Their signatures
    must match those of the functions created by :func:`register_email_functions`.
    """
    return profiles.sparkSession.sql(
        f"""
        SELECT person_id, address_no, email, sha2(email, 256) AS address_hash
        FROM (
            SELECT person_id, address_no, {quote_identifier(clean)}(address) AS email
            FROM {{profiles}}, LATERAL {quote_identifier(split)}(personal_email, additional_emails)
        )
        WHERE email != ''
        """,
        profiles=profiles,
    )


def _get_hash_person_pairs(profiles: DataFrame) -> DataFrame:
    valid_df = profiles.where("person_id IS NOT NULL AND email_hash != ''")
    return valid_df.select("email_hash", "person_id").distinct()
