"""Contact search, matching and deduplication on the person profiles table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.audience import contacts
from quayside.frames import read_table
from quayside.operators.grouping import latest_per_key
from quayside.operators.paging import get_page_by_offset, paginate
from quayside.plans.audiences import PAGE_SIZE

ADVERTISING_AGENCY_SIC = "7311"
SMALL_COMPANY_SIZES = ("1 to 10", "11 to 25", "26 to 50", "51 to 100", "101 to 250")

_BUSINESS_COLUMNS = (
    "person_id",
    "business_email",
    "job_title",
    "company_name",
    "company_sic",
    "company_size",
)
_CONTACT_COLUMNS = (
    "person_id",
    "first_name",
    "last_name",
    "mobile_phone",
    "company_name",
)
_CONSUMER_COLUMNS = (
    "person_id",
    "first_name",
    "last_name",
    "personal_email",
    "mobile_phone",
    "city",
)


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_profiles")


def _find_agency_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles_df = _read_profiles(spark, data_dir)
    matched_df = contacts.search_businesses(
        profiles_df, ADVERTISING_AGENCY_SIC, SMALL_COMPANY_SIZES
    )
    return matched_df.select(*_BUSINESS_COLUMNS)


def business_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts at small advertising agencies, with deterministic pagination.

    The SIC code may appear anywhere in a company's list of codes. Every match appears on exactly
    one page, and duplicate profiles get consecutive row numbers.
    """
    return paginate(
        _find_agency_contacts(spark, data_dir), _BUSINESS_COLUMNS, PAGE_SIZE
    )


BUSINESS_SEARCH_SQL = f"""
    SELECT
        row_number() OVER (ORDER BY {", ".join(_BUSINESS_COLUMNS)}) AS row_no,
        (row_no - 1) // 5000 + 1 AS page_no,
        {", ".join(_BUSINESS_COLUMNS)}
    FROM person_profiles
    WHERE company_sic LIKE '%7311%' AND company_size IN {SMALL_COMPANY_SIZES}
"""


def page_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the second page of ten agency contacts without numbering the full result set."""
    return get_page_by_offset(
        _find_agency_contacts(spark, data_dir),
        _BUSINESS_COLUMNS,
        offset=10,
        page_size=10,
    )


PAGE_OFFSET_SQL = f"""
    SELECT * EXCLUDE page_no FROM ({BUSINESS_SEARCH_SQL}) ORDER BY row_no LIMIT 10 OFFSET 10
"""


def contact_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles with a primary or secondary email address that appears in the pixel feed.

    This enriches a list of email addresses with names, phone numbers and companies. Each matching
    profile row appears once, with a sorted list of its matched addresses.
    """
    pixel_emails_df = read_table(spark, data_dir, "pixel_feed").select("email")
    return contacts.match_contacts(
        _read_profiles(spark, data_dir), pixel_emails_df, _CONTACT_COLUMNS
    )


CONTACT_ENRICHMENT_SQL = f"""
    WITH addresses AS (
        SELECT *, unnest(
            [personal_email, business_email]
            || coalesce([trim(piece) FOR piece IN string_split(additional_emails, ',')], [])
            || coalesce([trim(piece) FOR piece IN string_split(programmatic_emails, ',')], [])
        ) AS address
        FROM (SELECT row_number() OVER () AS profile_row, * FROM person_profiles)
    )
    SELECT {", ".join(_CONTACT_COLUMNS)}, list_sort(list(DISTINCT address)) AS matched_emails
    FROM addresses
    WHERE address IN (SELECT email FROM pixel_feed WHERE email != '')
    GROUP BY profile_row, {", ".join(_CONTACT_COLUMNS)}
"""


def person_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate profiles, keeping the most recently updated row for each consumer.

    Source deliveries contain duplicates. All retained values come from the same row, source_rows
    is the row count before deduplication, and rows with a null consumer_id are dropped.
    """
    consumers_df = _read_profiles(spark, data_dir).where("consumer_id IS NOT NULL")
    versions_df = consumers_df.select("consumer_id", *_CONSUMER_COLUMNS, "last_updated")
    latest_df = latest_per_key(
        versions_df, ["consumer_id"], ["last_updated"], count_as="source_rows"
    )
    return latest_df.select(
        "consumer_id", "source_rows", *_CONSUMER_COLUMNS, "last_updated"
    )


PERSON_DEDUPE_SQL = f"""
    SELECT
        consumer_id,
        count(*) OVER (PARTITION BY consumer_id) AS source_rows,
        {", ".join(_CONSUMER_COLUMNS)},
        last_updated
    FROM person_profiles
    WHERE consumer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY consumer_id ORDER BY last_updated DESC, {" DESC, ".join(_CONSUMER_COLUMNS)} DESC
    )
"""


def shared_email_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List email hashes shared by multiple people, with the distinct person count for each.

    A very large group suggests a placeholder address rather than a household.
    """
    return contacts.find_shared_hashes(_read_profiles(spark, data_dir))


SHARED_EMAIL_GROUPS_SQL = """
    SELECT email_hash, count(DISTINCT person_id) AS people, min(person_id) AS first_person
    FROM person_profiles
    WHERE email_hash != ''
    GROUP BY email_hash
    HAVING people > 1
"""


def shared_email_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of distinct people who share an email hash.

    These are candidate household members or duplicates. Each pair appears once per hash, with the
    smaller ID first.
    """
    return contacts.find_person_pairs_by_hash(_read_profiles(spark, data_dir))


SHARED_EMAIL_PAIRS_SQL = """
    SELECT DISTINCT email_hash, a.person_id AS person_a, b.person_id AS person_b
    FROM person_profiles AS a JOIN person_profiles AS b USING (email_hash)
    WHERE email_hash != '' AND a.person_id < b.person_id
"""


def contact_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode, normalize and hash each profile's personal email addresses using SQL UDFs.

    Partners exchange SHA-256 hashes of trimmed, lowercase addresses. The primary address has index
    0 and additional addresses follow in order; empty ones are dropped without renumbering the rest.
    """
    contacts.register_email_functions(spark)
    return contacts.hash_personal_emails(_read_profiles(spark, data_dir))


CONTACT_FUNCTIONS_SQL = """
    WITH listed AS (
        SELECT
            person_id, [personal_email] || coalesce(string_split(additional_emails, ','), []) AS a
        FROM person_profiles
    ), cleaned AS (
        SELECT
            person_id,
            (generate_subscripts(a, 1) - 1)::INT AS address_no,
            translate(
                trim(unnest(a), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS email
        FROM listed
    )
    SELECT *, sha256(email) AS address_hash FROM cleaned WHERE email != ''
"""
