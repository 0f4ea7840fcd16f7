"""Mappings from IP addresses to people."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quayside.audience import networks
from quayside.frames import read_table
from quayside.functions.addresses import network_of
from quayside.plans import fragments as sql
from quayside.sources.backup import Backup
from quayside.sources.unload import PARQUET
from quayside.tables.workspace import Workspace


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ip_hashes"), read_table(
        spark, data_dir, "person_profiles"
    )


def ip_person_direct_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join IP addresses to person profiles on the main email hash and write the mapping.

    This mapping has the lowest coverage and the highest precision. Neither side is deduplicated,
    so duplicate join keys multiply the output rows.
    """
    return Workspace(spark).store(
        "ip_people", networks.match_by_main_hash(*_read_inputs(spark, data_dir))
    )


IP_PERSON_DIRECT_MAP_SQL = """
    SELECT ip_address, email_hash, person_id FROM ip_hashes JOIN person_profiles USING (email_hash)
"""


def ip_person_leading_hashes_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each IP address to people by its top 16 hashes, then export the mapping and profiles.

    Hash lists are ranked best first and can be very long, so the top entries yield most matches at
    a fraction of the cost. Exports are written as Parquet and validated by row count.
    """
    workspace = Workspace(spark)
    ip_hashes, profiles = _read_inputs(spark, data_dir)
    ip_people = workspace.store(
        "ip_people", networks.match_by_top_hashes(ip_hashes, profiles)
    )
    for name, df in (("ip_people", ip_people), ("person_profiles", profiles)):
        Backup.create(df, workspace.path(f"export/{name}"), PARQUET).require_row_count(
            df
        )
    return ip_people


IP_PERSON_LEADING_HASHES_MAP_SQL = f"""
    SELECT ip_address, main_hash, matched_hash, person_id
    FROM (
        SELECT
            ip_address,
            email_hash AS main_hash,
            unnest(list_distinct({sql.tokens("hash_list")}[1:16])) AS matched_hash
        FROM ip_hashes
    )
    JOIN person_profiles ON matched_hash = email_hash
"""


def ip_person_confident_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map high-confidence IP addresses to people by their full hash lists and write the result.

    Filtering out addresses with confidence below 0.5 keeps the cost of matching full lists
    manageable. Each match includes the zero-based position of the hash's first occurrence.
    """
    ip_people = networks.match_by_confidence(
        *_read_inputs(spark, data_dir), Decimal("0.5")
    )
    return Workspace(spark).store("ip_people", ip_people)


IP_PERSON_CONFIDENT_MAP_SQL = f"""
    SELECT
        ip_address,
        main_hash,
        matched_hash,
        list_position(hashes, matched_hash) - 1 AS list_position,
        person_id
    FROM (
        SELECT
            ip_address,
            email_hash AS main_hash,
            {sql.tokens("hash_list")} AS hashes,
            unnest(list_distinct(hashes)) AS matched_hash
        FROM ip_hashes
        WHERE distribution_pct >= 0.5
    )
    JOIN person_profiles ON matched_hash = email_hash
"""


def ip_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each known IP address to a single profile, with the number of candidate people.

    Callers that display only one person can use candidate_count to judge how ambiguous the match is.
    """
    profile_columns = ["first_name", "last_name", "personal_email"]
    return networks.resolve_ip_addresses(
        *_read_inputs(spark, data_dir), profile_columns
    )


IP_PROFILE_LOOKUP_SQL = f"""
    SELECT ip_address, candidate_count, person_id, first_name, last_name, personal_email
    FROM (
        SELECT ip_address, count(DISTINCT person_id) AS candidate_count, min(person_id) AS person_id
        FROM ({IP_PERSON_LEADING_HASHES_MAP_SQL})
        WHERE ip_address IS NOT NULL
        GROUP BY ip_address
    )
    JOIN person_profiles USING (person_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY ip_address
        ORDER BY last_updated DESC, first_name DESC, last_name DESC, personal_email DESC
    )
"""


def ip_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate known IP addresses by /24 or /48 subnet.

    Subnets with very high hash counts are offices or carriers, whose addresses are weak identifiers
    of an individual.
    """
    ip_stats = (
        read_table(spark, data_dir, "ip_hashes")
        .groupBy("ip_address")
        .agg(
            F.sum("hash_count").alias("hashes"),
            F.max("distribution_pct").alias("confidence"),
        )
    )
    return ip_stats.groupBy(network_of(col("ip_address")).alias("network")).agg(
        count("ip_address").alias("addresses"),
        F.sum("hashes").alias("hashes"),
        F.max("confidence").alias("best_confidence"),
    )
