"""Resolve IP addresses to people using the email hashes observed at each IP."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from quayside.functions.text import tokens
from quayside.operators.grouping import latest_per_key, aggregate_by_key
from quayside.operators.joins import join_on_array_element
from quayside.operators.skew import HotKeys, skew_join

DEFAULT_TOP_HASHES = 16


def match_by_main_hash(ip_hashes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ip_address, email_hash and person_id for each profile matching an IP's main hash."""
    ips_df = ip_hashes.select("ip_address", "email_hash")
    matches_df = skew_join(
        ips_df, profiles.select("email_hash", "person_id"), "email_hash"
    )
    return matches_df.select("ip_address", "email_hash", "person_id")


def match_by_top_hashes(
    ip_hashes: DataFrame, profiles: DataFrame, leading: int = DEFAULT_TOP_HASHES
) -> DataFrame:
    """Return ip_address, main_hash, matched_hash and person_id for each list's top hashes."""
    matches_df = _join_on_hash_list(ip_hashes, profiles, first=leading)
    return matches_df.select("ip_address", "main_hash", "matched_hash", "person_id")


def match_by_confidence(
    ip_hashes: DataFrame, profiles: DataFrame, min_confidence: Decimal
) -> DataFrame:
    """Match all hashes of the lists that meet ``min_confidence``, including their list_position."""
    high_confidence_df = ip_hashes.where(col("distribution_pct") >= lit(min_confidence))
    matches_df = _join_on_hash_list(
        high_confidence_df, profiles, position_as="list_position"
    )
    return matches_df.select(
        "ip_address", "main_hash", "matched_hash", "list_position", "person_id"
    )


def resolve_ip_addresses(
    ip_hashes: DataFrame,
    profiles: DataFrame,
    columns: Sequence[str],
    leading: int = DEFAULT_TOP_HASHES,
) -> DataFrame:
    """Return each ip_address with its candidate_count and the profile of one candidate.

    The minimum person_id is selected, and ``columns`` come from that person's latest profile row.
    """
    valid_df = profiles.where("person_id IS NOT NULL")
    top_hashes = explode(F.slice(tokens(col("hash_list")), 1, leading)).alias(
        "email_hash"
    )
    ips_df = ip_hashes.where("ip_address IS NOT NULL").select("ip_address", top_hashes)
    person_hashes_df = valid_df.select("email_hash", "person_id")
    hot_keys = HotKeys.find(ips_df, person_hashes_df, "email_hash")
    candidates_df = skew_join(
        ips_df.distinct(),
        _collapse_single_hash_people(person_hashes_df),
        "email_hash",
        hot_keys,
    )
    resolved_df = (
        candidates_df.select("ip_address", "person_id", "people")
        .distinct()
        .groupBy("ip_address")
        .agg(
            F.sum("people").alias("candidate_count"),
            F.min("person_id").alias("person_id"),
        )
    )
    versions_df = valid_df.select(
        *dict.fromkeys(["person_id", "last_updated", *columns])
    )
    latest_df = latest_per_key(versions_df, ["person_id"], ["last_updated"])
    return resolved_df.join(latest_df, "person_id").select(
        *resolved_df.columns, *columns
    )


def _collapse_single_hash_people(person_hashes: DataFrame) -> DataFrame:
    """Aggregate people who have only one hash into a single row per hash with a ``people`` count.

    They cannot match again through another hash, so pre-aggregating them cannot double count. This
    prevents a placeholder hash from producing a Cartesian product of IP addresses and people.
    """
    has_multiple_hashes = F.min("email_hash") != F.max("email_hash")
    flags_df = aggregate_by_key(
        person_hashes, ["person_id"], has_multiple_hashes.alias("has_several")
    )
    multi_hash_person_id = when(col("has_several"), col("person_id")).alias("apart")
    grouped = (
        person_hashes.distinct()
        .join(flags_df, "person_id")
        .groupBy("email_hash", multi_hash_person_id)
    )
    return grouped.agg(
        F.min("person_id").alias("person_id"), count("*").alias("people")
    )


def _join_on_hash_list(
    ip_hashes: DataFrame, profiles: DataFrame, **join_options
) -> DataFrame:
    hashes = tokens(col("hash_list")).alias("hashes")
    hash_lists_df = ip_hashes.select(
        "ip_address", col("email_hash").alias("main_hash"), hashes
    )
    people_df = profiles.select(col("email_hash").alias("matched_hash"), "person_id")
    return join_on_array_element(
        hash_lists_df, "hashes", people_df, "matched_hash", **join_options
    )
