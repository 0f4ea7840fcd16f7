"""File loads for audience data delivered by suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds.suppliers import ID_MAP, IP_MAP, PERSONS
from quayside.frames import read_table
from quayside.plans import fragments as sql
from quayside.plans.staging import load_feed, create_feed_stage


def id_map_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the hash-to-person mapping with the latest JSON delivery.

    Each delivery is a full snapshot, so all existing rows must be replaced. Lines that are not JSON
    objects are rejected. Readers see the old mapping until the new one is fully written.
    """
    workspace, stage = create_feed_stage(spark, data_dir, ID_MAP)
    id_map = workspace.table("id_map")
    id_map.replace(read_table(spark, data_dir, "id_map"))
    ID_MAP.reload_latest(stage, id_map)
    return id_map.read()


ID_MAP_RELOAD_SQL = f"""
    SELECT
        doc ->> '$.SHA256_LC_HEM' AS email_hash,
        if(json_type(doc, '$.UP_IDS') = 'ARRAY', doc ->> '$.UP_IDS[*]', NULL) AS person_ids,
        day AS delivered_on
    FROM ({sql.json_objects_sql(ID_MAP.folder)})
    WHERE day = (SELECT max(day) FROM ({sql.lines(ID_MAP.folder)}))
"""


def person_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier's person files into a typed profile table sorted by age.

    Sorting enables file skipping for age filters. Empty strings become null, and records with an
    unparseable age or update time are stored as rejects.
    """
    return load_feed(spark, data_dir, PERSONS, "persons").read()


PERSON_DELIVERY_LOAD_SQL = f"""
    WITH filled AS (
        SELECT [nullif(field, '') FOR field IN f] AS f FROM ({sql.csv_records_sql(PERSONS.folder)})
    ), typed AS (
        SELECT *, {sql.parse_integer("f[8]")} AS exact_age, {sql.parse_integer("f[9]")} AS seconds FROM filled
    )
    SELECT
        {sql.alias_fields(field.name for field in PERSONS.layout.fields[:7])},
        exact_age,
        if(seconds BETWEEN -62135596800 AND 253402300799, make_timestamp(seconds * 1000000), NULL)
            AS last_updated
    FROM typed
    WHERE {sql.readable("f[8]", "exact_age")} AND {sql.readable("f[9]", "last_updated")}
"""


def ip_map_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IP address delivery, parsing its hash lists into arrays.

    Storing arrays avoids splitting strings in downstream joins. Records with an unparseable
    confidence or count are stored as rejects.
    """
    return load_feed(spark, data_dir, IP_MAP, "ip_map").read()


IP_MAP_LOAD_SQL = f"""
    SELECT
        f[1] AS ip_address,
        {sql.number("f[2]", "DECIMAL(10,4)")} AS distribution_pct,
        f[3] AS email_hash,
        {sql.parse_integer("f[4]")} AS hash_count,
        {sql.tokens("f[5]")} AS hashes
    FROM ({sql.csv_records_sql(IP_MAP.folder)})
    WHERE {sql.readable("f[2]", "distribution_pct")} AND {sql.readable("f[4]", "hash_count")}
"""
