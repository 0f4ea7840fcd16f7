"""Load jobs that parse JSON and XML documents into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.feeds import families
from quayside.feeds.document_files import (
    AUCTION_FILES,
    FAMILY_FILES,
    get_records_with_file_status,
)
from quayside.feeds.documents import AUCTIONS, BOOKS, POSTS
from quayside.frames import read_table
from quayside.functions import json_values
from quayside.loading.inference import infer_fields, build_table_schema
from quayside.plans import fragments as sql
from quayside.plans.staging import load_feed, create_feed_stage
from quayside.session import run_concurrently
from quayside.sources.archive import unpack_to_stage
from quayside.tables.workspace import Workspace


def book_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON book records into typed columns, rejecting records with an unparseable year.

    Author arrays are kept as JSON strings. The raw lines are also stored so that other keys can be
    extracted later.
    """
    return load_feed(spark, data_dir, BOOKS, "books").read()


BOOK_JSON_LOAD_SQL = f"""
    SELECT
        doc ->> '$._id' AS oid,
        doc ->> '$.author' AS author,
        doc ->> '$.title' AS title,
        doc ->> '$.booktitle' AS booktitle,
        {sql.parse_integer("year_text")} AS book_year,
        doc ->> '$.type' AS book_type
    FROM (SELECT doc, doc ->> '$.year' AS year_text FROM ({sql.json_objects_sql(BOOKS.folder)}))
    WHERE {sql.readable("year_text", "book_year")}
"""


def post_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load compressed social posts, flattening nested user fields into a typed table.

    Missing keys become null. Lines that are not JSON objects or have non-integer counts are stored
    as rejected records.
    """
    return load_feed(spark, data_dir, POSTS, "posts").read()


POST_JSON_LOAD_SQL = f"""
    SELECT
        doc ->> '/_id/$oid' AS oid,
        doc ->> '$.text' AS post_text,
        doc ->> '$.user.name' AS user_name,
        {sql.parse_integer("followers")} AS followers_count,
        {sql.parse_integer("friends")} AS friends_count,
        doc ->> '$.user.location' AS user_location,
        doc ->> '$.user.description' AS user_description
    FROM (
        SELECT
            doc,
            doc ->> '$.user.followers_count' AS followers,
            doc ->> '$.user.friends_count' AS friends
        FROM ({sql.json_objects_sql(POSTS.folder)})
    )
    WHERE {sql.readable("followers", "followers_count")}
        AND {sql.readable("friends", "friends_count")}
"""


def _load_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_feed(spark, data_dir, families.build_families_feed(), "persons").read()


_PERSONS_SQL = f"""
    SELECT person
    FROM (
        SELECT unnest([doc] || {sql.json_array_elements("doc")}) AS person
        FROM ({sql.json_records_sql("families/")})
    )
    WHERE json_type(person) = 'OBJECT'
"""


def family_children_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one document per person and explode the children into rows with their parent's fields.

    A line may contain one person or an array of people. People without children produce no rows.
    """
    return families.children(_load_persons(spark, data_dir))


FAMILY_CHILDREN_FLATTEN_SQL = f"""
    SELECT
        person ->> '$.fullName' AS parent_name,
        person ->> '$.phoneNumber.areaCode' AS area_code,
        len(children)::INT AS child_count,
        (place - 1)::INT AS child_index,
        children[place] ->> '$.name' AS child_name,
        children[place] ->> '$.gender' AS child_gender,
        children[place] ->> '$.age' AS child_age
    FROM (
        SELECT
            person,
            {sql.json_array_elements("json_extract(person, '$.children')")} AS children,
            generate_subscripts(children, 1) AS place
        FROM ({_PERSONS_SQL})
    )
"""


def family_city_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each person's nested city and year arrays and aggregate the years by city.

    Stays with no years are excluded. Every listed year is counted, but only integer values are
    considered for first_year and last_year.
    """
    return families.aggregate_years_by_city(_load_persons(spark, data_dir))


FAMILY_CITY_YEARS_SQL = f"""
    WITH stays AS (
        SELECT
            stay ->> '$.cityName' AS city_name,
            list_transform(
                {sql.json_array_elements("json_extract(stay, '$.yearsLived')")},
                lambda item: {sql.parse_integer("json_extract_string(item, '$')")}
            ) AS years
        FROM (
            SELECT unnest({sql.json_array_elements("json_extract(person, '$.citiesLived')")}) AS stay
            FROM ({_PERSONS_SQL})
        )
    )
    SELECT
        city_name,
        count(*) AS stays,
        sum(len(years))::BIGINT AS years_lived,
        min(list_min(years)) AS first_year,
        max(list_max(years)) AS last_year
    FROM stays
    WHERE len(years) > 0
    GROUP BY city_name
"""


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the post files from all records and create an empty table with it.

    Sampling would miss rare keys and mixed types. Returns each key path with its inferred JSON
    type, occurrence count and null count.
    """
    workspace, stage = create_feed_stage(spark, data_dir, POSTS)
    fields_df = infer_fields(
        POSTS.file_format.read(stage, POSTS.files(stage)), "record"
    )
    workspace.table("posts").create(build_table_schema(fields_df))
    return fields_df.drop("column_type")


JSON_SCHEMA_INFERENCE_SQL = f"""
    WITH RECURSIVE documents AS ({sql.json_objects_sql(POSTS.folder)}),
    members(key_path, node) AS (
        SELECT NULL::VARCHAR, doc FROM documents
        UNION ALL
        SELECT concat_ws('.', key_path, name), json_extract(node, '/' || name)
        FROM (SELECT *, unnest(json_keys(node)) AS name FROM members)
    ), kinds AS (
        SELECT key_path, CASE json_type(node)
            WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            ELSE 'number'
        END AS kind
        FROM members
        WHERE key_path IS NOT NULL
    )
    SELECT
        key_path,
        if(count(DISTINCT kind) > 1, 'variant', coalesce(min(kind), 'null')) AS inferred_type,
        count(*) AS present_count,
        count(*) - count(kind) AS null_count,
        count(kind) < (SELECT count(*) FROM documents) AS is_nullable
    FROM kinds
    GROUP BY key_path
"""


def auction_xml_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse XML auction documents into one typed row per announcement.

    Malformed documents are rejected entirely. In well-formed documents, missing, empty or
    unparseable elements become null. The raw documents are also stored.
    """
    return load_feed(spark, data_dir, AUCTIONS, "auctions").read()


def document_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load single-document JSON and XML files into one typed table per format.

    A file that is not exactly one well-formed document is rejected entirely without failing the
    load. Returns every record with its source file and position, plus one row for each rejected or
    empty file.
    """
    workspace = Workspace(spark)
    stage = unpack_to_stage(read_table(spark, data_dir, "staged_documents"), workspace)
    feeds = {"persons": FAMILY_FILES, "announcements": AUCTION_FILES}

    def load_table(table_name: str) -> DataFrame:
        loader = feeds[table_name].loader(workspace.table(table_name))
        loader.load(stage, feeds[table_name].files(stage))
        return get_records_with_file_status(loader)

    persons_df, announcements_df = run_concurrently(spark, load_table, feeds).values()
    return persons_df.unionByName(announcements_df, allowMissingColumns=True)


def flatten_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON properties of every event into one row per key.

    This makes properties queryable without knowing their keys in advance.
    """
    json_values.allow_duplicate_keys(spark)
    events_df = read_table(spark, data_dir, "events").select(
        "event_id",
        "event_type",
        json_values.parse_document(col("props")).alias("properties"),
    )
    exploded_df = events_df.lateralJoin(
        spark.tvf.variant_explode(col("properties").outer())
    )
    value = json_values.text(col("value"))
    return exploded_df.select("event_id", "event_type", "key", value.alias("value"))


FLATTEN_OBJECT_SQL = """
    SELECT event_id, event_type, key, properties ->> ('/' || key) AS value
    FROM (
        SELECT *, try_cast(props AS JSON) AS properties, unnest(json_keys(properties)) AS key
        FROM events
    )
"""
