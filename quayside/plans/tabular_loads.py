"""Loads for ragged, fully quoted, mixed-schema and continuously arriving CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from quayside.feeds.tabular import (
    CONTACTS,
    MIXED_FOLDER,
    MIXED_LAYOUTS,
    POPULATION,
    TAXI_TRIPS,
    TICKETS,
)
from quayside.frames import read_table, union_with_label
from quayside.functions.paths import strip_compression_suffix
from quayside.loading.log import LoadLog
from quayside.loading.mixed import split_by_field_count
from quayside.plans import fragments as sql
from quayside.plans.staging import read_archived_lines, load_feed, create_feed_stage
from quayside.sources.archive import unpack_to_stage
from quayside.sources.formats import CSV_WITH_HEADER
from quayside.streaming.consumer import Consumer, run_concurrently
from quayside.streaming.pipe import Pipe
from quayside.streaming.sinks import AppendSink
from quayside.tables.table import Table
from quayside.tables.workspace import Workspace

# Maps each target table name to the registration state routed to it.
TICKET_ROUTES = {"nj": "NJ", "lc": "LC"}


def population_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load population files matching a pattern, padding short rows and adding file name and row number.

    Non-CSV files in the folder, such as notes, are not read. Fields map to columns strictly by
    position and remain strings, so no records are rejected.
    """
    return load_feed(spark, data_dir, POPULATION, "population").read()


POPULATION_LOAD_SQL = f"""
    SELECT * REPLACE (replace(yearly_pct_change, '%', '') AS yearly_pct_change)
    FROM (
        SELECT
            {sql.FILE_NAME} AS file_name,
            line_no - 1 AS file_row,
            {sql.alias_fields(field.name for field in POPULATION.layout.fields)}
        FROM ({sql.csv_records_sql(POPULATION.folder)})
        WHERE ends_with(file_path, '.csv')
    )
"""


def taxi_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fully quoted trip files containing empty numeric fields and a JSON-encoded route.

    The route is parsed into an array of points. Records with any unparseable field are stored as
    rejects, along with the name of the failing column.
    """
    return load_feed(spark, data_dir, TAXI_TRIPS, "taxi_trips").read()


TAXI_TRIP_LOAD_SQL = f"""
    SELECT
        {sql.parse_integer("f[1]")} AS trip_id,
        f[2] AS call_type,
        {sql.parse_integer("f[3]")} AS origin_call,
        {sql.parse_integer("f[4]")} AS origin_stand,
        {sql.parse_integer("f[5]")} AS taxi_id,
        {sql.parse_integer("f[6]")} AS start_epoch,
        f[7] AS day_type,
        CASE lower(f[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS missing_data,
        try_cast(try_cast(f[9] AS JSON) AS DOUBLE[][]) AS polyline
    FROM ({sql.csv_records_sql(TAXI_TRIPS.folder)})
    WHERE {sql.readable("f[1]", "trip_id")}
        AND {sql.readable("nullif(f[3], '')", "origin_call")}
        AND {sql.readable("nullif(f[4], '')", "origin_stand")}
        AND {sql.readable("f[5]", "taxi_id")}
        AND {sql.readable("f[6]", "start_epoch")}
        AND {sql.readable("f[8]", "missing_data")}
        AND {sql.readable("f[9]", "polyline")}
"""


def mixed_layout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records from mixed staff and bank files to separate tables by field count.

    Returns each record with its target table, read back from all three tables. Records that match
    neither layout are stored unparsed in the rejects table.
    """
    workspace = Workspace(spark)
    stage = unpack_to_stage(
        read_archived_lines(spark, data_dir, MIXED_FOLDER), workspace
    )
    targets = {
        workspace.table(name): columns for name, columns in MIXED_LAYOUTS.items()
    }
    rejects = workspace.table("rejects")
    split_by_field_count(
        stage, stage.files(MIXED_FOLDER), CSV_WITH_HEADER, targets, rejects
    )

    dfs_by_table = {
        table.name: table.read().select(
            "file_path",
            "line_no",
            lit(len(columns)).alias("field_count"),
            array(*columns).alias("field_values"),
        )
        for table, columns in targets.items()
    }
    dfs_by_table[rejects.name] = rejects.read().selectExpr(
        "file_path", "line_no", "field_count", "NULL AS field_values"
    )
    return union_with_label("target_table", dfs_by_table).select(
        "file_path", "line_no", "target_table", "field_count", "field_values"
    )


MIXED_LAYOUT_SPLIT_SQL = f"""
    SELECT
        file_path,
        line_no,
        CASE len(f) WHEN 37 THEN 'staff' WHEN 5 THEN 'bank' ELSE 'rejects' END AS target_table,
        len(f)::INT AS field_count,
        if(target_table = 'rejects', NULL, f) AS field_values
    FROM ({sql.csv_records_sql(MIXED_FOLDER)})
"""


def _ingest_tickets(spark: SparkSession, data_dir: str) -> tuple[Workspace, Table]:
    workspace, stage = create_feed_stage(spark, data_dir, TICKETS)
    staging_table = workspace.table("staging")
    Pipe(stage, TICKETS.folder, TICKETS.loader(staging_table)).run()
    return workspace, staging_table


def _filter_by_registration_state(state: str, tickets: DataFrame) -> DataFrame:
    return tickets.where(col("registration_state") == state)


_TICKETS_SQL = f"""
    SELECT
        *,
        {sql.parse_integer("f[1]")} AS summons_number,
        {sql.day("f[5]")} AS issue_date,
        {sql.parse_integer("f[6]")} AS violation_code,
        CASE
            WHEN NOT {sql.readable("f[1]", "summons_number")} THEN 'summons_number'
            WHEN NOT {sql.readable("f[5]", "issue_date")} THEN 'issue_date'
            WHEN NOT {sql.readable("f[6]", "violation_code")} THEN 'violation_code'
        END AS bad_column
    FROM ({sql.csv_records_sql(TICKETS.folder)})
"""


def ticket_stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest parking tickets into a staging table and fan them out by registration state.

    Each consumer tracks its own offset, so a slow consumer does not block the others. Returns the
    rows of the staging table and both target tables.
    """
    workspace, staging_table = _ingest_tickets(spark, data_dir)
    sinks = [
        AppendSink(workspace.table(name), partial(_filter_by_registration_state, state))
        for name, state in TICKET_ROUTES.items()
    ]
    run_concurrently(Consumer(staging_table, sink) for sink in sinks)
    tables = [staging_table, *(sink.table for sink in sinks)]
    return union_with_label(
        "target_table", {table.name: table.read() for table in tables}
    )


TICKET_STREAM_FAN_OUT_SQL = f"""
    WITH staging AS (
        SELECT
            summons_number, f[2] AS plate_id, f[3] AS registration_state, f[4] AS plate_type,
            issue_date, violation_code, f[7] AS vehicle_make, f[8] AS street_name
        FROM ({_TICKETS_SQL})
        WHERE bad_column IS NULL
    )
    SELECT 'staging' AS target_table, * FROM staging
    UNION ALL
    SELECT lower(registration_state), * FROM staging WHERE registration_state IN ('NJ', 'LC')
"""


def pipe_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket records rejected during ingestion, with the column that failed."""
    _, staging_table = _ingest_tickets(spark, data_dir)
    rejects = LoadLog(staging_table).rejects()
    return rejects.select(
        "file_path", "line_no", "category", "column_name", "rejected_record"
    )


PIPE_REJECTS_SQL = f"""
    SELECT
        file_path,
        line_no,
        'conversion' AS category,
        bad_column AS column_name,
        line_text AS rejected_record
    FROM ({_TICKETS_SQL})
    WHERE bad_column IS NOT NULL
"""


def escaped_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load compressed contact dumps with backslash escapes, padding and day-first dates.

    Escaped newlines allow multiline records. Records that do not have exactly eight fields or that
    contain an unparseable value are stored as rejects. Each row includes its source file and
    starting line number.
    """
    workspace = Workspace(spark)
    stage = unpack_to_stage(
        read_table(spark, data_dir, "staged_escaped"), workspace, CONTACTS.gzip
    )
    contacts = workspace.table("contacts")
    CONTACTS.load(stage, contacts)
    return contacts.read().withColumn(
        "file_path", strip_compression_suffix(col("file_path"))
    )
