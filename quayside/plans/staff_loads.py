"""Employee file loads, covering error handling, auditing and repair of bad records."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.feeds.tabular import EMPLOYEE_TEXT_COLUMNS, EMPLOYEES
from quayside.frames import create_local_df, union_with_label
from quayside.loading import reconcile
from quayside.loading.layout import PARSING, Field, Layout
from quayside.loading.loader import LoadAborted, OnError
from quayside.loading.log import LoadLog, load_history
from quayside.plans import fragments as sql
from quayside.plans.staging import load_feed, create_feed_stage
from quayside.session import run_concurrently
from quayside.sources.stage import FileSizes, Stage
from quayside.tables.table import Table

_TEXT_COLUMNS = (*EMPLOYEE_TEXT_COLUMNS, "start_date_text")
_REQUIRED_COLUMNS = ("first_name", "email")

# String columns with a length limit that most records exceed.
_LENGTH_LIMITED_LAYOUT = Layout(
    [
        Field(name, required=name in _REQUIRED_COLUMNS, max_length=10)
        for name in _TEXT_COLUMNS
    ],
    exact_field_count=True,
    defaults={"rec_version": "0L"},
    keep_source=True,
)

_RECORDS_SQL = f"""
    SELECT
        *,
        {sql.day("f[6]")} AS start_date,
        len(f) != 6 OR NOT {sql.readable("f[6]", "start_date")} AS bad
    FROM ({sql.csv_records_sql(EMPLOYEES.folder, header=False)})
"""
_FILES_SQL = f"""
    SELECT
        file_path,
        all_lines.day,
        md5(string_agg(all_lines.line_text || chr(10), '' ORDER BY line_no)) AS content,
        count(bad) AS records,
        count(*) FILTER (bad) AS errors,
        min(line_no) FILTER (bad) AS first_error_line
    FROM ({sql.lines(EMPLOYEES.folder)}) AS all_lines
    LEFT JOIN ({_RECORDS_SQL}) USING (file_path, line_no)
    GROUP BY ALL
"""


def employee_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee files, skipping bad records and logging rejects and per-file history.

    A valid record has exactly six fields and a start date that is parseable or null. Each loaded
    row includes its source file and line number for lineage.
    """
    return load_feed(spark, data_dir, EMPLOYEES, "employees").read()


EMPLOYEE_LOAD_SQL = f"""
    SELECT file_path, line_no, {sql.alias_fields(EMPLOYEE_TEXT_COLUMNS)}, start_date
    FROM ({_RECORDS_SQL})
    WHERE NOT bad
"""


def load_error_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee load history for files that had errors."""
    history = LoadLog(load_feed(spark, data_dir, EMPLOYEES, "employees")).history(
        min_errors=1
    )
    return history.select(
        "table_name", "file_path", "rows_parsed", "rows_loaded", "errors_seen"
    )


LOAD_ERROR_HISTORY_SQL = f"""
    SELECT
        'employees' AS table_name,
        file_path,
        records AS rows_parsed,
        records - errors AS rows_loaded,
        errors AS errors_seen
    FROM ({_FILES_SQL})
    WHERE errors > 0
"""


def load_error_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee files once per error policy and report each file's load status.

    On a bad record, CONTINUE skips the record, SKIP_FILE skips the file and ABORT_STATEMENT aborts
    the entire load. Comparing the results helps when choosing a policy for a feed.
    """
    workspace, stage = create_feed_stage(spark, data_dir, EMPLOYEES)
    files = EMPLOYEES.files(stage)

    def load_with_policy(policy: OnError) -> Table:
        target = workspace.table(f"employees_{policy.lower()}")
        # An aborted load is an expected outcome to report, and its history is still written.
        with suppress(LoadAborted):
            EMPLOYEES.loader(target, policy).load(stage, files)
        return target

    return load_history(
        run_concurrently(spark, load_with_policy, OnError).values()
    ).selectExpr(
        "on_error AS policy",
        "file_path",
        "rows_parsed",
        "errors_seen",
        "first_error_line",
        "rows_loaded",
        "status",
    )


LOAD_ERROR_POLICIES_SQL = f"""
    WITH outcomes AS (
        SELECT *, policy = 'ABORT_STATEMENT' AND max(errors) OVER () > 0 AS aborted
        FROM (
            SELECT *, unnest(['CONTINUE', 'SKIP_FILE', 'ABORT_STATEMENT']) AS policy FROM ({_FILES_SQL})
        )
    )
    SELECT
        policy,
        file_path,
        records AS rows_parsed,
        errors AS errors_seen,
        first_error_line,
        if(aborted OR (policy = 'SKIP_FILE' AND errors > 0), 0, records - errors) AS rows_loaded,
        CASE
            WHEN aborted OR (errors > 0 AND rows_loaded = 0) THEN 'LOAD_FAILED'
            WHEN errors > 0 THEN 'PARTIALLY_LOADED'
            ELSE 'LOADED'
        END AS status
    FROM outcomes
"""


def load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the employee files in a dry run and return all errors without loading any data.

    Each error includes the file, line, column and raw record so the sender can fix it before the
    load.
    """
    workspace, stage = create_feed_stage(spark, data_dir, EMPLOYEES)
    errors = EMPLOYEES.loader(workspace.table("employees")).validate(
        stage, EMPLOYEES.files(stage)
    )
    return errors.select(
        "file_path", "line_no", "category", "column_name", "rejected_record", "message"
    )


LOAD_VALIDATION_SQL = f"""
    SELECT
        file_path,
        line_no,
        if(len(f) = 6, 'conversion', 'parsing') AS category,
        if(len(f) = 6, 'start_date', NULL) AS column_name,
        line_text AS rejected_record,
        if(len(f) = 6, 'unreadable value: ' || f[6], 'expected 6 fields but found ' || len(f))
            AS message
    FROM ({_RECORDS_SQL})
    WHERE bad
"""


def reject_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a load's rejected records into string columns for correction.

    Reads the stored rejects, so the source files no longer need to exist. field_count identifies
    records with too few or too many fields.
    """
    workspace, stage = create_feed_stage(spark, data_dir, EMPLOYEES)
    employees = workspace.table("employees")
    load_result = EMPLOYEES.load(stage, employees)
    rejects = LoadLog(employees).rejects(load_result.load_id)
    parsed_rejects = reconcile.split_rejects(
        rejects, EMPLOYEES.file_format, _TEXT_COLUMNS
    )
    return workspace.store("employees_to_repair", parsed_rejects)


REJECT_REPAIR_SQL = f"""
    SELECT file_path, line_no, len(f)::INT AS field_count, {sql.alias_fields(_TEXT_COLUMNS)}
    FROM ({_RECORDS_SQL})
    WHERE bad
"""


def load_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with required columns, a default and length limits, rejecting or truncating long values.

    Returns every six-field record once per length policy, with its stored values if it was loaded,
    or otherwise the first column that was missing or too long.
    """
    workspace, stage = create_feed_stage(spark, data_dir, EMPLOYEES)

    def load_with_policy(policy: str) -> DataFrame:
        target = workspace.table(f"employees_{policy}")
        feed = replace(
            EMPLOYEES,
            layout=replace(_LENGTH_LIMITED_LAYOUT, truncate=policy == "truncate"),
        )
        feed.load(stage, target)
        violations_df = LoadLog(target).rejects().where(col("category") != PARSING)
        rejected_df = violations_df.selectExpr(
            "file_path", "line_no", "category AS status", "column_name AS error_column"
        )
        loaded_df = target.read().withColumn("status", lit("loaded"))
        return rejected_df.unionByName(loaded_df, allowMissingColumns=True)

    return union_with_label(
        "length_policy",
        run_concurrently(spark, load_with_policy, ["reject", "truncate"]),
    )


_TRUNCATED_VALUES_SQL = ", ".join(
    f"if(status = 'loaded', left(f[{position}], 10), NULL) AS {name}"
    for position, name in enumerate(_TEXT_COLUMNS, start=1)
)
LOAD_COLUMN_RULES_SQL = f"""
    WITH judged AS (
        SELECT
            *,
            CASE WHEN f[1] IS NULL THEN 'first_name' WHEN f[3] IS NULL THEN 'email' END AS missing,
            if(
                length_policy = 'reject',
                {list(_TEXT_COLUMNS)}[list_position([length(field) > 10 FOR field IN f], true)],
                NULL
            ) AS too_long
        FROM (SELECT *, unnest(['reject', 'truncate']) AS length_policy FROM ({_RECORDS_SQL}))
        WHERE len(f) = 6
    )
    SELECT
        length_policy,
        file_path,
        line_no,
        if(missing IS NULL, if(too_long IS NULL, 'loaded', 'too_long'), 'missing') AS status,
        coalesce(missing, too_long) AS error_column,
        {_TRUNCATED_VALUES_SQL},
        if(status = 'loaded', 0::BIGINT, NULL) AS rec_version
    FROM judged
"""


def load_once_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each employee delivery idempotently, then force a reload of the latest one.

    A file is skipped if one with the same name and content was already loaded. Returns the status
    of each file in each load. Forced reloads create duplicate rows, so they are never the default.
    """
    workspace, stage = create_feed_stage(spark, data_dir, EMPLOYEES)
    loader = EMPLOYEES.loader(workspace.table("employees"), match_content=True)
    delivery_dates = list(stage.deliveries(EMPLOYEES.folder))
    if not delivery_dates:
        loader.create_target(stage)
    load_attempts = []
    for day, forced in [
        *((day, False) for day in delivery_dates),
        *((day, True) for day in delivery_dates[-1:]),
    ]:
        delivery_stage = Stage(spark, f"{stage.root}/{EMPLOYEES.folder}dt={day:%Y%m%d}")
        result = loader.load(delivery_stage, force=forced)
        load_attempts += [
            (result.load_id, name, day, forced)
            for name in (*result.files, *result.skipped)
        ]
    schema = "load_id string, file_path string, delivered_on date, forced boolean"
    return (
        create_local_df(spark, load_attempts, schema)
        .join(loader.log.history(), ["load_id", "file_path"], "left")
        .selectExpr(
            "delivered_on",
            "forced",
            "file_path AS file_name",
            "if(status IS NULL, 'SKIPPED', 'LOADED') AS status",
            "coalesce(rows_loaded, 0) AS rows_loaded",
            "coalesce(errors_seen, 0) AS error_count",
        )
    )


LOAD_ONCE_HISTORY_SQL = f"""
    WITH files AS (
        SELECT *, {sql.FILE_NAME} AS file_name FROM ({_FILES_SQL})
    ), loads AS (
        SELECT *, false AS forced, day > min(day) OVER (PARTITION BY file_name, content) AS skipped
        FROM files
        UNION ALL
        SELECT *, true, false FROM files WHERE day = (SELECT max(day) FROM files)
    )
    SELECT
        day AS delivered_on,
        forced,
        file_name,
        if(skipped, 'SKIPPED', 'LOADED') AS status,
        if(skipped, 0, records - errors) AS rows_loaded,
        if(skipped, 0, errors) AS error_count
    FROM loads
"""


def _prepare_reconciliation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[FileSizes, DataFrame, DataFrame]:
    workspace, stage = create_feed_stage(spark, data_dir, EMPLOYEES)
    employees = workspace.table("employees")
    load_result = EMPLOYEES.load(stage, employees)
    staged_df = reconcile.staged_rows(
        stage, load_result.files, EMPLOYEES.file_format, EMPLOYEE_TEXT_COLUMNS
    )
    return load_result.files, staged_df, employees.read()


def load_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged employee rows that are missing from the target table after the load."""
    _, staged_df, loaded_df = _prepare_reconciliation_inputs(spark, data_dir)
    return reconcile.missing_rows(staged_df, loaded_df, EMPLOYEE_TEXT_COLUMNS)


LOAD_MISSING_ROWS_SQL = f"""
    WITH staged AS (SELECT file_path, bad, list_resize(f, 5) AS f FROM ({_RECORDS_SQL}))
    SELECT DISTINCT file_path, {sql.alias_fields(EMPLOYEE_TEXT_COLUMNS)}
    FROM staged
    QUALIFY bool_and(bad) OVER (PARTITION BY f)
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the employee load against its source files by row counts and missing rows.

    The files and the table are re-read, so the check is independent of the load's own metrics. A
    file is reconciled when its loaded row count equals its source record count.
    """
    return reconcile.reconcile(
        *_prepare_reconciliation_inputs(spark, data_dir), EMPLOYEE_TEXT_COLUMNS
    )


LOAD_RECONCILIATION_SQL = f"""
    SELECT
        file_path,
        records AS staged_rows,
        records - errors AS loaded_rows,
        coalesce(missing, 0) AS missing_rows,
        errors = 0 AS reconciled
    FROM ({_FILES_SQL})
    LEFT JOIN (SELECT file_path, count(*) AS missing FROM ({LOAD_MISSING_ROWS_SQL}) GROUP BY ALL)
        USING (file_path)
"""
