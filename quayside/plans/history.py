"""Time travel and change data capture (CDC) for the members table, based on its change log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from quayside.frames import read_table, union_with_label
from quayside.operators import changes, history
from quayside.plans import fragments as sql
from quayside.tables.workspace import Workspace

_AS_OF_TIME = datetime(2024, 2, 10, 12)
_PAYLOAD_COLUMNS = (
    "member_id",
    "full_name",
    "email",
    "full_address",
    "tier",
    "fee",
    "signup_date",
)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_log")


def _change_records_sql(old_sql: str, new_sql: str) -> str:
    return f"""
        WITH old_rows AS ({old_sql}), new_rows AS ({new_sql}), records AS (
            SELECT 'DELETE' AS change_action, * FROM (FROM old_rows EXCEPT FROM new_rows)
            UNION ALL
            SELECT 'INSERT', * FROM (FROM new_rows EXCEPT FROM old_rows)
        )
        SELECT
            row_id,
            change_action,
            count(*) OVER (PARTITION BY row_id) = 2 AS is_update,
            {", ".join(_PAYLOAD_COLUMNS)}
        FROM records
    """


def _snapshot_sql(predicate: str = "true") -> str:
    return f"SELECT row_id, {', '.join(_PAYLOAD_COLUMNS)} FROM ({sql.live_members_sql(predicate)})"


def _net_changes_sql(range_predicate: str) -> str:
    before_images_sql = f"""
        SELECT row_id, {", ".join(_PAYLOAD_COLUMNS)}
        FROM member_log
        WHERE {range_predicate}
        QUALIFY change_action = 'DELETE'
            AND row_number() OVER (PARTITION BY row_id ORDER BY commit_seq, change_action) = 1
    """
    return _change_records_sql(before_images_sql, _snapshot_sql(range_predicate))


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes per row for commits 41 to 80, without consuming them.

    An update is a DELETE of the old values and an INSERT of the new ones. Rows that were inserted
    and then deleted, or reverted, are omitted to minimize the changes a replica has to apply.
    """
    return changes.net_changes(_log(spark, data_dir), after=40, until=80)


NET_CHANGES_SQL = _net_changes_sql("commit_seq BETWEEN 41 AND 80")


def changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes per row for all commits after a timestamp."""
    return changes.net_changes(_log(spark, data_dir), after=_AS_OF_TIME)


CHANGES_SINCE_SQL = _net_changes_sql("commit_time > '2024-02-10 12:00:00'")


def append_only_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows first inserted after a timestamp, ignoring later updates and deletes.

    This suits consumers that only need new rows. Rows have their originally inserted values.
    """
    return changes.get_appended_rows(_log(spark, data_dir), after=_AS_OF_TIME)


APPEND_ONLY_CHANGES_SQL = f"""
    SELECT row_id, commit_seq, {", ".join(_PAYLOAD_COLUMNS)}
    FROM member_log
    WHERE commit_time > '2024-02-10 12:00:00' AND change_action = 'INSERT' AND NOT is_update
"""


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members as of a timestamp, ten minutes before now, and just before commit 80.

    Each snapshot is labeled in the as_of column and reconstructed from the change log alone, so no
    snapshots need to be stored.
    """
    log_df = _log(spark, data_dir)
    now = datetime(2024, 2, 26)
    as_of_points = {
        "at_time": _AS_OF_TIME,
        "at_offset": now - timedelta(seconds=600),
        "before_commit": changes.before_commit(80),
    }
    snapshots = {
        label: changes.get_snapshot_at(log_df, as_of)
        for label, as_of in as_of_points.items()
    }
    return union_with_label("as_of", snapshots)


TABLE_AS_OF_SQL = f"""
    SELECT 'at_time' AS as_of, * FROM ({_snapshot_sql("commit_time <= '2024-02-10 12:00:00'")})
    UNION ALL
    SELECT 'at_offset', * FROM ({_snapshot_sql("commit_time <= '2024-02-25 23:50:00'")})
    UNION ALL
    SELECT 'before_commit', * FROM ({_snapshot_sql("commit_seq < 80")})
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members added, removed or changed since commit 40, with the changed columns.

    The diff uses only the two snapshots, so it also works for tables without a change log. Values
    are compared with null-safe equality.
    """
    log_df = _log(spark, data_dir)
    old_df = changes.get_snapshot_at(log_df, 40)
    new_df = changes.get_snapshot_at(log_df)
    return changes.compare_snapshots(old_df, new_df, ["row_id"]).selectExpr(
        "row_id",
        "difference",
        "changed_columns",
        "old.fee AS old_fee",
        "new.fee AS new_fee",
    )


_CHANGED_COLUMNS_SQL = " || ".join(
    f"if(earlier.{name} IS DISTINCT FROM later.{name}, ['{name}'], [])"
    for name in _PAYLOAD_COLUMNS
)
SNAPSHOT_DIFF_SQL = f"""
    SELECT
        row_id,
        CASE
            WHEN earlier.row_id IS NULL THEN 'added'
            WHEN later.row_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS difference,
        if(difference = 'changed', {_CHANGED_COLUMNS_SQL}, []) AS changed_columns,
        earlier.fee AS old_fee,
        later.fee AS new_fee
    FROM ({_snapshot_sql("commit_seq <= 40")}) AS earlier FULL JOIN ({_snapshot_sql()}) AS later USING (row_id)
    WHERE difference != 'changed' OR len(changed_columns) > 0
"""


def restore_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revert commit 80 and all later commits by appending a single commit, and return its records.

    History is preserved, so the restore can itself be reverted and consumers see it as ordinary
    changes.
    """
    log_table = Workspace(spark).table("member_log")
    log_table.replace(_log(spark, data_dir))
    appended_df = changes.restore(log_table, changes.before_commit(80))
    return appended_df.select(
        "row_id", "change_action", "commit_seq", "is_update", *_PAYLOAD_COLUMNS
    )


RESTORE_STATE_SQL = f"""
    SELECT
        row_id,
        change_action,
        (SELECT max(commit_seq) + 1 FROM member_log) AS commit_seq,
        * EXCLUDE (row_id, change_action)
    FROM ({_change_records_sql(_snapshot_sql(), _snapshot_sql("commit_seq < 80"))})
"""


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 member dimension with validity intervals and surrogate keys.

    This enables point-in-time joins from fact tables. Each version is valid until the member's next
    version starts, and the latest has a null end time.
    """
    attribute_columns = ["full_name", "email", "full_address"]
    versions_df = history.extract_versions(
        _log(spark, data_dir), "member_id", attribute_columns
    )
    dimension_df = history.add_validity_intervals(versions_df, "member_id").select(
        *history.VERSION_ID_COLUMNS,
        history.surrogate_key("member_id").alias("history_sk"),
        "member_id",
        *attribute_columns,
        substring_index("full_address", " ", -1).alias("postal_code"),
        history.START,
        history.END,
    )
    return Workspace(spark).store("member_history", dimension_df)


SCD2_HISTORY_SQL = f"""
    SELECT
        row_id,
        commit_seq,
        member_id || '-' || epoch_ms(date_trunc('millisecond', commit_time)) AS history_sk,
        member_id,
        full_name,
        email,
        full_address,
        string_split(full_address, ' ')[-1] AS postal_code,
        record_start_time,
        record_end_time
    FROM ({sql.MEMBER_VERSIONS})
"""
