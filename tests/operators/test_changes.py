"""Compare change log queries against a sequential replay of the log records."""

from datetime import timedelta

import pytest

from quayside.frames import create_local_df
from quayside.operators import changes
from tests.support import (
    LOG_SCHEMA,
    to_multiset,
    generate_change_log,
    compute_state_from_log,
)

RECORDS = generate_change_log(seed=6)


@pytest.fixture
def log(spark):
    return create_local_df(spark, reversed(RECORDS), LOG_SCHEMA)


def state_to_multiset(state):
    return to_multiset((row_id, *payload) for row_id, payload in state.items())


def diff_states(old_state, new_state):
    for row_id in old_state | new_state:
        if old_state.get(row_id) != new_state.get(row_id):
            for action, state in (("DELETE", old_state), ("INSERT", new_state)):
                if row_id in state:
                    yield (
                        row_id,
                        action,
                        row_id in old_state and row_id in new_state,
                        *state[row_id],
                    )


@pytest.mark.parametrize("commit", [0, 5, 12])
def test_snapshot_at_commit_matches_log_replay(log, commit):
    assert to_multiset(changes.get_snapshot_at(log, commit)) == state_to_multiset(
        compute_state_from_log(RECORDS, commit)
    )


def test_snapshot_at_timestamp_includes_all_commits_with_that_timestamp(log):
    commit_time = next(
        record.commit_time for record in RECORDS if record.commit_seq == 4
    )
    assert to_multiset(changes.get_snapshot_at(log, commit_time)) == state_to_multiset(
        compute_state_from_log(RECORDS, 5)
    )
    just_before = commit_time - timedelta(microseconds=1)
    assert to_multiset(changes.get_snapshot_at(log, just_before)) == state_to_multiset(
        compute_state_from_log(RECORDS, 3)
    )


@pytest.mark.parametrize(("after", "until"), [(0, 12), (4, 9), (7, 7)])
def test_net_changes_match_snapshot_diff(log, after, until):
    expected = to_multiset(
        diff_states(
            compute_state_from_log(RECORDS, after),
            compute_state_from_log(RECORDS, until),
        )
    )
    assert to_multiset(changes.net_changes(log, after, until)) == expected
    snapshots = changes.get_snapshot_at(log, after), changes.get_snapshot_at(log, until)
    assert (
        to_multiset(changes.derive_snapshot_changes(*snapshots, ["row_id"])) == expected
    )


def test_appended_rows_keep_originally_inserted_values(log):
    expected = [
        (record.row_id, record.commit_seq, record.member_id, record.tier, record.fee)
        for record in RECORDS
        if record.commit_seq > 8
        and record.change_action == "INSERT"
        and not record.is_update
    ]
    assert to_multiset(changes.get_appended_rows(log, after=8)) == to_multiset(expected)


def test_compare_snapshots_distinguishes_null_values_from_missing_rows(spark):
    schema = "id int, name string, fee int"
    old_df = create_local_df(
        spark, [(1, None, None), (2, None, 1), (3, None, None)], schema
    )
    new_df = create_local_df(
        spark, [(2, "", 1), (3, None, None), (4, None, None)], schema
    )
    diff_df = changes.compare_snapshots(old_df, new_df, ["id"]).drop("old", "new")
    assert to_multiset(diff_df) == to_multiset(
        [(1, "removed", []), (2, "changed", ["name"]), (4, "added", [])]
    )


def test_restore_appends_one_commit_and_preserves_history(log, workspace):
    log_table = workspace.table("log")
    log_table.replace(log)
    appended_df = changes.restore(log_table, changes.before_commit(6))
    assert {row.commit_seq for row in appended_df.collect()} == {13}
    assert to_multiset(changes.get_snapshot_at(log_table.read())) == state_to_multiset(
        compute_state_from_log(RECORDS, 5)
    )
    assert to_multiset(changes.between(log_table.read(), until=12)) == to_multiset(
        RECORDS
    )
    assert changes.restore(log_table, changes.before_commit(6)).isEmpty()
    assert log_table.version().number == 2
