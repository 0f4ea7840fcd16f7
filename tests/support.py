"""Shared test helpers. All names, addresses and records in the tests are synthetic."""

from __future__ import annotations

import io
import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from typing import NamedTuple
from unittest.mock import patch

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from quayside.frames import create_local_df
from quayside.tables.filesystem import FileSystem

LOG_SCHEMA = """row_id bigint, commit_seq bigint, commit_time timestamp_ntz, change_action string,
    is_update boolean, member_id bigint, tier string, fee int"""


class LogRecord(NamedTuple):
    row_id: int
    commit_seq: int
    commit_time: datetime
    change_action: str
    is_update: bool
    member_id: int
    tier: str | None
    fee: int | None


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Count rows as tuples for order-independent comparisons that preserve duplicates."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(df: DataFrame, col_name: str) -> list:
    """Return one column's values in ascending order."""
    return [row[0] for row in df.select(col_name).orderBy(col_name).collect()]


def evaluate_column_function(
    spark: SparkSession,
    func: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.repartition(1).select("value", func(col("value"))).collect())


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def crash_on_commit(table_path: str) -> Iterator[None]:
    """Simulate a crash just before a write to the table commits and assert the block raises."""
    original_rename = FileSystem.rename

    def failing_rename(self, source: str, destination: str) -> None:
        if destination.startswith(f"{table_path}/versions/"):
            raise OSError("simulated crash")
        original_rename(self, source, destination)

    with patch.object(FileSystem, "rename", failing_rename), pytest.raises(
        Exception, match="simulated"
    ):
        yield


def generate_change_log(seed: int, num_commits: int = 12) -> list[LogRecord]:
    """Generate a change log with member ID skew, tied timestamps, nulls and reverted changes."""
    rng, state, log = random.Random(seed), {}, []

    def random_tier_and_fee() -> tuple:
        return rng.choice(["trial", "basic", None]), rng.choice([0, 45, 90, None])

    for commit_seq in range(1, num_commits + 1):
        commit_info = (
            commit_seq,
            datetime(2024, 3, 10, 1) + timedelta(minutes=commit_seq // 2 * 30),
        )
        for row_id in rng.sample(sorted(state), len(state) // 2):
            is_update = rng.random() < 0.7
            old_payload = state.pop(row_id)
            log.append(
                LogRecord(row_id, *commit_info, "DELETE", is_update, *old_payload)
            )
            if is_update:
                state[row_id] = (old_payload[0], *random_tier_and_fee())
                log.append(
                    LogRecord(row_id, *commit_info, "INSERT", True, *state[row_id])
                )
        for row_id in range(commit_seq * 10, commit_seq * 10 + 4):
            state[row_id] = (
                rng.choice([0, 0, 0, *range(1, 7)]),
                *random_tier_and_fee(),
            )
            log.append(LogRecord(row_id, *commit_info, "INSERT", False, *state[row_id]))
    return log


def compute_state_from_log(
    log: Iterable[LogRecord], max_commit_seq: float = float("inf")
) -> dict[int, tuple]:
    """Replay the log through `max_commit_seq` and return each live row's payload by row ID."""
    state = {}
    for record in log:
        if record.commit_seq <= max_commit_seq:
            state.pop(record.row_id, None)
            if record.change_action == "INSERT":
                state[record.row_id] = (record.member_id, record.tier, record.fee)
    return state


def compute_expected_clusters(id_map: Iterable[tuple]) -> list[tuple[str, str, int]]:
    """Cluster (hash, person IDs) pairs into (person ID, minimum ID in cluster, cluster size)."""
    ids_by_hash: dict[str, set] = {}
    for hash_value, person_ids in id_map:
        if hash_value:
            ids_by_hash.setdefault(hash_value, set()).update(
                set(person_ids or ()) - {None}
            )
    cluster_by_id: dict[str, set] = {}
    for person_ids in ids_by_hash.values():
        merged = person_ids.union(
            *(cluster_by_id.get(person_id, ()) for person_id in person_ids)
        )
        cluster_by_id.update(dict.fromkeys(merged, merged))
    return [
        (person_id, min(cluster), len(cluster))
        for person_id, cluster in cluster_by_id.items()
    ]
