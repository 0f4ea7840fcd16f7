"""MERGE for DataFrames: merge a source into a target by key, evaluating clauses in order.

Conditions and values refer to the two sides as ``target.<column>`` and ``source.<column>``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from quayside.operators.grouping import aggregate_by_key

# The column in which :func:`merge_with_actions` records the action applied to each row.
ACTION_COLUMN = "_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


@dataclass(frozen=True)
class Update:
    """When matched, assign ``values``; by default, update every column shared with the source."""

    values: Mapping[str, Column] | None = None
    when: Column | None = None


@dataclass(frozen=True)
class Delete:
    """When matched, delete the target row."""

    when: Column | None = None


@dataclass(frozen=True)
class Insert:
    """When not matched, insert the source row, with ``values`` overriding or adding columns."""

    values: Mapping[str, Column] | None = None
    when: Column | None = None


MergeClause = Update | Delete | Insert
UPSERT_CLAUSES = (Update(), Insert())


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    clauses: Sequence[MergeClause] = UPSERT_CLAUSES,
    latest_by: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source_df`` into ``target_df``, applying the first matching clause to each row.

    The target may have duplicate keys. Duplicate source keys require ``latest_by``, which keeps the
    row with the greatest values in those columns. Without it they fail the job at execution time,
    as null source keys always do.
    """
    merged_df = merge_with_actions(
        target_df, source_df, key_columns, clauses, latest_by
    )
    return merged_df.where(col(ACTION_COLUMN) != DELETED).drop(ACTION_COLUMN)


def merge_with_actions(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    clauses: Sequence[MergeClause] = UPSERT_CLAUSES,
    latest_by: Sequence[str] = (),
    keep_unmatched: bool = True,
) -> DataFrame:
    """Like :func:`merge`, but retain deleted rows and add ``ACTION_COLUMN``.

    If ``keep_unmatched`` is false, target rows with no matching source key are excluded.
    """
    for clause in clauses:
        validate_assignment_columns(target_df, getattr(clause, "values", None) or {})
    source_values = {
        name: col(f"source.{name}")
        for name in target_df.columns
        if name in source_df.columns
    }
    deduped_source_df = _ensure_unique_keys(source_df, key_columns, latest_by).alias(
        "source"
    )
    join_condition = [
        col(f"target.{name}") == col(f"source.{name}") for name in key_columns
    ]

    # Use a left join plus an anti join, because Spark cannot split hot keys in a full outer join.
    joined_df = target_df.alias("target").join(
        deduped_source_df, join_condition, "left" if keep_unmatched else "inner"
    )
    matched_clauses = [clause for clause in clauses if not isinstance(clause, Insert)]
    is_matched = col(f"source.{key_columns[0]}").isNotNull()
    target_values = {name: col(f"target.{name}") for name in target_df.columns}
    matched_exprs = [
        F.when(
            is_matched & _clause_condition(clause),
            _build_matched_row(target_df.schema, clause, target_values, source_values),
        )
        for clause in matched_clauses
    ]
    merged_df = joined_df.select(
        coalesce(*matched_exprs, _row(target_df.schema, target_values, KEPT)).alias(
            "row"
        )
    )

    insert_exprs = [
        F.when(
            _clause_condition(clause),
            _row(target_df.schema, source_values | dict(clause.values or {}), INSERTED),
        )
        for clause in clauses
        if isinstance(clause, Insert)
    ]
    if insert_exprs:
        existing_keys_df = aggregate_by_key(
            joined_df.select("target.*"), key_columns
        ).alias("target")
        inserts_df = deduped_source_df.join(
            existing_keys_df, join_condition, "left_anti"
        ).select(coalesce(*insert_exprs))
        merged_df = merged_df.union(inserts_df.toDF("row").where("row IS NOT NULL"))
    return merged_df.select("row.*")


def validate_assignment_columns(
    df: DataFrame, assignments: Mapping[str, object]
) -> None:
    """Raise ``ValueError`` if an assignment targets a column that is not in ``df``."""
    if unknown_columns := sorted(set(assignments) - set(df.columns)):
        raise ValueError(f"the table has no column {', '.join(unknown_columns)}")


def _ensure_unique_keys(
    source_df: DataFrame, key_columns: Sequence[str], latest_by: Sequence[str]
) -> DataFrame:
    sort_columns = [
        *latest_by,
        *(name for name in source_df.columns if name not in (*key_columns, *latest_by)),
    ]
    grouped_df = aggregate_by_key(
        source_df,
        key_columns,
        F.max(struct(*sort_columns)).alias("_row"),
        count("*").alias("_n"),
    )
    is_valid = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key_columns))
    if not latest_by:
        is_valid = is_valid & (col("_n") == 1)
    error_message = concat(
        lit("null or repeated key in the source: "), to_json(struct(*key_columns))
    )
    return grouped_df.where(assert_true(is_valid, error_message).isNull()).select(
        *key_columns, "_row.*"
    )


def _clause_condition(clause: MergeClause) -> Column:
    return lit(True) if clause.when is None else clause.when


def _build_matched_row(
    schema: StructType,
    clause: Update | Delete,
    target_values: dict[str, Column],
    source_values: dict[str, Column],
) -> Column:
    if isinstance(clause, Delete):
        return _row(schema, target_values, DELETED)
    assignments = source_values if clause.values is None else clause.values
    return _row(schema, {**target_values, **assignments}, UPDATED)


def _row(schema: StructType, values: Mapping[str, Column], action: str) -> Column:
    columns = [
        lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return struct(*columns, lit(action).alias(ACTION_COLUMN))
