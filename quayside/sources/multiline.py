"""Reassemble delimited records whose fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task, because parsing a line depends on
all preceding lines. However, a line can start in only three parser states, so its state transitions
(``moves``) can be precomputed for each one. A parallel prefix scan composes the transitions over a
hierarchy of blocks, then propagates the actual state back down. Each aggregation group holds at
most one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from quayside.operators.grouping import aggregate_by_key
from quayside.tables.workspace import materialize

# Parser states at a line end: between records, inside a quoted field, or after an escape character.
STATES = BETWEEN, ENCLOSED, ESCAPED = 0, 1, 2

BLOCK_SIZE = 256
_LEVELS = 3


def assemble_multiline_records(
    lines_df: DataFrame, end_states: Sequence[Column], line_end: str
) -> DataFrame:
    """Merge numbered lines into records of any length, each numbered by its first line.

    ``end_states`` gives a line's end state for each possible start state. If a record has an
    unterminated quote, its lines are left unmerged and flagged as ``unclosed``.
    """
    moves = array(
        *(
            _position(end_state, when(lit(start_state == BETWEEN), col("line_no")))
            for start_state, end_state in zip(STATES, end_states, strict=True)
        )
    )
    transitions_df = lines_df.select(
        "file_path", col("line_no").alias("place"), moves.alias("moves"), "line"
    )
    transitions_df = materialize(transitions_df, "line-moves")
    states_df = materialize(
        _scan_transitions(transitions_df, _LEVELS).select("*", "after.*").drop("after"),
        "line-states",
    )

    final_states_df = aggregate_by_key(
        states_df, ["file_path"], F.max(struct("place", "state", "start")).alias("last")
    )
    unclosed_files_df = final_states_df.where(col("last.state") == ENCLOSED)
    is_single_line = expr(f"start = place AND state = {BETWEEN}")
    is_unclosed = col("start").eqNullSafe(col("last.start"))
    line_break = when((col("state") != BETWEEN) & ~is_unclosed, line_end).otherwise("")
    fragment = struct("place", concat("line", line_break).alias("text"))
    multiline_df = (
        states_df.where(~is_single_line)
        .join(unclosed_files_df, "file_path", "left")
        .groupBy(
            "file_path",
            when(is_unclosed, col("place")).otherwise(col("start")),
            is_unclosed,
        )
        .agg(array_join(sort_array(collect_list(fragment))["text"], ""))
    )
    columns = ("file_path", "place AS line_no", "false AS unclosed", "line")
    return states_df.where(is_single_line).selectExpr(*columns).union(multiline_df)


def _scan_transitions(transitions_df: DataFrame, levels: int) -> DataFrame:
    """Prefix-scan each file, replacing ``moves`` with the ``before`` and ``after`` positions."""
    block_id = expr(f"place DIV {BLOCK_SIZE}") if levels > 1 else lit(0)
    members = sort_array(
        collect_list(struct(*transitions_df.drop("file_path").columns))
    )
    blocks_df = transitions_df.groupBy("file_path", block_id.alias("block")).agg(
        members.alias("members")
    )
    if levels == 1:
        seeded_df = blocks_df.withColumn("before", _position(lit(BETWEEN), lit(None)))
    else:
        initial_positions = (_position(lit(state), lit(None)) for state in STATES)
        block_moves = array(
            *(
                aggregate("members.moves", start, _apply_transition)
                for start in initial_positions
            )
        )
        parent_df = blocks_df.select(
            "file_path", col("block").alias("place"), block_moves.alias("moves")
        )
        block_starts_df = _scan_transitions(parent_df, levels - 1).selectExpr(
            "file_path", "place AS block", "before"
        )
        seeded_df = blocks_df.join(block_starts_df, ["file_path", "block"])
    positions = aggregate(
        "members.moves",
        array("before"),
        lambda acc, moves: concat(
            acc, array(_apply_transition(element_at(acc, -1), moves))
        ),
    )
    before, after = (
        F.slice("path", start_index, size("members")) for start_index in (1, 2)
    )
    member_positions = arrays_zip(
        "members", before.alias("before"), after.alias("after")
    )
    exploded_df = seeded_df.withColumn("path", positions).select(
        "file_path", inline(member_positions)
    )
    return exploded_df.select("file_path", "members.*", "before", "after").drop("moves")


def _position(state: Column, start: Column) -> Column:
    """Build a struct of the parser state and the current record's start line (null if unknown)."""
    return struct(state.alias("state"), start.cast("bigint").alias("start"))


def _apply_transition(position: Column, moves: Column) -> Column:
    transition = get(moves, position["state"])
    return _position(
        transition["state"], coalesce(transition["start"], position["start"])
    )
