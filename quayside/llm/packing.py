"""Bin-packs document pieces into training sequences without splitting them further.

Packing is global across the corpus and aims to minimize the number of sequences. Only the length
histogram, which has at most ``capacity`` rows, is collected to the driver. The resulting plan gives
each length an ordered list of slots, and each piece is assigned the slot matching its rank among
pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.frames import column
from quayside.llm.packing_plan import PackingPattern, plan_sequences
from quayside.llm.words import offsets
from quayside.session import get_shuffle_partitions
from quayside.tables.workspace import materialize


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and length.

    Sequence ids start at 0, and the pieces in a sequence are contiguous from offset 0. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved. Every row,
    including duplicates, gets its own slot, and empty input gives empty output. Raises ValueError
    if any length is null or not between 1 and ``capacity``.
    """
    passthrough_cols = [
        column(name) for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    # Lengths can be heavily skewed, so rank within shards and then add each shard's offset.
    shard = pmod(
        xxhash64("doc_id", "piece"), get_shuffle_partitions(pieces.sparkSession)
    )
    sharded_df = pieces.select(
        "length", shard.alias("shard"), struct(*passthrough_cols).alias("row")
    )
    sharded_df = materialize(sharded_df, "pieces")

    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(sharded_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    lookup_slot = _build_slot_lookup(plan_sequences(counts, capacity))

    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", (cumulative_count - col("count")).alias("before"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("before") + row_number().over(shard_window) - 1
    return (
        sharded_df.join(shard_offsets, ["length", "shard"])
        .select("row", "length", rank.alias("rank"))
        .select("row", lookup_slot("length", "rank").alias("slot"))
        .select("row.*", "slot.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    ``pieces`` lists each piece's offset, length and doc_id in order, so a trainer can build its
    attention mask. Group size is bounded by the number of tokens in a sequence.
    """
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _build_slot_lookup(plan: Sequence[PackingPattern]) -> Callable[[str, str], Column]:
    """Return a UDF that maps a length and a rank within that length to sequence_id and offset."""
    runs, first_sequence = [], 0
    for pattern in plan:
        offset = 0
        for length, num_pieces in pattern.runs:
            runs.append((length, first_sequence, offset, num_pieces, pattern.sequences))
            offset += length * num_pieces
        first_sequence += pattern.sequences
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    lengths, first_sequences, first_offsets, pieces_per_sequence, sequence_counts = (
        run_table.T
    )
    first_slots = offsets(pieces_per_sequence * sequence_counts)

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        slot = (
            first_slots[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        run = np.searchsorted(first_slots, slot, side="right") - 1
        sequence, position = np.divmod(
            slot - first_slots[run], pieces_per_sequence[run]
        )
        arrays = [
            first_sequences[run] + sequence,
            first_offsets[run] + position * lengths[run],
        ]
        return pa.StructArray.from_arrays(arrays, ["sequence_id", "offset"])

    return lookup_slot
