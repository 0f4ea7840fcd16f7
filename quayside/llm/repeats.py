"""Corpus-wide deduplication of lines, paragraphs and passages by hashing.

Units are normalised, hashed and grouped by digest, and all but the first occurrence are removed.
Only digests and offsets are aggregated; the results are joined back to the texts on doc_id.

A passage pasted into the middle of a line changes that line's digest, so line-level hashing would
miss it. Fixed-size sliding windows of words are therefore deduplicated too, without generating a
row per word. Each window selects a content-defined anchor, as in winnowing (Schleimer, Wilkerson
and Aiken, SIGMOD 2003), and consecutive windows with the same anchor form a segment, which is
hashed like a line. Windows are compared individually only where different segments share an
anchor, such as at passage boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from quayside.llm.text_units import SHORT_UNIT, UNITS_TYPE, DedupConfig
from quayside.llm.words import blocks, map_texts, make_text_udf
from quayside.operators.grouping import aggregate_by_key
from quayside.tables.workspace import materialize

_WHITESPACE = " \t\n\v\f\r"
_WHITESPACE_PATTERN = re.compile(f"[{_WHITESPACE}]*")


def find_duplicate_spans(
    documents: DataFrame, units: DedupConfig = DedupConfig()
) -> DataFrame:
    """Find every occurrence of a unit or passage after the first, ranked by doc_id and offset.

    Returns doc_id, start and end (code point offsets in the original text, end exclusive), plus
    kept_doc_id and kept_start of the first occurrence. Spans may overlap. Digests are 64-bit: among
    a trillion units, about one in forty million is affected by a hash collision.
    """
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    doc_units = texts.select(
        "doc_id", make_text_udf(units.find, UNITS_TYPE)("text").alias("units")
    )
    occurrences = materialize(doc_units, "units").select("doc_id", inline("units"))
    candidates = materialize(_filter_shared_anchors(occurrences), "shared-units")
    unit_counts = aggregate_by_key(
        candidates,
        ["anchor", "context"],
        _first_occurrence(),
        count("*").alias("times"),
    )
    is_exempt = (col("context") == SHORT_UNIT) & (col("times") < units.min_times)
    first_occurrences = materialize(
        unit_counts.where(~is_exempt).drop("times"), "earliest-units"
    )
    spans = _select_later_occurrences(
        candidates.join(first_occurrences, ["anchor", "context"])
    )
    if not units.passage_words:
        return spans
    windows = _materialize_windows(
        texts, _filter_shared_anchors(first_occurrences).select("kept.*"), units
    )
    return spans.union(
        _select_later_occurrences(
            windows.join(
                aggregate_by_key(windows, ["digest"], _first_occurrence()), "digest"
            )
        )
    )


def remove_duplicate_spans(
    documents: DataFrame, units: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return every row of ``documents`` (doc_id, text) with duplicate spans removed from its text.

    ``removed`` lists the start and end offsets of the removed spans in the original text, including
    any whitespace removed with them, and ``removed_chars`` is their total length. Existing columns
    with these names are overwritten; other columns are preserved. Null or empty texts and rows with
    a null doc_id are unchanged. A fully duplicated text becomes empty. Rows that share a doc_id must
    be identical: they count as one document and all of them are returned.
    """
    grouped_spans = find_duplicate_spans(documents, units).groupBy("doc_id")
    doc_spans = grouped_spans.agg(
        sort_array(collect_set(struct("start", "end"))).alias("removed")
    )
    base_df = documents.drop("removed", "removed_chars")
    joined_df = base_df.join(doc_spans, "doc_id", "left").select(
        base_df["*"], "removed"
    )
    removed_chars = aggregate(
        "removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return map_texts(
        joined_df, _remove_spans_from_batches, joined_df.schema
    ).withColumn("removed_chars", removed_chars)


def _filter_shared_anchors(units: DataFrame) -> DataFrame:
    shared_anchors = aggregate_by_key(
        units, ["anchor"], count("*").alias("times")
    ).where("times > 1")
    return units.join(shared_anchors, "anchor", "left_semi")


def _first_occurrence() -> Column:
    return F.min(struct("doc_id", "start", "end")).alias("kept")


def _select_later_occurrences(occurrences: DataFrame) -> DataFrame:
    # In periodic text a passage overlaps its own first occurrence, which must be left intact.
    start = expr("if(doc_id = kept.doc_id, greatest(start, kept.end), start)")
    duplicates = occurrences.withColumn("start", start).where("start < end")
    return duplicates.selectExpr(
        "doc_id",
        "start",
        "end",
        "kept.doc_id AS kept_doc_id",
        "kept.start AS kept_start",
    )


def _materialize_windows(
    texts: DataFrame, segments: DataFrame, units: DedupConfig
) -> DataFrame:
    """Materialize doc_id, digest, start and end for every window in the given segments."""
    spans = collect_list(struct("start", "end")).alias("spans")
    joined_df = texts.join(
        materialize(segments.groupBy("doc_id").agg(spans), "stretches"), "doc_id"
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, digest bigint, start int, end int"
    return materialize(
        map_texts(joined_df, partial(_hash_window_batches, units=units), schema),
        "windows",
    )


def _hash_window_batches(
    batches: Iterator[pa.RecordBatch], units: DedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, row_indices = (
            batch["text"].to_pylist(),
            batch["spans"].value_parent_indices().to_numpy(),
        )
        starts, ends = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        segments = (
            texts[row_idx][start:end]
            for row_idx, start, end in zip(row_indices, starts, ends)
        )
        segment_array = pa.array(segments, pa.large_string())
        for block in blocks(segment_array):
            segment_idx, digest, start, end = units.windows(segment_array[block])
            doc_id = batch["doc_id"].take(row_indices[block][segment_idx])
            offset = starts[block][segment_idx]
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "digest": digest,
                    "start": start + offset,
                    "end": end + offset,
                }
            )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["removed"].to_pylist()):
            merged_spans = _merge_spans(text, spans) if text and spans else []
            retained_spans = batched([0, *chain.from_iterable(merged_spans), None], 2)
            texts.append(
                text and "".join(text[start:end] for start, end in retained_spans)
            )
            removed.append(merged_spans)
        updated_columns = {"text": texts, "removed": removed}
        columns = [
            updated_columns.get(name, batch[name]) for name in batch.schema.names
        ]
        yield pa.record_batch(columns, schema=batch.schema)


def _merge_spans(text: str, spans: list[dict]) -> list[tuple[int, int]]:
    """Merge spans separated only by whitespace and extend each over the whitespace on one side."""
    merged: list[list[int]] = []
    for span in spans:
        if (
            merged
            and span["start"] <= _WHITESPACE_PATTERN.match(text, merged[-1][1]).end()
        ):
            merged[-1][1] = max(merged[-1][1], span["end"])
        else:
            merged.append([span["start"], span["end"]])
    extended, previous_end = [], 0
    for start, end in merged:
        padded_start = previous_end + len(text[previous_end:start].rstrip(_WHITESPACE))
        padded_end = previous_end = _WHITESPACE_PATTERN.match(text, end).end()
        if padded_start == 0 or padded_end == len(text):
            extended.append((padded_start, padded_end))
        elif text.count("\n", padded_start, start) > text.count("\n", end, padded_end):
            extended.append((start, padded_end))
        else:
            extended.append((padded_start, end))
    return extended
