"""Vectorized word tokenization of text blocks within a task, avoiding a Python object per word.

Most per-word work (hashing, tokenizing, scoring) gives the same result for every occurrence.
Operators compute it once per distinct word in a block and map the results back by array indexing.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

# A block's intermediate arrays use up to 70 times as much memory as its input text.
BLOCK_BYTES = 1024 * 1024
# Stay just under 8 MiB, above which Arrow would double the batch buffer.
_BATCH_BYTES = int(7.6 * 1024 * 1024)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of texts split on ASCII whitespace. Nulls are treated as empty.

    Word ``i`` is ``vocabulary[ids[i]]`` and spans ``data[starts[i]:ends[i]]``. Text ``t`` starts
    at ``data[origins[t]]`` and contains the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        encoded = to_utf8_bytes(texts)
        data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
        origins = 1 + offsets([len(text) + 1 for text in encoded])
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        words = pa.LargeStringArray.from_buffers(
            len(starts),
            pa.py_buffer(offsets(ends - starts)),
            pa.py_buffer(data[is_word_byte]),
        ).dictionary_encode()
        bounds = np.searchsorted(starts, origins)
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            bounds,
            data,
            origins,
            starts,
            ends,
        )

    @property
    def text_count(self) -> int:
        return len(self.bounds) - 1

    def respelled(self, replacements: pa.Array) -> Words:
        """Replace each vocabulary entry and deduplicate the resulting vocabulary."""
        merged = replacements.dictionary_encode()
        return replace(
            self, vocabulary=merged.dictionary, ids=merged.indices.to_numpy()[self.ids]
        )

    def folded(self) -> Words:
        """Lowercase each word and strip its leading and trailing ASCII punctuation."""
        return self.respelled(
            pc.ascii_trim(pc.utf8_lower(self.vocabulary), string.punctuation)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_utf8_bytes(self.vocabulary)), np.uint64
        )

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct word ids, their counts, and the per-text offsets."""
        size = max(1, len(self.vocabulary))
        pairs, counts = np.unique(
            owners(self.bounds) * size + self.ids, return_counts=True
        )
        return (
            pairs % size,
            counts,
            np.searchsorted(pairs, np.arange(len(self.bounds)) * size),
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts, about ``block_bytes`` at a time."""
    _limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in blocks(texts, block_bytes)]
        )

    # Prevent filter pushdown below the projection, which would evaluate the UDF twice.
    return process_blocks.asNondeterministic()


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` over rows of whole texts, by default a few blocks per batch."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the batch size if unset, so tasks don't hold several copies of a large default batch."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, _BATCH_BYTES)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Release unused Arrow memory from earlier batches, then slice a batch on text boundaries."""
    pa.default_memory_pool().release_unused()
    return split_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes)


def split_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices that each cost at most ``limit``, excluding the first item."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // limit)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(costs)])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def offsets(lengths) -> np.ndarray:
    """Return the boundary offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
