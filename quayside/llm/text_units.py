"""Splits a task's texts into the hashed units that ``repeats`` deduplicates across the corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.words import Words, owners

UNITS_TYPE = "array<struct<anchor: bigint, context: bigint, start: int, end: int>>"
# Context value that marks a unit with fewer than ``min_words`` words.
SHORT_UNIT = 1

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)
# Anchor length as a fraction of the window. Shorter anchors produce fewer segments, but more
# segments that share an anchor.
_ANCHOR_FRACTION = 0.4


@dataclass(frozen=True)
class DedupConfig:
    """Settings that define which text counts as a duplicate.

    A unit is a line or, with ``paragraphs``, a group of lines delimited by blank lines. Matching
    ignores case, Unicode normal form, whitespace and punctuation around words. Every unit is
    compared, but one that has fewer than ``min_words`` words and occurs fewer than ``min_times``
    times in the corpus, such as a greeting, is exempt from removal. ``min_words=1`` exempts nothing.

    Duplicate passages of at least ``passage_words`` words are also detected in full, regardless of
    line breaks. Set it to None to compare whole units only.
    """

    paragraphs: bool = False
    min_words: int = 8
    passage_words: int | None = 50
    min_times: int = 10

    def find(self, texts: pa.Array) -> pa.Array:
        """Return each text's units and segments (``UNITS_TYPE``), with code point offsets.

        Duplicates have the same anchor and context. A unit's anchor is its own digest, and its
        context is 0 or ``SHORT_UNIT``.
        """
        words, hashes = _normalize_and_hash(texts)
        parts = [self._whole_units(words, hashes)]
        if self.passage_words and len(window_starts := self._window_firsts(words)):
            parts.append(self._stretches(hashes, window_starts))
        anchors, contexts, starts, ends = map(np.concatenate, zip(*parts))
        fields = [anchors, contexts, *_get_code_point_offsets(words, starts, ends)]
        units = pa.StructArray.from_arrays(
            fields, ["anchor", "context", "start", "end"]
        )
        order = np.argsort(starts, kind="stable")
        bounds = np.searchsorted(starts[order], words.bounds)
        return pa.ListArray.from_arrays(bounds, units.take(order))

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text index, digest, start and end of every ``passage_words``-word window."""
        words, hashes = _normalize_and_hash(texts)
        starts = self._window_firsts(words)
        ends = starts + self.passage_words
        digests = _hash_word_runs(hashes, starts, ends)
        return (
            owners(words.bounds)[starts],
            digests,
            *_get_code_point_offsets(words, starts, ends),
        )

    def _whole_units(self, words: Words, hashes: np.ndarray):
        break_indices = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        if self.paragraphs:
            break_indices = break_indices[1:][np.diff(break_indices) == 0]
        bounds = np.union1d(break_indices, words.bounds)
        starts, ends = bounds[:-1], bounds[1:]
        digests = [
            xxhash.xxh3_64_intdigest(hashes[start:end])
            for start, end in zip(starts, ends)
        ]
        anchors = np.array(digests, np.uint64).view(np.int64)
        return (
            anchors,
            np.where(ends - starts < self.min_words, SHORT_UNIT, 0),
            starts,
            ends,
        )

    def _window_firsts(self, words: Words) -> np.ndarray:
        remaining_words = words.bounds[1:][owners(words.bounds)] - np.arange(
            len(words.ids)
        )
        return np.flatnonzero(remaining_words >= self.passage_words)

    def _stretches(self, hashes: np.ndarray, window_starts: np.ndarray):
        """Merge windows into segments by the position of their anchor (the minimum-hash n-gram)."""
        anchor_length = max(1, int(_ANCHOR_FRACTION * self.passage_words))
        ngram_starts = np.arange(len(hashes) - anchor_length + 1)
        ngram_hashes = _hash_word_runs(
            hashes, ngram_starts, ngram_starts + anchor_length
        )
        min_offsets = sliding_window_view(
            ngram_hashes, self.passage_words - anchor_length + 1
        ).argmin(axis=1)
        anchor_positions = window_starts + min_offsets[window_starts]
        first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        starts = window_starts[first_windows]
        ends = (
            starts
            + np.diff(first_windows, append=len(window_starts))
            + self.passage_words
            - 1
        )
        return (
            ngram_hashes[anchor_positions[first_windows]],
            _hash_word_runs(hashes, starts, ends),
            starts,
            ends,
        )


def _normalize_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the normalised words and their hashes."""
    words = Words.of(texts).folded()
    words = words.respelled(pc.utf8_normalize(words.vocabulary, "NFKD"))
    return words, words.vocabulary_hashes()[words.ids]


def _hash_word_runs(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the polynomial rolling hash of each word range from a difference of prefix sums."""
    powers, inverse_powers = (
        np.full(len(hashes), factor, np.uint64).cumprod()
        for factor in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.insert((hashes * powers).cumsum(), 0, 0)
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _get_code_point_offsets(words: Words, starts: np.ndarray, ends: np.ndarray):
    """Convert word ranges to start and end code point offsets within their texts."""
    continuation_positions = np.flatnonzero(words.data >> 6 == 0b10)
    text_byte_starts = words.origins[owners(words.bounds)[starts]]
    text_start, start, end = (
        (byte_offsets - np.searchsorted(continuation_positions, byte_offsets)).astype(
            np.int32
        )
        for byte_offsets in (
            text_byte_starts,
            words.starts[starts],
            words.ends[ends - 1],
        )
    )
    return start - text_start, end - text_start
