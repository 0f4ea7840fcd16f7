"""Weighted MinHash document fingerprints using consistent weighted sampling.

Follows Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching" (ICDM 2010). Two
texts collide on a sample with probability sum(min(u, v)) / sum(max(u, v)) over their term weights u
and v, which is their generalised Jaccard similarity. No shuffle is required.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, length, lit, sequence, when

from quayside.llm.words import Words, make_text_udf

SAMPLE_BYTES = 2

# Batch terms so their random draws fit in CPU cache, and samples to bound memory use per block.
_TERM_BATCH_SIZE = 512
_SAMPLE_BATCH_SIZE = 64
# Random draws dominate the cost, and larger blocks amortise each draw over more texts.
_BLOCK_BYTES = 4 * 1024 * 1024


def fingerprint(text: Column | str, num_samples: int = 64, seed: int = 0) -> Column:
    """Return the binary signature of the full text, with ``SAMPLE_BYTES`` bytes per sample.

    Terms are case-folded words stripped of surrounding punctuation. A term that occurs n times has
    weight 1 + ln n, so that stop words do not dominate. The signature is independent of the corpus:
    identical texts get the same one in any table. Null or wordless texts get an all-zero signature.
    """
    salts = (
        np.random.SeedSequence(seed)
        .generate_state(5 * num_samples)
        .reshape(5, 1, num_samples)
    )
    return make_text_udf(
        partial(_compute_signatures, salts=salts), "binary", _BLOCK_BYTES
    )(text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity from two signatures; null if either is null."""
    width = lit(SAMPLE_BYTES)
    positions = sequence(lit(1), length(left), width)
    matches = F.filter(
        positions, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return when(right.isNotNull(), array_size(matches) / array_size(positions))


def _compute_signatures(texts: pa.Array, salts: np.ndarray) -> pa.Array:
    words = Words.of(texts).folded()
    ids, counts, bounds = words.counted()
    # Deduplicate (count, term) pairs so texts with the same term weight reuse its random draws.
    unique_pairs, pair_ids = np.unique(counts << 32 | ids, return_inverse=True)
    term_hashes = words.vocabulary_hashes()[unique_pairs & 0xFFFFFFFF]
    log_weights = np.log1p(np.log(unique_pairs >> 32)).astype(np.float32)

    signatures = np.zeros((words.text_count, salts.shape[-1]), f">u{SAMPLE_BYTES}")
    for batch_start in range(0, salts.shape[-1], _SAMPLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SAMPLE_BATCH_SIZE)
        log_ranks, hashes = _sample_weighted_terms(
            term_hashes, log_weights, salts[..., batch]
        )
        sample_ids = np.arange(hashes.shape[1])
        for text_idx, (start, end) in enumerate(pairwise(bounds)):
            if start < end:
                text_pairs = pair_ids[start:end]
                signatures[text_idx, batch] = hashes[
                    text_pairs[log_ranks[text_pairs].argmin(axis=0)], sample_ids
                ]
    return pa.array([signature.tobytes() for signature in signatures], pa.binary())


def _sample_weighted_terms(
    term_hashes: np.ndarray, log_weights: np.ndarray, salts: np.ndarray
):
    """Return the log rank (lowest is selected) and 16-bit hash per weighted term and sample."""
    log_ranks = np.empty((len(term_hashes), salts.shape[-1]), np.float32)
    hashes = np.empty(log_ranks.shape, np.uint16)
    low = term_hashes.astype(np.uint32)[:, None]
    high = (term_hashes >> 32).astype(np.uint32)[:, None]
    for batch_start in range(0, len(term_hashes), _TERM_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _TERM_BATCH_SIZE)
        uniform = (_mix_hashes(low[batch] ^ salts, high[batch]) >> 8 | 1).astype(
            np.float32
        ) / 2**24
        # The negative logarithm of a product of two uniform variates is Gamma(2, 1).
        width = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        step = np.floor(log_weights[batch, None] / width + uniform[4])
        log_ranks[batch] = np.log(scale) - width * (step - uniform[4] + 1)
        hashes[batch] = (
            _mix_hashes(low[batch] + step.astype(np.uint32), high[batch]) >> 16
        )
    return log_ranks, hashes


def _mix_hashes(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Mix 32-bit ``other`` into ``values`` in place, using MurmurHash3's finalizer multipliers."""
    values *= 0xCC9E2D51
    values ^= values >> 16
    values += other
    values *= 0x85EBCA6B
    values ^= values >> 13
    values *= 0xC2B2AE35
    return values
