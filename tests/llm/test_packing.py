import math
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.frames import create_local_df
from quayside.llm import tokens
from quayside.llm.packing import assemble_sequences, pack_pieces
from quayside.llm.packing_plan import plan_sequences
from quayside.llm.tokens import WordTokenizer, tokenize_into_pieces
from quayside.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_largest_partition_share

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [*" \n .,'!1aÉßÿİΣ́×漢", "'s", "'LL", "the", "Word", "<|endoftext|>"]


def get_vocabulary_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer()


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def assert_contiguous_packing(rows, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(database=None, deadline=None, max_examples=500)
@given(texts=st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    ids, bounds = tokenizer.encode(Words.of(pa.array(texts, pa.string())))
    actual = [ids[start:end].tolist() for start, end in pairwise(bounds)]
    assert actual == list(map(plain_ids, texts))


def test_cache_overflow_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    small_cache_tokenizer = WordTokenizer()
    for text in (generate_text(seed, 3_000) for seed in range(3)):
        assert small_cache_tokenizer.encode(Words.of(pa.array([text])))[
            0
        ].tolist() == plain_ids(text)


def test_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(get_vocabulary_path("byte_bpe_50k.json"))


@settings(database=None, deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts, num_half_empty = Counter(), 0
    for runs, num_sequences in plan_sequences(counts, 40):
        used_tokens = sum(length * num_pieces for length, num_pieces in runs)
        assert 0 < used_tokens <= 40 and num_sequences > 0
        num_half_empty += num_sequences * (used_tokens <= 20)
        for length, num_pieces in runs:
            assigned_counts[length] += num_pieces * num_sequences
    assert assigned_counts == counts and num_half_empty <= 1


@pytest.mark.parametrize(
    ("counts", "sequences"),
    [
        ({44: 6, 32: 6, 24: 6}, 6),
        ({51: 6, 27: 6, 26: 6, 23: 12}, 9),
        ({60: 1, 20: 1}, 1),
        ({1: 10**9}, 10**7),
    ],
)
def test_exact_complements_improve_on_best_fit_packing(counts, sequences):
    assert (
        sum(pattern.sequences for pattern in plan_sequences(counts, 100)) == sequences
    )


@pytest.mark.parametrize("typical", [60, 300, 700])
def test_packing_is_near_optimal_for_realistic_lengths(typical):
    sizes = np.random.default_rng(0).lognormal(math.log(typical), 1, 50_000)
    lengths = sizes.astype(int) % 2048 + 1
    plan = plan_sequences(Counter(lengths.tolist()), 2048)
    assert (
        sum(pattern.sequences for pattern in plan) <= 1.001 * lengths.sum() / 2048 + 1
    )


def test_packed_sequences_preserve_document_tokens(spark, tokenizer, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(size, size) for size in range(1, 60)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts), tokenizer, 64), 64
    )
    rows = sorted(packed_df.collect())
    assert_contiguous_packing(rows, 64)
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(piece := ids[start : start + 64]),
            piece.tobytes(),
        )
        for doc_id, ids in enumerate(
            np.array([*plain_ids(text), 0], "<u4") for text in texts
        )
        for start in range(0, len(ids), 64)
    ]
    assert [row[:5] for row in rows] == expected
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
        )
        assert (row.offset, row.length, row.doc_id) in sequences[row.sequence_id].pieces


def test_packs_skewed_lengths_and_duplicate_rows_without_partition_skew(
    spark, like_a_cluster
):
    rng = random.Random(1)
    pieces = [
        (doc_id, 0, rng.choice([7, rng.randint(1, 50)])) for doc_id in range(4_000)
    ]
    pieces += pieces[:100]
    packed_df = pack_pieces(
        with_conflicting_columns(create_local_df(spark, pieces, PIECE_SCHEMA)), 50
    )
    rows = packed_df.collect()
    assert (
        sorted(row[:3] for row in rows) == sorted(pieces) and rows[0].shard == "shard"
    )
    assert (
        assert_contiguous_packing(rows, 50)
        <= 1.02 * sum(length for *_, length in pieces) / 50
    )
    assert get_largest_partition_share(packed_df) < 0.35


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), tokenizer, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], PIECE_SCHEMA
            ),
            8,
        )
