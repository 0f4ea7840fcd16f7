"""Tokenizes texts and splits long documents into pieces for sequence packing."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from quayside.llm.words import Words, blocks, map_texts, offsets, owners, concat_ranges

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"

_REMEMBERED_WORDS = 1_000_000
# Latin-1 letters with optional trailing ASCII punctuation.
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PROBE = "One twofold,\n\t Élan?! it's 42"


class WordTokenizer:
    """Applies a ``tokenizers`` vocabulary that ignores case and whitespace once per distinct word.

    In such a vocabulary no token spans two words, or a word and its trailing punctuation. Plain
    words are therefore passed directly to the model's merges, and only the rest go through the full
    pipeline. Raises ValueError if word-by-word encoding gives different ids for the tokenizer file.

    The file is loaded on the driver and serialized to the executors. It defaults to
    ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, path: str | None = None):
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
        tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self._stems = _TokenCache(partial(_encode_with_model, tokenizer))
        self._others = _TokenCache(partial(_encode_with_tokenizer, tokenizer))
        ids, _ = self.encode(Words.of(pa.array([_PROBE])))
        if ids.tolist() != tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{tokenizer_path} cannot be applied word by word")

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, bounds = self._encode_vocabulary(words.vocabulary)
        lengths = np.diff(bounds)[words.ids]
        return (
            ids[concat_ranges(bounds[words.ids], lengths)],
            offsets(lengths)[words.bounds],
        )

    def count(self, words: Words) -> np.ndarray:
        """Return the number of tokens in each text."""
        _, bounds = self._encode_vocabulary(words.vocabulary)
        return np.diff(offsets(np.diff(bounds)[words.ids])[words.bounds])

    def _encode_vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        part_ids = pa.concat_arrays(
            [self._stems.ids(stems), self._others.ids(remainders)]
        )
        interleaved = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
        return interleaved.flatten().to_numpy(), interleaved.offsets.to_numpy()[::2]


class _TokenCache:
    """Bounded cache of token ids by word, to avoid tokenizing the same word repeatedly."""

    def __init__(self, tokenize: Callable[[Iterable[str]], Iterator[list[int]]]):
        self._tokenize = tokenize
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def ids(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        cached_words = self._words[:_REMEMBERED_WORDS]
        # Look up the cached words in the block's dictionary, which keeps the hash table small.
        dict_indices = (
            pc.index_in(cached_words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        new_ids = pa.array(
            self._tokenize(new_words.to_numpy(zero_copy_only=False)), self._ids.type
        )
        self._words = pa.concat_arrays([cached_words, new_words])
        self._ids = pa.concat_arrays([self._ids[: len(cached_words)], new_ids])
        return self._ids.take(cache_indices[encoded.indices.to_numpy()])


def _encode_with_model(
    tokenizer: Tokenizer, stems: Iterable[str]
) -> Iterator[list[int]]:
    _disable_cache(tokenizer)
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    translation_table = {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS}
    return (
        [token.id for token in tokenize(stem.translate(translation_table))]
        for stem in stems
    )


def _encode_with_tokenizer(
    tokenizer: Tokenizer, words: Iterable[str]
) -> Iterator[list[int]]:
    _disable_cache(tokenizer)
    return (tokenizer.encode(word, add_special_tokens=False).ids for word in words)


def _disable_cache(tokenizer: Tokenizer) -> None:
    """Disable the BPE word cache so that reused workers do not leak a few megabytes per task.

    Each task unpickles a new copy of the model, and the model's cache outlives it. The cache size
    is not pickled, so it must be set in the process that tokenizes.
    """
    if isinstance(tokenizer.model, BPE):
        tokenizer.model._resize_cache(0)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: WordTokenizer, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ids encoded
    as little-endian uint32. A null or empty text produces one piece containing only ``end_id``.
    Duplicate rows produce duplicate pieces.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, bounds = tokenizer.encode(Words.of(batch["text"][block]))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = offsets(np.diff(bounds) + 1)
                piece_offsets = offsets(-(-np.diff(bounds) // capacity))
                text_idx = owners(piece_offsets)
                piece_idx = np.arange(len(text_idx)) - piece_offsets[text_idx]
                split_points = np.append(
                    bounds[text_idx] + piece_idx * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block].take(text_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": np.diff(split_points),
                        "ids": _to_binary_array(ids, split_points),
                    }
                )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_texts(texts, tokenize_batches, f"doc_id bigint, {PIECE_SCHEMA}")


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(bounds * ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
