"""Detect licence notices using an exact set-similarity join of text blocks with templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. Words are sorted by ascending block frequency in the corpus. The prefix, length and
positional filters of Xiao, Wang, Lin and Yu (WWW 2008) generate candidates, which are then
verified, with no false negatives. Only built-in functions are used, and the texts are read once
and never shuffled. Collected and broadcast data has at most one row per template word.

A notice may span any number of blocks. To handle this, a boundary window is built around each block
boundary, extending by the longest template's word count on either side, and joined like a block.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_repeat,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from quayside.tables.workspace import materialize

# A word is a run of digits, a-z and non-ASCII characters. A-Z must be lowercased first.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that identify a licence wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Licence labels paired with their standard notice text.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "under the terms of the GNU General Public License as published by"),
    (
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by",
    ),
    (
        "agpl",
        "under the terms of the GNU Affero General Public License as published by",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("proprietary", "All rights reserved"),
)


@dataclass(frozen=True)
class LicenseScanner:
    """Detects licence notices. The block ``separator`` regex must not match any part of a word."""

    templates: Sequence[tuple[str, str]] = TEMPLATES
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    threshold: float = 0.8
    separator: str = r"\n"

    def __post_init__(self):
        texts = [text for _, text in self.templates]
        if not (texts and self.phrases and all(map(_words, [*texts, *self.phrases]))):
            raise ValueError(
                "templates and phrases are needed, each with at least one word"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def matches(self, documents_df: DataFrame) -> DataFrame:
        """Return every matching (block, template) pair in ``documents_df`` (doc_id, text).

        The output has doc_id, block and template (zero-based indices), label, containment and the
        ``shared`` words. :meth:`scan` also finds notices that span multiple blocks.
        """
        return (
            self._join(self._read(documents_df))
            .where("block = last_block")
            .drop("last_block")
        )

    def scan(self, documents_df: DataFrame) -> DataFrame:
        """Return one row per row of ``documents_df`` (doc_id, text), including duplicates.

        n_base counts phrase occurrences; first_word and last_word are the zero-based word offsets
        of the first and last occurrence, or null. base_labels lists the phrase labels, and labels
        adds the template labels, sorted and comma-separated. A template match is dropped if another
        match in the same block covers the same words and ranks higher. A boundary window match is
        dropped if this happens in any block it overlaps. score is the highest containment, 1 for a
        phrase match, or 0 if nothing matches. Null text is treated as empty.
        """
        tokenized_df = self._read(documents_df)
        match = struct("block", "last_block", "label", "containment", "shared").alias(
            "match"
        )
        block_matches_df = (
            self._join(tokenized_df)
            .select(
                "doc_id",
                match,
                explode(sequence("block", "last_block")).alias("touched"),
            )
            .groupBy("doc_id", "touched")
            .agg(collect_set("match").alias("found"))
        )
        is_superseded = exists("found", lambda other: _supersedes(other, col("own")))
        doc_matches_df = (
            block_matches_df.select("doc_id", "found", explode("found").alias("own"))
            .withColumn("outdone", is_superseded)
            .groupBy("doc_id", "own")
            .agg(bool_or("outdone").alias("outdone"))
            .where("NOT outdone")
            .groupBy("doc_id")
            .agg(
                collect_set("own.label").alias("added"),
                F.max("own.containment").alias("best"),
            )
        )
        phrase_labels = col("places.label")
        template_labels = coalesce("added", array())
        return tokenized_df.join(doc_matches_df, "doc_id", "left").select(
            "doc_id",
            "n_words",
            size("places").cast("bigint").alias("n_base"),
            array_min("places.word").alias("first_word"),
            array_max("places.word").alias("last_word"),
            _format_labels(phrase_labels).alias("base_labels"),
            _format_labels(concat(phrase_labels, template_labels)).alias("labels"),
            expr("if(size(places) > 0, 1d, nvl(best, 0d))").alias("score"),
        )

    def _read(self, documents_df: DataFrame) -> DataFrame:
        """Tokenize the texts and materialize the template words per block and boundary window."""
        lowercase_text = translate(
            coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
        )
        vocabulary = self._vocabulary()
        max_template_words = max(len(_words(text)) for _, text in self.templates)

        def tokenize(block: Column) -> Column:
            return regexp_extract_all(block, lit(WORD_PATTERN), 0)

        def filter_to_vocabulary(words: Column) -> Column:
            return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

        def build_span(first: Column, last: Column, words: Column) -> Column:
            return struct(
                first.alias("block"),
                last.alias("last_block"),
                filter_to_vocabulary(words).alias("words"),
            )

        def build_boundary_window(pos: Column) -> Column:
            start = greatest(pos - max_template_words, lit(0))
            end = least(pos + max_template_words, size("words"))
            window_words = F.slice("words", start + 1, end - start)
            return build_span(
                get("owners", start), get("owners", end - 1), window_words
            )

        # The block index of each word, and the positions of the words that follow a block boundary.
        block_ids = flatten(
            transform("blocks", lambda words, i: array_repeat(i, size(words)))
        )
        boundaries = F.filter(
            sequence(lit(0), size("words")),
            lambda pos: get("owners", pos) != get("owners", pos - 1),
        )
        block_spans = transform("blocks", lambda words, i: build_span(i, i, words))
        blocks = transform(split(lowercase_text, self.separator), tokenize)
        tokenized_df = (
            documents_df.select("doc_id", blocks.alias("blocks"))
            .withColumns({"words": flatten("blocks"), "owners": block_ids})
            .select(
                "doc_id",
                size("words").cast("bigint").alias("n_words"),
                concat(
                    *(_find_phrase_positions(*entry) for entry in self.phrases.items())
                ).alias("places"),
                concat(block_spans, transform(boundaries, build_boundary_window)).alias(
                    "blocks"
                ),
            )
        )
        return materialize(tokenized_df, "license-words")

    def _join(self, tokenized_df: DataFrame) -> DataFrame:
        blocks_df = tokenized_df.select("doc_id", inline("blocks"))
        word_counts_df = (
            blocks_df.select(explode("words").alias("word")).groupBy("word").count()
        )
        word_counts = dict(word_counts_df.collect())
        word_order = sorted(
            self._vocabulary(), key=lambda word: word_counts.get(word, 0)
        )

        min_overlap = min(self._needed(text) for _, text in self.templates)
        prefixes_df = (
            blocks_df.where(size("words") >= min_overlap)
            .withColumn("words", array_intersect(lit(word_order), "words"))
            .select(
                "*",
                _explode_prefix_words("words", lit(min_overlap)).alias("place", "word"),
            )
        )
        return (
            prefixes_df.join(broadcast(self._index(tokenized_df, word_order)), "word")
            .where("size(words) >= needed")
            .where("least(size(words) - place, size(wanted) - wanted_place) >= needed")
            .withColumn("shared", array_intersect("wanted", "words"))
            # A pair can join on several words; deduplicate by keeping only the first shared word.
            .where("size(shared) >= needed AND get(shared, 0) = word")
            .withColumn("containment", size("shared") / size("wanted"))
            .select(
                "doc_id",
                "block",
                "last_block",
                "template",
                "label",
                "containment",
                "shared",
            )
        )

    def _index(self, tokenized_df: DataFrame, word_order: Sequence[str]) -> DataFrame:
        """Build an inverted index of each template's rarest words; a match must contain one."""
        templates = (
            struct(
                lit(template_id).alias("template"),
                lit(label).alias("label"),
                lit(sorted(set(_words(text)), key=word_order.index)).alias("wanted"),
                lit(self._needed(text)).alias("needed"),
            )
            for template_id, (label, text) in enumerate(self.templates)
        )
        templates_df = tokenized_df.sparkSession.range(1, numPartitions=1).select(
            inline(array(*templates))
        )
        return templates_df.select(
            "*",
            _explode_prefix_words("wanted", col("needed")).alias(
                "wanted_place", "word"
            ),
        )

    def _vocabulary(self) -> list[str]:
        return sorted({word for _, text in self.templates for word in _words(text)})

    def _needed(self, template: str) -> int:
        return math.ceil(round(self.threshold * len(set(_words(template))), 9))


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _explode_prefix_words(words_col: str, min_overlap: Column) -> Column:
    return posexplode(F.slice(words_col, 1, size(words_col) - min_overlap + 1))


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Return the phrase's start positions in ``words``. Most texts lack a word and are skipped."""
    phrase_words = _words(phrase)
    starts = F.filter(
        sequence(lit(0), size("words") - 1),
        lambda start: F.slice("words", start + 1, len(phrase_words))
        == lit(phrase_words),
    )
    has_all_words = forall(
        lit(phrase_words), lambda word: array_contains("words", word)
    )
    return transform(
        when(has_all_words, starts).otherwise(array()),
        lambda start: struct(
            start.cast("bigint").alias("word"), lit(label).alias("label")
        ),
    )


def _supersedes(match: Column, other: Column) -> Column:
    def rank_key(candidate: Column) -> Column:
        return struct(
            candidate.containment.alias("containment"),
            size(candidate.shared).alias("words"),
        )

    covers_other = size(array_except(other.shared, match.shared)) == 0
    # A boundary window may include an adjacent notice, so it cannot supersede a single-block match.
    can_supersede = (match.block == match.last_block) | (other.block < other.last_block)
    return can_supersede & covers_other & (rank_key(match) > rank_key(other))


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
