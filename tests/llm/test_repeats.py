import random

import pytest

from quayside.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from quayside.llm.text_units import DedupConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

LINE_LEVEL_UNITS = DedupConfig(min_words=1, passage_words=None)


def deduplicate_and_verify(spark, texts, units=DedupConfig()):
    """Return the deduplicated texts, asserting that they match the reported removed spans."""
    rows = collect_sorted_by_id(remove_duplicate_spans(documents(spark, texts), units))
    for text, row in zip(texts, rows, strict=True):
        removed_offsets = {
            offset for start, end in row.removed for offset in range(start, end)
        }
        assert row.removed_chars == len(removed_offsets) and row.digest == "digest"
        assert row.text == (
            text
            and "".join(
                c for offset, c in enumerate(text) if offset not in removed_offsets
            )
        )
    return [row.text for row in rows]


def test_keeps_first_occurrence_of_duplicate_lines(spark, like_a_cluster):
    rng, seen = random.Random(1), set()
    lines = [generate_text(seed, 1 + seed % 9, "east") for seed in range(300)] + [
        "everywhere"
    ] * 150
    docs = [rng.choices(lines, k=rng.randint(1, 12)) for _ in range(100)]
    expected = [
        [line for line in doc if not (line in seen or seen.add(line))] for doc in docs
    ]
    actual = deduplicate_and_verify(
        spark, ["\n".join(doc) for doc in docs], LINE_LEVEL_UNITS
    )
    assert actual == ["\n".join(doc) for doc in expected]


def test_matching_normalizes_case_whitespace_punctuation_and_unicode(spark):
    texts = [
        "🙂 first\nCafé au lait.",
        "🙂 own\r\n  CAFÉ,  au\tlait \r\nlast",
        "café au thé",
    ]
    assert deduplicate_and_verify(spark, texts, LINE_LEVEL_UNITS) == [
        texts[0],
        "🙂 own \r\nlast",
        texts[2],
    ]
    assert find_duplicate_spans(
        documents(spark, texts), LINE_LEVEL_UNITS
    ).collect() == [(1, 9, 24, 0, 8)]


def test_paragraph_mode_compares_whole_paragraphs(spark):
    texts = ["a\nb\n\nc", "x\n\na b\n \ny\nc"]
    assert deduplicate_and_verify(spark, texts, DedupConfig(True, 1, None)) == [
        texts[0],
        "x\n \ny\nc",
    ]


@pytest.mark.parametrize("length", [49, 50, 200])
def test_removes_long_embedded_passage_and_preserves_surrounding_text(spark, length):
    passage = [f"shared{i}" for i in range(length)]
    contexts = [
        (f"{generate_text(i, i)} in{i}", f"out{i} {generate_text(i + 100, 30)}")
        for i in range(1, 30)
    ]
    texts = [
        f"{prefix} {' \n'[len(prefix) % 2].join(passage)} {suffix}"
        for prefix, suffix in contexts
    ]
    actual = deduplicate_and_verify(spark, texts)
    assert actual[0] == texts[0]
    # With one word per line, the inner words count as duplicate lines regardless of passage length.
    multiline_duplicates = [text for text in texts if "\n" in text][1:]
    for original, text, (prefix, suffix) in zip(texts[1:], actual[1:], contexts[1:]):
        remaining = (
            [passage[0], passage[-1]] if original in multiline_duplicates else passage
        )
        assert text.split() == [
            *prefix.split(),
            *(remaining if length < 50 else []),
            *suffix.split(),
        ]


@pytest.mark.parametrize("length", [1, 7, 50])
def test_overlapping_passage_removal_matches_brute_force(spark, like_a_cluster, length):
    rng, docs = random.Random(length), []
    for doc_id in range(80):
        words = []
        for source in rng.sample(range(5), 3):
            start = rng.randrange(2 * length)
            span = range(start, start + rng.randrange(3 * length))
            words += [f"ø{source}x{i}" for i in span] + [f"own{doc_id}x{source}"] * (
                doc_id % 2
            )
        docs.append(words)
    docs += docs[::9]

    expected, seen = [], set()
    for words in docs:
        removed_indices = set()
        for start in range(len(words) - length + 1):
            if (window := tuple(words[start : start + length])) in seen:
                removed_indices.update(range(start, start + length))
            seen.add(window)
        expected.append(
            " ".join(word for i, word in enumerate(words) if i not in removed_indices)
        )
    config = DedupConfig(min_words=length, passage_words=length)
    assert (
        deduplicate_and_verify(spark, [" ".join(words) for words in docs], config)
        == expected
    )


def test_preserves_short_duplicates_and_edge_case_texts(spark):
    texts = [
        f"Dear reader,\n{generate_text(seed, 90)} {generate_text(0, 25)}\nYours"
        for seed in range(1, 9)
    ]
    assert (
        deduplicate_and_verify(spark, texts + EDGE_CASE_TEXTS * 2)
        == texts + EDGE_CASE_TEXTS * 2
    )


@pytest.mark.parametrize(
    ("words", "times", "left"), [(7, 9, 9), (7, 10, 1), (1, 10, 1), (8, 2, 1)]
)
def test_keeps_duplicate_line_only_if_short_and_infrequent(spark, words, times, left):
    texts = [f"own{i}\n{generate_text(0, words)}" for i in range(times)]
    assert deduplicate_and_verify(spark, texts) == texts[:left] + [
        f"own{i}" for i in range(left, times)
    ]


def test_removes_long_duplicates_and_reduces_periodic_text_to_one_passage(spark):
    long_text = "\n".join(generate_text(seed, 40) for seed in range(2_000))
    assert deduplicate_and_verify(spark, [long_text, long_text, "la " * 5_000]) == [
        long_text,
        "",
        " ".join(["la"] * 50),
    ]


def test_treats_duplicate_rows_as_one_document_and_handles_empty_input(spark):
    df = documents(spark, [generate_text(1, 30)] * 2)
    actual = collect_sorted_by_id(
        remove_duplicate_spans(df.union(df)).select("doc_id", "text")
    )
    assert actual == [(0, generate_text(1, 30))] * 2 + [(1, "")] * 2
    assert deduplicate_and_verify(spark, []) == []
