"""Validate the queries on full stored tables against held-out labels, brute force or reference SQL."""

import math
import re
import zlib

import numpy as np
import pytest

from quayside.llm import queries
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_packing import assert_contiguous_packing
from tests.oracle import assert_matches_sql, connect


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def duck(data_dir):
    with connect(data_dir) as connection:
        yield connection


def column(connection, table_name, column_name):
    return dict(
        connection.sql(
            f"SELECT #1, {column_name} FROM {table_name} ORDER BY 1"
        ).fetchall()
    )


def test_quality_scores(spark, data_root):
    # Smaller scale factors have too few held-out low-quality documents to measure recall.
    large_data_dir = str(data_root / "sf0.1")
    labels = column(connect(large_data_dir), "labels", "quality")
    rows = queries.quality_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label, min_recall in {0: 0.9, 1: 0.98}.items():
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_document_languages(spark, data_dir, duck):
    languages = column(duck, "documents", "lang")
    rows = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_packed_pieces(spark, data_dir, duck):
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert {row.doc_id for row in rows} == set(column(duck, "documents", "lang"))
    assert (
        assert_contiguous_packing(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_nearest_embeddings(spark, data_dir, duck):
    vectors = np.array(list(column(duck, "embeddings", "embedding").values()))
    expected = {
        row[::2]
        for row in brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    }
    actual = {row[::2] for row in queries.nearest_embeddings(spark, data_dir).collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_texts_without_repeats(spark, data_dir, duck):
    texts = column(duck, "documents", "text")
    seen = set()
    for row in collect_sorted_by_id(queries.texts_without_repeats(spark, data_dir)):
        input_shingles, output_shingles = (
            {hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)}
            for words in (texts.pop(row.doc_id).split(), row.text.split())
        )
        assert not output_shingles & seen
        seen |= input_shingles
    assert not texts


def test_removes_all_duplicate_lines(spark, data_dir, duck):
    texts = column(duck, "documents", "text")
    seen = set()
    for row in collect_sorted_by_id(queries.texts_without_repeats(spark, data_dir)):
        for line in re.finditer(r"\S(?:.*\S)?", texts[row.doc_id], re.ASCII):
            if line[0] in seen:
                assert any(
                    start <= line.start() < line.end() <= end
                    for start, end in row.removed
                )
            seen.add(line[0])


def test_mixed_sample(spark, data_dir):
    sample_pdf = queries.mixed_sample(spark, data_dir).toPandas()
    sample_pdf["expected"] = sample_pdf.n_tokens * sample_pdf.probability
    assert sample_pdf.expected.sum() == pytest.approx(sample_pdf.n_tokens.sum() / 2)
    for dimension in ("source", "lang", "topic"):
        totals = sample_pdf.groupby(dimension)[["n_tokens", "expected"]].sum()
        ratios = totals.expected / totals.n_tokens**0.5
        assert ratios.max() == pytest.approx(ratios.min(), rel=0.01)


def test_archived_pages(spark, data_dir, duck):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), duck, queries.ARCHIVED_PAGES_SQL
    )


def test_license_notices(spark, data_dir, duck):
    notices_df = queries.license_notices(spark, data_dir)
    assert_matches_sql(
        notices_df.drop("labels", "score"), duck, queries.LICENSE_PHRASES_SQL
    )
    texts = column(duck, "documents", "text")
    for row in notices_df.collect():
        assert ("cc-by-nc" in row.labels) == (
            "Licensed under CC BY-NC" in texts[row.doc_id]
        )
