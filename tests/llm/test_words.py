from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.words import Words, split_by_cost, make_text_udf
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x1c\x85aé🙂")))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(texts, pa.string()))
    word_bytes = [
        word.encode() for word in words.vocabulary.take(words.ids).to_pylist()
    ]
    actual = [word_bytes[start:end] for start, end in pairwise(words.bounds)]
    assert actual == [(text or "").encode().split() for text in texts]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 30)))
def test_split_by_cost_covers_all_items_within_limit(costs):
    batches = [
        costs[batch_slice] for batch_slice in split_by_cost(np.array(costs, int), 10)
    ]
    assert sum(batches, []) == costs
    assert all(sum(batch[1:]) <= 10 for batch in batches)


def test_text_udf_preserves_content_and_order_with_small_blocks(spark):
    identity_udf = make_text_udf(lambda texts: texts, "string", block_bytes=8)
    actual = collect_sorted_by_id(
        documents(spark, EDGE_CASE_TEXTS * 3).select("doc_id", identity_udf("text"))
    )
    assert [text for _, text in actual] == EDGE_CASE_TEXTS * 3
