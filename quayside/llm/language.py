"""Language identification for documents that may mix languages.

Each language is a distribution over hashed character n-grams. A document is a mixture: every span
of a few words comes from one language. Expectation-maximisation estimates the proportions, and a
language is selected for a document only if it raises the likelihood by more than a penalty, as in
Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual documents"
(TACL 2014). A uniform background component models text in none of the trained languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import Words, blocks, map_texts, offsets, owners, make_text_udf

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SPAN_WORDS = 8
BUCKET_BITS = 17
# The model takes half a megabyte per language and is sent to every executor.
MAX_LANGUAGES = 256

_SMOOTHING = 0.01
_ITERATIONS = 8
# Cap on one span's evidence against a language, in nats, so that an isolated name or address
# cannot outweigh the penalty for adding a second language.
_MAX_EVIDENCE = 12.0
_RESULT_SCHEMA = "lang string, score double, mixture map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 10.0

    @classmethod
    def fit(cls, documents_df: DataFrame) -> LanguageModel:
        """Fit a model to the n-gram counts of ``documents_df`` (text, lang), pre-aggregated per task.

        Rows with a null lang or no letters in the text are ignored, and rows are not deduplicated.
        Raises ValueError if there are more than ``MAX_LANGUAGES`` languages.
        """
        labelled_df = documents_df.select("lang", "text").dropna()
        lang_rows = (
            labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        languages = sorted(row.lang for row in lang_rows)
        totals = (
            map_texts(
                labelled_df, _count_ngrams, "lang string, bucket bigint, count double"
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
        lang_ids = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_ids, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        observed_ids = np.flatnonzero(counts.any(axis=1))
        counts = counts[observed_ids] + _SMOOTHING
        trained_languages = tuple(languages[lang_id] for lang_id in observed_ids)
        return cls(
            trained_languages, np.log(counts / counts.sum(axis=1, keepdims=True))
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of lang, score and mixture for the full text.

        ``mixture`` maps the selected languages to their proportions; any remainder matches no
        trained language. ``lang`` has the largest proportion, with ties broken by name. ``score``
        is that proportion times the confidence that no unselected language fits better. Returns
        ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
        """
        return make_text_udf(self._identify, _RESULT_SCHEMA)(text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        evidence, span_counts = self._span_evidence(_normalize_words(texts))
        is_scorable = (span_counts > 0) & bool(self.languages)
        proportions = np.zeros((len(texts), len(self.languages)))
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            spans = _SpanLikelihoods(np.exp(evidence), span_counts[is_scorable])
            proportions[is_scorable] = estimates = spans.select(self.penalty)[:-1].T
            totals = spans.total(evidence)[:-1].T
            predictions[is_scorable] = top_lang_ids = np.lexsort((-totals, -estimates))[
                :, 0
            ]
            top_idx = np.arange(len(top_lang_ids)), top_lang_ids
            candidate_totals = np.where(estimates > 0, -np.inf, totals)
            candidate_totals[top_idx] = totals[top_idx]
            confidence = np.exp(
                totals[top_idx] - np.logaddexp.reduce(candidate_totals, axis=1)
            )
            scores[is_scorable] = estimates[top_idx] * confidence

        labels = pa.array([*self.languages, UNDETERMINED])
        text_ids, lang_ids = np.nonzero(proportions)
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        mixtures = pa.MapArray.from_arrays(
            bounds, labels.take(lang_ids), proportions[text_ids, lang_ids]
        )
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores.clip(0, 1), mixtures],
            ["lang", "score", "mixture"],
        )

    def _span_evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods by component and span (max 0 per span), and spans per text."""
        word_ids, buckets = _hash_ngrams(words.vocabulary)
        vocab_size = len(words.vocabulary)
        word_scores = [
            np.bincount(word_ids, log_probs[buckets], vocab_size)
            for log_probs in self.log_probabilities
        ]
        background = np.bincount(word_ids, minlength=vocab_size) * -np.log(
            2.0**BUCKET_BITS
        )

        has_letters = background[words.ids] < 0
        ids = words.ids[has_letters]
        bounds = offsets(has_letters)[words.bounds]
        span_counts = -(-np.diff(bounds) // SPAN_WORDS)
        text_ids = owners(bounds)
        span_ids = (
            offsets(span_counts)[text_ids]
            + (np.arange(len(ids)) - bounds[text_ids]) // SPAN_WORDS
        )
        evidence = np.array(
            [
                np.bincount(span_ids, scores[ids])
                for scores in (*word_scores, background)
            ]
        )
        # N-grams of different lengths overlap, so scale down to avoid overcounting the evidence.
        evidence = (evidence - evidence.max(axis=0)) / MAX_NGRAM_LENGTH
        return evidence.clip(min=-_MAX_EVIDENCE), span_counts


@dataclass(frozen=True)
class _SpanLikelihoods:
    """Likelihoods by component and span, for consecutive documents of ``sizes`` spans each."""

    likelihoods: np.ndarray
    sizes: np.ndarray

    def of_documents(self, mask: np.ndarray) -> _SpanLikelihoods:
        return _SpanLikelihoods(
            self.likelihoods[:, np.repeat(mask, self.sizes)], self.sizes[mask]
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets(self.sizes)[:-1], axis=-1)

    def estimate(self, component_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM on the allowed components; return proportions and log-likelihood per document."""
        proportions = component_mask / component_mask.sum(axis=0)
        joint = self.likelihoods * np.repeat(proportions, self.sizes, axis=1)
        for _ in range(_ITERATIONS):
            proportions = self.total(joint / joint.sum(axis=0)) / self.sizes
            joint = self.likelihoods * np.repeat(proportions, self.sizes, axis=1)
        return proportions, self.total(np.log(joint.sum(axis=0)))

    def select(self, penalty: float) -> np.ndarray:
        """Greedily add components, largest first, while the penalised likelihood improves."""
        full_proportions, _ = self.estimate(
            np.ones((len(self.likelihoods), len(self.sizes)))
        )
        ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
        proportions, log_likelihood = self.estimate(ranks == 0)
        spans = self
        active_docs = np.arange(len(self.sizes))
        for max_rank in range(1, len(ranks)):
            new_proportions, new_log_likelihood = spans.estimate(
                ranks[:, active_docs] <= max_rank
            )
            improved = (
                new_log_likelihood - log_likelihood > penalty + np.log(spans.sizes) / 2
            )
            if not improved.any():
                break
            active_docs = active_docs[improved]
            log_likelihood = new_log_likelihood[improved]
            proportions[:, active_docs] = new_proportions[:, improved]
            spans = spans.of_documents(improved)
        return proportions


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for block in blocks(texts):
                words = _normalize_words(texts[block])
                word_ids, buckets = _hash_ngrams(words.vocabulary)
                counts = np.bincount(
                    buckets, np.bincount(words.ids)[word_ids], 2**BUCKET_BITS
                )
                totals[lang] = totals.get(lang, 0.0) + counts
    for lang, counts in totals.items():
        used_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(used_buckets)),
                "bucket": used_buckets,
                "count": counts[used_buckets],
            }
        )


def _normalize_words(texts: pa.Array) -> Words:
    """Lowercase each word and keep only its letters and the combining marks that follow them."""
    words = Words.of(texts).folded()
    return words.respelled(
        pc.replace_substring_regex(words.vocabulary, r"^\PL+|[^\pL\pM]+", "")
    )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ID and hash bucket of each n-gram, with words space-padded on both sides."""
    padded = [
        word and f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    char_word_ids = owners(offsets(np.fromiter(map(len, padded), np.int64)))
    hashes = np.ones(len(code_points), np.uint32)
    ngrams = []
    for shift in range(MAX_NGRAM_LENGTH):
        last_chars = code_points[shift:]
        hashes = (hashes[: len(last_chars)] ^ last_chars) * 0x9E3779B1
        within_word = char_word_ids[: len(last_chars)] == char_word_ids[shift:]
        ngrams.append(
            (
                char_word_ids[shift:][within_word],
                hashes[within_word] >> (32 - BUCKET_BITS),
            )
        )
    word_ids, buckets = map(np.concatenate, zip(*ngrams))
    return word_ids, buckets.astype(np.intp)
