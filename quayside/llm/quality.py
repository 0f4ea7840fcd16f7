"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on high-quality text and the other on low-quality text. The bytes saved by
the first relative to the second, per input byte, are mapped to a probability with Platt scaling.
Highly repetitive text compresses to almost nothing under either dictionary, so the compression
ratio is included as a second feature to distinguish it from text that is actually borderline.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from quayside.frames import cached
from quayside.llm.words import make_text_udf, to_utf8_bytes

# Compress in chunks of this size; in a long text, back-references would outweigh the dictionary.
CHUNK_BYTES = 1024
DICTIONARY_BYTES = 64 * 1024

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CompressionClassifier:
    good: bytes
    bad: bytes
    # Logistic regression coefficients: saving, compression ratio and intercept.
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_chunks: int = 4_000,
    ) -> CompressionClassifier:
        """Train on ``documents`` (doc_id, text) and binary ``labels`` (doc_id, quality).

        Uses at most ``max_documents`` labels, sampled by hash, and at most ``max_chunks`` chunks
        per dictionary. Calibration uses out-of-fold features, with duplicate texts in the same
        fold to prevent leakage. Labels other than 0 or 1 are ignored, and duplicate rows count
        once. With no labels, every score is 0.5; with one class, all scores are biased towards it.
        """
        sampled_labels = (
            labels.where(col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .distinct()
            .orderBy(xxhash64("doc_id"), "quality")
            .limit(max_documents)
        )
        texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        texts_with_fold = texts.withColumn("fold", pmod(xxhash64("text"), _NUM_FOLDS))
        with cached(
            texts_with_fold.join(broadcast(sampled_labels), "doc_id")
        ) as train_df:
            chunks = [
                _sample_chunks(train_df.where(f"quality = {label}"), max_chunks)
                for label in (1, 0)
            ]

            def compute_fold_features(fold: int) -> DataFrame:
                fold_model = cls(
                    *(
                        _train_dictionary(class_chunks, without=fold)
                        for class_chunks in chunks
                    )
                )
                features = fold_model.measure("text").alias("measured")
                return train_df.where(col("fold") == fold).select(
                    "doc_id", features, "quality"
                )

            out_of_fold_df = reduce(
                DataFrame.union, map(compute_fold_features, range(_NUM_FOLDS))
            ).distinct()
            calibration_data = np.array(
                sorted(
                    out_of_fold_df.selectExpr("measured.*", "1", "quality").collect()
                )
            )
        calibration_data = calibration_data.reshape(-1, 4)
        return cls(
            *map(_train_dictionary, chunks),
            _calibrate(calibration_data[:, :3], calibration_data[:, 3]),
        )

    def measure(self, text: Column | str) -> Column:
        """Return a struct of the saving and ratio features, normalized by the text's byte length.

        Both are 0 for null or empty text, so it resembles maximally repetitive text.
        """
        feature_fn = partial(_compute_features, dictionaries=(self.good, self.bad))
        return make_text_udf(feature_fn, "saving double, ratio double")(text)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. The result is never null."""
        dictionaries = (self.good, self.bad)
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            feature_columns = _compute_features(texts, dictionaries).flatten()
            features = np.column_stack([*feature_columns, np.ones(len(texts))])
            return pa.array(_sigmoid(np.einsum("ij,j->i", features, weights)))

        return make_text_udf(score_batch, "double")(text)


def _compute_features(
    texts: pa.Array, dictionaries: tuple[bytes, bytes]
) -> pa.StructArray:
    encoded = to_utf8_bytes(texts)
    good_sizes, bad_sizes = (
        _compressed_sizes(encoded, dictionary) for dictionary in dictionaries
    )
    raw_sizes = np.fromiter(map(len, encoded), float).clip(min=1)
    return pa.StructArray.from_arrays(
        [
            (bad_sizes - good_sizes) / raw_sizes,
            np.minimum(good_sizes, bad_sizes) / raw_sizes,
        ],
        ["saving", "ratio"],
    )


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    ).compress

    def compressed_size(text: bytes) -> int:
        starts = range(0, len(text), CHUNK_BYTES)
        return sum(len(compress(text[start : start + CHUNK_BYTES])) for start in starts)

    return np.fromiter(map(compressed_size, texts), float)


def _sample_chunks(df: DataFrame, max_chunks: int) -> list[Row]:
    data = col("data")
    chunk_size = lit(CHUNK_BYTES)
    starts = sequence(lit(1), length(data), chunk_size)
    chunks = transform(starts, lambda start: data.substr(start, chunk_size))
    return (
        df.select("fold", col("text").cast("binary").alias("data"))
        .where(length(data) > 0)
        .select("fold", explode(chunks).alias("chunk"))
        .distinct()
        .orderBy(xxhash64("chunk"), "fold")
        .take(max_chunks)
    )


def _train_dictionary(chunks: list[Row], without: int | None = None) -> bytes:
    samples = [bytes(row.chunk) for row in chunks if row.fold != without]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too few samples to train on, so concatenate them into a raw-content dictionary.
        return b"".join(samples)
    return dictionary.as_bytes()


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression weights by Newton's method, using Platt's label smoothing."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def log_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        ).sum()

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        hessian = features.T * (predicted * (1 - predicted)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (targets - predicted)
        weights = min(
            (weights + step / 4**backtracks for backtracks in range(5)), key=log_loss
        )
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
