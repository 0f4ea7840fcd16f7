"""Detect columns of names, street addresses, cities and occupations from their values.

Regexes cannot describe these categories, so a logistic regression on character n-grams is trained
on labelled columns. The model only knows its training vocabulary. To limit false positives on
unseen words, each example is also scrambled with a substitution cipher and added as a negative
example, so merely looking like a capitalised word is not predictive of any category.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    concat_ws,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from quayside.frames import cached, create_local_df
from quayside.governance.classification import (
    IDENTIFIER,
    QUASI_IDENTIFIER,
    Category,
    fraction_of_non_null,
    suggest_categories,
)
from quayside.operators.profiling import value_counts

NAME = Category("NAME", IDENTIFIER)
STREET_ADDRESS = Category("STREET_ADDRESS", IDENTIFIER)
CITY = Category("CITY", QUASI_IDENTIFIER)
OCCUPATION = Category("OCCUPATION", QUASI_IDENTIFIER)
CATEGORIES = (NAME, STREET_ADDRESS, CITY, OCCUPATION)

# Model classes, indexed by label. None is the negative class for all other text.
_CLASSES = (*CATEGORIES, None)
_NGRAM_LENGTHS = (2, 3, 4)
_NUM_DECOYS = 4
_NUM_CIPHERS = 64
_TRAINING_SCHEMA = "value string, label int, weight double"


@dataclass(frozen=True)
class FreeTextClassifier:
    model: PipelineModel

    @classmethod
    def fit(
        cls,
        labelled_dfs: Iterable[tuple[DataFrame, Category | None]],
        max_examples: int = 1_000,
    ) -> FreeTextClassifier:
        """Train on single-column DataFrames, each labelled with a category or None.

        At most ``max_examples`` distinct values are sampled from each by hash. Every column has
        the same total weight, regardless of its number of examples.
        """

        def sample_examples(
            index: int, values_df: DataFrame, category: Category | None
        ) -> DataFrame:
            distinct_df = values_df.toDF("value").dropna().distinct()
            sample_df = distinct_df.orderBy(xxhash64("value")).limit(max_examples)
            return sample_df.selectExpr(
                "*", f"{_CLASSES.index(category)} label", f"{index} place"
            )

        sample_dfs = [
            sample_examples(index, *pair) for index, pair in enumerate(labelled_dfs)
        ]
        with cached(reduce(DataFrame.union, sample_dfs)) as examples_df:
            sample_sizes = dict(examples_df.groupBy("place").count().collect())
            weights = lit(
                [1 / sample_sizes.get(index, 1) for index in range(len(sample_dfs))]
            )
            weighted_df = examples_df.select(
                "value", "label", get(weights, "place").alias("weight")
            )
            negatives_df = weighted_df.select(
                explode(
                    array(
                        *(
                            _apply_substitution_cipher("value", seed)
                            for seed in range(_NUM_DECOYS)
                        )
                    )
                ),
                lit(_CLASSES.index(None)),
                "weight",
            )
            # Near-zero-weight placeholders ensure the model includes classes with no examples.
            placeholder_rows = [("", label, 1e-6) for label in range(len(_CLASSES))]
            placeholder_df = create_local_df(
                examples_df.sparkSession, placeholder_rows, _TRAINING_SCHEMA
            )
            training_df = _add_ngrams(
                placeholder_df.union(weighted_df).union(negatives_df), "value"
            )
            stages = [
                HashingTF(inputCol="grams", outputCol="counts", numFeatures=2**15),
                Normalizer(inputCol="counts", outputCol="features"),
                LogisticRegression(
                    weightCol="weight", maxIter=20, regParam=1e-8, standardization=False
                ),
            ]
            # Coalesce because the sample is small and each task sends a full gradient per iteration.
            return cls(Pipeline(stages=stages).fit(training_df.coalesce(2)))

    def classify(self, df: DataFrame) -> DataFrame:
        """Return a suggestion per column, with the probability of each of the four categories.

        A column's probability is the mean over all its non-null values, each scored in full.
        """
        values_df = _add_ngrams(value_counts(df), "column_value")
        frequency = when(isnotnull("column_value"), col("copies")).otherwise(0)
        class_probabilities = vector_to_array(col("probability"))
        expected_counts = (
            F.round(F.sum(frequency * class_probabilities[index]))
            .cast("bigint")
            .alias(category.name)
            for index, category in enumerate(CATEGORIES)
        )
        grouped = self.model.transform(values_df).groupBy("column_name")
        probability_columns = (
            fraction_of_non_null(col(category.name)).alias(
                f"{category.name.lower()}_probability"
            )
            for category in CATEGORIES
        )
        counts_df = grouped.agg(
            F.sum(frequency).alias("filled_count"), *expected_counts
        )
        return suggest_categories(
            counts_df, CATEGORIES, *probability_columns, least_share=Decimal("0.5")
        )


def _add_ngrams(df: DataFrame, column_name: str) -> DataFrame:
    padded = concat_ws(" ", lit(""), lower(column_name), lit(""))
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in _NGRAM_LENGTHS
    )
    return df.withColumn("grams", concat(*ngrams))


def _apply_substitution_cipher(column_name: str, seed: int) -> Column:
    """Substitute vowels with vowels and consonants with consonants, keeping the text word-like."""
    letter_groups = ("aeiou", "bcdfghjklmnpqrstvwxyz")
    rng = random.Random(seed)
    ciphers = [
        "".join(
            letter
            for group in letter_groups
            for letter in rng.sample(group, len(group))
        )
        for _ in range(_NUM_CIPHERS)
    ]
    # With a single cipher for all values, the model would overfit to that cipher's vocabulary.
    cipher = get(lit(ciphers), pmod(F.hash(column_name), _NUM_CIPHERS))
    return call_function(
        "translate", lower(column_name), lit("".join(letter_groups)), cipher
    )
