"""Stratified sampling of a corpus to match target token shares across several dimensions.

Documents are grouped into cells (strata), one per combination of dimension values, such as source,
language and topic. Iterative proportional fitting (raking) adjusts the cell weights until every
dimension matches its target marginals. Each document is then sampled with its cell's weight as the
probability. A cell table small enough to broadcast is collected and raked on the driver. A larger
one is raked with distributed aggregations and joins, and joined to the documents without a
broadcast hint.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from quayside.frames import MAX_BROADCAST_ENTRIES, column, create_local_df
from quayside.llm.tokens import WordTokenizer
from quayside.llm.words import Words, make_text_udf
from quayside.operators.grouping import aggregate_by_key
from quayside.tables.workspace import Workspace, materialize

# Maps each dimension to the relative weights of its values. The None key covers all unlisted
# values, including null; without it, they have zero weight. For high-cardinality dimensions, pass a
# DataFrame with one (value, weight) row per value, where a null value acts as the None key.
Targets = Mapping[str, Mapping[str | None, float] | DataFrame]

_MAX_ITERATIONS = 2_000
_TOLERANCE = 1e-7


def tokens_and_topic(
    text: Column | str, tokenizer: WordTokenizer, topics: int = 8
) -> Column:
    """Return a struct of n_tokens (including the end token) and a topic for unlabeled corpora.

    The topic is the hash bucket of the text's keyword: the word with the highest count times
    squared length. The topic is null if the text is null or has no words.
    """

    def compute_tokens_and_topic(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        terms = words.folded()
        term_ids, counts, bounds = terms.counted()
        salience = counts * pc.utf8_length(terms.vocabulary).to_numpy()[term_ids] ** 2
        hashes = (terms.vocabulary_hashes()[term_ids] >> 48).astype(np.int64)
        has_words = np.diff(bounds) > 0
        keyword_hashes = np.zeros(len(texts), np.int64)
        keyword_hashes[has_words] = (
            np.maximum.reduceat(salience << 16 | hashes, bounds[:-1][has_words])
            & 0xFFFF
        )
        topic = pa.array(keyword_hashes % topics, mask=~has_words).cast(pa.string())
        return pa.StructArray.from_arrays(
            [tokenizer.count(words) + 1, topic], ["n_tokens", "topic"]
        )

    return make_text_udf(compute_tokens_and_topic, "n_tokens bigint, topic string")(
        text
    )


def compute_temperature_targets(
    documents: DataFrame,
    dimensions: Sequence[str],
    exponent: float = 0.5,
    named: int | None = None,
) -> Targets:
    """Weight each value by its token count raised to ``exponent``, to downweight dominant values.

    Every value, including null, gets its own weight. If ``named`` is set, only that many of the
    largest values do, and the rest are pooled under null. Targets too large to collect to the
    driver are returned as DataFrames.
    """
    weight_dfs = {}
    for name in dimensions:
        token_counts = documents.groupBy(_dimension_value(name)).agg(
            F.sum(_tokens()).alias("tokens")
        )
        weights = token_counts.where("tokens > 0").select(
            "value", F.pow("tokens", exponent).alias("weight")
        )
        if named is not None:
            top_df = weights.dropna().orderBy(desc("weight"), "value").limit(named)
            other_df = weights.join(top_df, "value", "left_anti").withColumn(
                "value", lit(None)
            )
            weights = top_df.union(other_df.groupBy("value").agg(F.sum("weight")))
        weight_dfs[name] = materialize(weights, "targets")
    if math.prod(df.count() + 1 for df in weight_dfs.values()) > MAX_BROADCAST_ENTRIES:
        return weight_dfs
    return {name: {None: 0.0, **dict(df.collect())} for name, df in weight_dfs.items()}


def sample_mixture(
    documents: DataFrame, targets: Targets, kept_share: float, seed: int = 0
) -> DataFrame:
    """Add ``probability`` and ``sampled`` to rows with doc_id, n_tokens and the dimension columns.

    The expected sample size is ``kept_share`` of the tokens. Sampling is without replacement, so a
    value with too few tokens is kept in full and the shortfall is redistributed to the others. If
    targets conflict, later dimensions take precedence. Null or negative n_tokens count as 0. The
    random draw depends only on doc_id and ``seed``, so duplicate rows get the same result and
    reruns are deterministic. Existing ``probability`` and ``sampled`` columns are replaced; all
    other columns are preserved.
    """
    if not 0 < kept_share <= 1:
        raise ValueError("kept_share must be above 0 and at most 1")
    local_targets = [
        values for values in targets.values() if isinstance(values, Mapping)
    ]
    if (
        math.prod(len({*values, None}) for values in local_targets)
        > MAX_BROADCAST_ENTRIES
    ):
        raise ValueError(
            f"give targets of over {MAX_BROADCAST_ENTRIES} combinations as tables"
        )
    stratified_df = _assign_strata(documents.drop("probability", "sampled"), targets)
    totals = aggregate_by_key(
        stratified_df,
        ["cell", "weights"],
        F.sum("tokens").cast("double").alias("tokens"),
    )
    cells = materialize(totals, "cells")
    if cells.count() <= MAX_BROADCAST_ENTRIES:
        probabilities_df = broadcast(_rake_on_driver(cells, len(targets), kept_share))
    else:
        probabilities_df = _rake_distributed(cells, len(targets), kept_share)
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id"), 11) / 2**53
    return stratified_df.join(probabilities_df, "cell").select(
        "row.*", "probability", (uniform_draw < col("probability")).alias("sampled")
    )


def rake(
    tokens: np.ndarray,
    codes: np.ndarray,
    weights: Sequence[np.ndarray],
    kept_share: float,
) -> np.ndarray:
    """Return each cell's sampling probability, computed by iterative proportional fitting.

    ``codes[d]`` holds each cell's dictionary-encoded value in dimension ``d``.
    """
    budget = kept_share * tokens.sum()
    is_eligible = np.all(
        [weight[code] > 0 for code, weight in zip(codes, weights)], axis=0
    )
    marginals = [
        _allocate_budget(
            weight, np.bincount(code, tokens * is_eligible, len(weight)), budget
        )
        for code, weight in zip(codes, weights)
    ]
    factors = kept_share * is_eligible.astype(float)
    for _ in range(_MAX_ITERATIONS):
        max_error = 0.0
        for code, marginal in zip(codes, marginals):
            fitted = np.bincount(code, tokens * factors.clip(max=1), len(marginal))
            ratios = np.divide(
                marginal, fitted, out=np.ones(len(marginal)), where=fitted > 0
            )
            factors = (factors * ratios[code]).clip(max=1 / _TOLERANCE)
            max_error = max(max_error, np.abs(fitted - marginal).max())
        if max_error <= _TOLERANCE * budget:
            break
    return factors.clip(max=1)


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to weight, capping each value at its available tokens."""
    is_capped = available == 0
    while not is_capped.all():
        allocations = (
            weights * (budget - available[is_capped].sum()) / weights[~is_capped].sum()
        )
        exceeds_cap = ~is_capped & (allocations > available)
        if not exceeds_cap.any():
            return np.where(is_capped, available, allocations)
        is_capped |= exceeds_cap
    return available


def _assign_strata(documents: DataFrame, targets: Targets) -> DataFrame:
    """Wrap each document in a ``row`` struct and add its token count, cell and target weights.

    Values not listed in the targets appear as null in the cell.
    """
    stratified_df = documents.select(
        struct(*map(column, documents.columns)).alias("row"),
        _tokens().alias("tokens"),
        array(*map(_dimension_value, targets)).alias("values"),
        array().cast("array<string>").alias("cell"),
        array().cast("array<double>").alias("weights"),
    )
    for dim, target in enumerate(targets.values()):
        if isinstance(target, Mapping):
            rows = ((value, float(weight)) for value, weight in target.items())
            lookup_df = create_local_df(
                documents.sparkSession, rows, "value string, weight double"
            )
            lookup_df = broadcast(lookup_df)
            default_weight = target.get(None)
        else:
            lookup_df = target.select(
                _dimension_value("value"), col("weight").cast("double")
            )
            default_weight = (
                lookup_df.where("value IS NULL").agg(F.sum("weight")).first()[0]
            )
        weight = coalesce("weight", lit(float(default_weight or 0)))
        stratified_df = (
            stratified_df.join(lookup_df, col("values")[dim] == col("value"), "left")
            .withColumn("cell", concat("cell", array("value")))
            .withColumn("weights", concat("weights", array(weight)))
            .drop("value", "weight")
        )
    return stratified_df


def _rake_on_driver(
    cells: DataFrame, num_dimensions: int, kept_share: float
) -> DataFrame:
    table = cells.toArrow()
    values = pa.table(
        {str(dim): pc.list_element(table["cell"], dim) for dim in range(num_dimensions)}
    )
    # Sort so that floating-point sums are bitwise reproducible regardless of partitioning.
    order = pc.sort_indices(
        values, [(name, "ascending") for name in values.column_names]
    )
    table, codes, weights = table.take(order), [], []
    for dim, value in enumerate(values.take(order).columns):
        encoded = value.combine_chunks().dictionary_encode("encode")
        code = encoded.indices.to_numpy()
        weight = np.zeros(max(1, len(encoded.dictionary)))
        weight[code] = pc.list_element(table["weights"], dim).to_numpy()
        codes.append(code)
        weights.append(weight)
    probabilities = rake(
        table["tokens"].to_numpy(), np.array(codes), weights, kept_share
    )
    rows = zip(table["cell"].to_pylist(), probabilities)
    return create_local_df(
        cells.sparkSession, rows, "cell array<string>, probability double"
    )


def _rake_distributed(
    cells: DataFrame, num_dimensions: int, kept_share: float
) -> DataFrame:
    """Distributed version of :func:`rake`. Only scalar aggregates are collected to the driver."""
    spark = cells.sparkSession
    workspace = Workspace(cells.sparkSession, "raking")
    budget = kept_share * cells.agg(F.sum("tokens")).first()[0]
    is_eligible = (array_min("weights") > 0).cast("double")
    # Single-element arrays make the join keys null-safe.
    join_keys = [F.slice("cell", dim + 1, 1) for dim in range(num_dimensions)]
    marginals = []
    for dim, join_key in enumerate(join_keys):
        available_df = cells.groupBy(join_key.alias("value")).agg(
            F.max(col("weights")[dim]).alias("weight"),
            F.sum(col("tokens") * is_eligible).alias("available"),
        )
        marginals.append(
            _allocate_budget_distributed(materialize(available_df, "marginals"), budget)
        )

    factors = cells.select("cell", "tokens", (kept_share * is_eligible).alias("factor"))
    checkpoint_path = None
    fitted = expr("sum(tokens * least(factor, 1)) AS reached")
    scaled_factor = expr("factor * if(reached > 0, marginal / reached, 1)")
    for iteration in range(_MAX_ITERATIONS):
        factors = factors.withColumn("miss", lit(0.0))
        for dim, (join_key, marginal) in enumerate(zip(join_keys, marginals)):
            keyed_df = factors.withColumn("value", join_key)
            path = workspace.path(f"{iteration}-{dim}")
            totals = aggregate_by_key(keyed_df, ["value"], fitted).join(
                marginal, "value"
            )
            raked_df = keyed_df.join(totals, "value").select(
                "cell",
                "tokens",
                least(scaled_factor, lit(1 / _TOLERANCE)).alias("factor"),
                expr("greatest(miss, abs(reached - marginal)) AS miss"),
            )
            raked_df.write.parquet(path)
            if checkpoint_path:
                workspace.remove(checkpoint_path)
            factors = spark.read.schema(raked_df.schema).parquet(path)
            checkpoint_path = path
        if factors.agg(F.max("miss")).first()[0] <= _TOLERANCE * budget:
            break
    return factors.selectExpr("cell", "least(factor, 1) AS probability")


def _allocate_budget_distributed(available_df: DataFrame, budget: float) -> DataFrame:
    """Distributed version of :func:`_allocate_budget`.

    Uses water-filling: raises the tokens per unit of weight until no more values hit their cap.
    """
    available = col("available")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = available <= weight * level
        capped_tokens, uncapped_weight = available_df.agg(
            F.sum(when(is_capped, available).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - capped_tokens) / uncapped_weight) <= level
        ):
            return available_df.select(
                "value", least(available, weight * level).alias("marginal")
            )
        level = next_level


def _dimension_value(name: str) -> Column:
    return column(name).cast("string").alias("value")


def _tokens() -> Column:
    return greatest("n_tokens", lit(0))
