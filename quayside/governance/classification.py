"""Suggest a PII category for each column, based on all of its values rather than its name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, get, lit, sort_array

from quayside.frames import create_local_df
from quayside.functions.numbers import divide_rounded
from quayside.functions.text import is_full_match
from quayside.operators.profiling import transpose

IDENTIFIER = "IDENTIFIER"
QUASI_IDENTIFIER = "QUASI_IDENTIFIER"
SENSITIVE = "SENSITIVE"

# Match rate thresholds: suggest a category above the first; also list alternates below the second.
LEAST_SHARE = Decimal("0.15")
CONFIDENT_SHARE = Decimal("0.80")


@dataclass(frozen=True)
class Category:
    """A semantic category and its privacy category, such as identifier or quasi-identifier."""

    name: str
    privacy: str


# The regex that a value must fully match to count toward each category.
PATTERNS = {
    Category("EMAIL", IDENTIFIER): "[^@ ,]++@[^@ ,]++",
    Category("PHONE_NUMBER", IDENTIFIER): r"[0-9]{3}-[0-9]{3}-[0-9]{4}|\+[0-9]{11}",
    Category("URL", IDENTIFIER): "(?s)https?://.*",
    Category("POSTAL_CODE", QUASI_IDENTIFIER): "[0-9]{5}",
    Category("AGE", QUASI_IDENTIFIER): "0?[0-9]{1,2}|1[01][0-9]|120",
    Category("GENDER", QUASI_IDENTIFIER): "[FMU]",
}


def classify(df: DataFrame, patterns: Mapping[Category, str] = PATTERNS) -> DataFrame:
    """Classify each column by the fraction of its non-null values that match each pattern.

    Scans the data once and shuffles one row of counts per column. See :func:`suggest_categories`
    for the output schema.
    """
    value = col("column_value")
    match_counts = [
        count_if(is_full_match(value, pattern)).alias(category.name)
        for category, pattern in patterns.items()
    ]
    grouped = unpivot_columns(df).groupBy("column_name")
    return suggest_categories(
        grouped.agg(F.count(value).alias("filled_count"), *match_counts), patterns
    )


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot non-null values to (column_name, column_value), plus one null row per column."""
    placeholder_rows = [(name, None) for name in df.columns]
    schema = "column_name string, column_value string"
    return create_local_df(df.sparkSession, placeholder_rows, schema).union(
        transpose(df).dropna()
    )


def suggest_categories(
    counts_df: DataFrame,
    categories: Iterable[Category],
    *extra_columns: Column,
    least_share: Decimal = LEAST_SHARE,
) -> DataFrame:
    """Select each column's best category from filled_count and one count column per category.

    Returns column_name, semantic_category, privacy_category, probability, alternates and
    ``extra_columns``.
    """
    scores_sql = ", ".join(
        f"struct(-{category.name} AS rank, '{category.name}' AS name, '{category.privacy}' AS privacy)"
        for category in categories
    )
    ranked_sql = f"filter(sort_array(array({scores_sql})), it -> -it.rank > filled_count * {least_share})"
    best_match = get("ranked", 0)
    probability = fraction_of_non_null(-best_match["rank"])
    alternates = F.filter(
        "ranked.name",
        lambda name, index: (index > 0) & (probability < lit(CONFIDENT_SHARE)),
    )
    return counts_df.withColumn("ranked", expr(ranked_sql)).select(
        "column_name",
        best_match["name"].alias("semantic_category"),
        best_match["privacy"].alias("privacy_category"),
        probability.alias("probability"),
        sort_array(alternates).alias("alternates"),
        *extra_columns,
    )


def fraction_of_non_null(count: Column) -> Column:
    return divide_rounded(count, col("filled_count")).cast("decimal(3,2)")


def is_certain() -> Column:
    return col("probability").eqNullSafe(1)


def build_tags_from_certain_suggestions(
    suggestions_df: DataFrame, table_path: Sequence[str | Column]
) -> DataFrame:
    """Build semantic and privacy category tag assignments from suggestions of probability 1.00."""
    column_path = array(*map(lit, table_path), "column_name")
    return (
        suggestions_df.where(is_certain())
        .withColumn("object_path", column_path)
        .unpivot(
            "object_path",
            ["semantic_category", "privacy_category"],
            "tag_name",
            "tag_value",
        )
    )
