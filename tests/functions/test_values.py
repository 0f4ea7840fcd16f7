from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.frames import create_local_df
from quayside.functions.fingerprint import fingerprint
from quayside.functions.numbers import exact_sum, divide_rounded
from quayside.functions.paths import delivery_day
from quayside.functions.text import ascii_upper, tokens
from quayside.functions.times import count_unit_boundaries, to_epoch, utc_literal
from tests.support import evaluate_column_function


def test_divide_rounded_rounds_half_away_from_zero_without_double_rounding(spark):
    expected = {
        50_000_000: Decimal("0.01"),
        -50_000_000: Decimal("-0.01"),
        49_999_996: Decimal("0.00"),
        None: None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda numerator: divide_rounded(numerator, 10**10),
            expected,
            "bigint",
        )
        == expected
    )
    assert evaluate_column_function(
        spark, lambda numerator: divide_rounded(numerator, 0), [1], "bigint"
    ) == {1: None}


def test_exact_sum_does_not_overflow_at_64_bits(spark):
    df = create_local_df(spark, [(2**63 - 1,)] * 3, "value bigint")
    assert df.agg(exact_sum(F.col("value"))).first()[0] == 3 * (2**63 - 1)


@pytest.mark.parametrize(
    "unit", ["second", "minute", "hour", "day", "month", "quarter", "year"]
)
def test_year_rollover_crosses_one_boundary_of_every_unit(spark, unit):
    start = datetime(2023, 12, 31, 23, 59, 59, 999_999)
    end = datetime(2024, 1, 1)
    boundary_count = count_unit_boundaries(unit, utc_literal(start), utc_literal(end))
    assert spark.range(1).select(boundary_count).first()[0] == 1


def test_to_epoch_floors_timestamps_before_1970(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 999_500): -1,
        datetime(1970, 1, 1, 0, 0, 1): 1000,
    }
    epoch_millis = evaluate_column_function(
        spark, lambda col: to_epoch(col, "millisecond"), expected, "timestamp_ntz"
    )
    assert epoch_millis == expected


def test_tokens_drops_empty_strings_and_preserves_whitespace(spark):
    expected = {",a,, b,a,": ["a", " b", "a"], "": [], None: None}
    assert evaluate_column_function(spark, tokens, expected) == expected


def test_ascii_upper_preserves_non_ascii_letters(spark):
    assert evaluate_column_function(spark, ascii_upper, ["straße é"]) == {
        "straße é": "STRAßE é"
    }


def test_delivery_day_requires_valid_date_partition_directory(spark):
    expected = {"a/dt=20240229/f": date(2024, 2, 29)} | dict.fromkeys(
        ["a/dt=20230229/f", "a/xdt=20240229/f", "a/dt=20240229.csv", "f"]
    )
    assert evaluate_column_function(spark, delivery_day, expected) == expected


def test_fingerprints_match_only_for_identical_rows(spark):
    timestamp = datetime(2024, 3, 10, 2, 30)
    distinct_rows = [
        ("ab", "c", timestamp),
        ("a", "bc", timestamp),
        ("AB", "c", timestamp),
        ("ab", "c", timestamp.replace(microsecond=1)),
        (None, "c", None),
        ("", "c", None),
        ("c", None, None),
        (None, None, None),
    ]
    df = create_local_df(
        spark, distinct_rows * 2, "a string, b string, at timestamp_ntz"
    )
    hashes = {row[0] for row in df.select(fingerprint(df.columns)).collect()}
    assert len(hashes) == len(distinct_rows)
    assert set(map(len, hashes)) == {64}
