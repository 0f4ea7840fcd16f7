from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from quayside.functions import parsing
from tests.support import evaluate_column_function

NEGATIVE_OFFSET_TIMESTAMP = "Tue Feb 06 2024 22:03:22 GMT-0330 (Island Time)"
DST_GAP_TIMESTAMP = "dom. Mar 10 2024 02:30:00 GMT+0000"

# Each case is (parser, valid inputs mapped to expected values, invalid inputs that must give null).
CASES = {
    "whole_number": (
        parsing.whole_number,
        {"7": 7, "-007": -7, "9223372036854775807": 2**63 - 1},
        [" 7", "7\n", "+7", "7.0", "1e3", "٧", "9223372036854775808"],
    ),
    "number": (
        parsing.number,
        {"1.5": 1.5, "-3": -3.0},
        [".5", "5.", "1e3", "NaN", "1,5"],
    ),
    "decimal": (
        partial(parsing.number, data_type="decimal(10,4)"),
        {"0.12345": Decimal("0.1235"), "-0.12345": Decimal("-0.1235")},
        ["1000000", "999999.99995"],
    ),
    "boolean": (parsing.boolean, {"TRUE": True, "false": False}, ["t", "1", "yes"]),
    "calendar_date": (
        parsing.calendar_date,
        {
            "2/29/2024": date(2024, 2, 29),
            "08/05/2017": date(2017, 8, 5),
            "0001-01-01": date.min,
        },
        [
            "2/29/2023",
            "13/1/2024",
            "2024-1-5",
            "2024",
            "1/1/24",
            "0000-01-01",
            "2024-01-05 10:00",
        ],
    ),
    "epoch_seconds": (
        parsing.epoch_seconds,
        {
            "-1": datetime(1969, 12, 31, 23, 59, 59),
            "1710037800": datetime(2024, 3, 10, 2, 30),
        },
        ["253402300800", "9223372036854775807", "1.5"],
    ),
    "browser_time": (
        parsing.browser_time,
        {
            NEGATIVE_OFFSET_TIMESTAMP: datetime(2024, 2, 7, 1, 33, 22),
            DST_GAP_TIMESTAMP: datetime(2024, 3, 10, 2, 30),
        },
        [
            NEGATIVE_OFFSET_TIMESTAMP.replace("06", "30"),
            NEGATIVE_OFFSET_TIMESTAMP.replace("Feb", "Fev"),
            "Invalid Date",
            "2024-02-06",
        ],
    ),
    "browser_offset": (
        parsing.browser_offset,
        {NEGATIVE_OFFSET_TIMESTAMP: -210, DST_GAP_TIMESTAMP: 0},
        ["Invalid Date"],
    ),
    "number_matrix": (
        parsing.number_matrix,
        {"[]": [], "[[1, -2.5],[]]": [[1.0, -2.5], []]},
        ["[[1,2]", "[1,2]", '[["1"]]', "[[null]]", "[[1]] tail", "[[1][2]]", "[[1,]]"],
    ),
}


@pytest.mark.parametrize(("convert", "readable", "refused"), CASES.values(), ids=CASES)
def test_parser_converts_valid_input_and_returns_null_otherwise(
    spark, convert, readable, refused
):
    expected = readable | dict.fromkeys([*refused, "", None])
    assert evaluate_column_function(spark, convert, expected) == expected


def test_very_long_route_is_parsed_without_truncation(spark):
    route = "[" + ",".join(["[1.5,2.5]"] * 100_000) + "]"
    assert (
        len(evaluate_column_function(spark, parsing.number_matrix, [route])[route])
        == 100_000
    )
