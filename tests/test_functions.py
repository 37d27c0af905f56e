import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coursemart.functions import bitsets, dates, text
from coursemart.operators.frames import literal_frame
from tests.support import at, rows, settings


def evaluate(spark, expr, inputs, data_type):
    """Evaluate `expr` with `inputs` as column `x` and return an input-to-result mapping."""
    df = literal_frame(spark, enumerate(inputs), f"n int, x {data_type}")
    return dict(
        zip(inputs, (result for _, result in rows(df.select("n", expr.alias("y")))))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            text.parse_score,
            {
                "72.345": Decimal("72.35"),
                "-0.005": Decimal("-0.01"),
                "999.994": Decimal("999.99"),
            },
            ["999.995", "1e2", "NaN", " 90", "90\n", "87,5", "", "9" * 60],
        ),
        (
            text.parse_id,
            {"7": 7, "9" * 18: 10**18 - 1},
            ["0", "07", "-7", "7 ", "9" * 19, "٧"],
        ),
        (
            text.parse_integer,
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "1.0", "+1"],
        ),
        (
            text.parse_level,
            {" 4": 4, "+5 ": 5, "-1": -1},
            ["high", "4.0", "\t4", "1" * 10],
        ),
        (
            text.parse_flag,
            {"true": True, "false": False},
            ["TRUE", "1", "yes", "true "],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(spark, ansi, parse, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse("x"), expected, "string") == expected


def test_substring_match_is_case_insensitive_and_literal(spark):
    expected = {
        "Курс C++ (.*)": True,
        "КУРС c++ (.*)!": True,
        "курс cc (x)": False,
        None: None,
    }
    contains = text.contains_ignore_case("x", "курс c++ (.*)")
    assert evaluate(spark, contains, expected, "string") == expected


def test_in_year_boundaries_have_microsecond_precision(spark):
    expected = {
        at("2021-12-31 23:59:59.999999"): False,
        at("2022-01-01"): True,
        at("2022-12-31 23:59:59.999999"): True,
        at("2023-01-01"): False,
    }
    assert (
        evaluate(spark, dates.in_year("x", 2022), expected, "timestamp_ntz") == expected
    )


def test_previous_year_defaults_to_today():
    assert dates.previous_year() == dt.date.today().year - 1
    assert dates.previous_year(dt.date(2024, 1, 1)) == 2023


def test_half_seconds_round_away_from_zero(spark):
    cases = {0.499999: 0, 0.5: 1, 2.5: 3, -0.499999: 0, -0.5: -1, -2.5: -3}
    expected = {
        dt.timedelta(seconds=seconds): rounded for seconds, rounded in cases.items()
    }
    rounded_seconds = dates.interval_to_rounded_seconds(F.col("x"))
    assert (
        evaluate(spark, rounded_seconds, expected, "interval day to second") == expected
    )


def test_timestamps_in_dst_gap_do_not_shift(spark):
    expected = {at("2022-03-13 02:30:01"): at("2022-03-13 02:00")}
    assert evaluate(spark, dates.hour_start("x"), expected, "timestamp_ntz") == expected


def test_lowest_clear_bit(spark):
    expected = {0: 0, 0b1011: 2, 2**32 - 1: 32, 2**63 - 1: 63, -1: 64, -(2**63): 0}
    assert evaluate(spark, bitsets.lowest_clear_bit("x"), expected, "long") == expected
