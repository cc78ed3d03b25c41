"""Strict parsing of staged text: integers, dates and money."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.parsing import is_blank, parse_date, parse_int, parse_money


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integers_follow_the_trimmed_sign_and_digits_rule(spark):
    values = ["2147483648", "1.0", "two", "NA", "3 units", " 3", "-2", "+7", "007", None, "", " ", "2147483647"]
    got = _one(spark, values, lambda c: parse_int(c, 32))
    assert got == [None, None, None, None, None, 3, -2, 7, 7, None, None, None, 2147483647]


def test_ids_are_64_bit(spark):
    got = _one(spark, ["2147483648", "9223372036854775807", "9223372036854775808", "P-12", " 12"],
               lambda c: parse_int(c, 64))
    assert got == [2147483648, 9223372036854775807, None, None, 12]


def test_dates_accept_iso_and_month_first_real_days_only(spark):
    values = ["1/2/2022", "2022-01-02", "04/05/2024", "2/30/2024", "2023-02-29", "13/1/2023", "2024-04-02 junk",
              "April 3, 2024", " ", "1/13/2022 ", "2024-4-3", "2024-02-29", None]
    got = _one(spark, values, parse_date)
    assert got == [dt.date(2022, 1, 2), dt.date(2022, 1, 2), dt.date(2024, 4, 5), None, None, None, None,
                   None, None, None, None, dt.date(2024, 2, 29), None]


def test_money_strips_dollar_signs_and_spaces_and_rounds_half_up(spark):
    values = ["$9.99 ", "$1 299.00", "$1.005 ", "12.50", "$ 7.49", "$1,299.00 ", "free", "-$5", ".5", "5.",
              "$0.004", "$99999999999999999.00", None]
    got = _one(spark, values, parse_money)
    assert got == [Decimal("9.99"), Decimal("1299.00"), Decimal("1.01"), Decimal("12.50"), Decimal("7.49"),
                   None, None, Decimal("-5.00"), None, None, Decimal("0.00"), None, None]


def test_blank_means_non_null_and_only_spaces(spark):
    assert _one(spark, ["", "  ", " a ", None], is_blank) == [True, True, False, False]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1), st.integers(0, 3), st.integers(0, 3))
def test_any_32_bit_integer_round_trips_with_padding(spark, n, left, right):
    text = " " * left + str(n) + " " * right
    assert _one(spark, [text], lambda c: parse_int(c, 32)) == [n]


@settings(max_examples=25, deadline=None)
@given(st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"), places=3))
def test_money_matches_decimal_half_up(spark, value):
    from decimal import ROUND_HALF_UP
    text = "$" + format(value, "f") + " "
    expected = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert _one(spark, [text], parse_money) == [expected]
