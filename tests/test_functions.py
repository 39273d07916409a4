"""Tests for the warehouse's text, date and money functions."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmart.functions import dates, money, text


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def day(iso):
    return dates.date_literal(date.fromisoformat(iso))


def timestamp_literal(iso):
    return dates.time_literal(datetime.fromisoformat(iso))


@pytest.mark.parametrize(
    ("one", "other", "equal"),
    [
        ("ab-1", "AB-1  ", True),
        ("É", "é", True),
        ("", " ", True),
        ("e", "é", False),
        (" a", "a", False),
    ],
)
def test_text_key_ignores_only_case_and_trailing_spaces(value_of, one, other, equal):
    assert value_of(text.text_key(F.lit(one)) == text.text_key(F.lit(other))) is equal


@pytest.mark.parametrize(
    ("value", "length"), [("ab  ", 2), (" ab", 3), ("ab\t", 3), ("😀é", 2), ("", 0)]
)
def test_text_length_counts_characters(value_of, value, length):
    assert value_of(text.text_length(F.lit(value))) == length


@pytest.mark.parametrize(
    ("value", "listed"),
    [("m", True), ("F ", True), (" M", False), ("", False), (None, None)],
)
def test_is_one_of_ignores_case_and_trailing_spaces(value_of, value, listed):
    assert value_of(text.is_one_of(F.lit(value), ["M", "F"])) is listed


@pytest.mark.parametrize(
    ("days", "years"),
    [(18, "0.0"), (19, "0.1"), (-19, "-0.1"), (365, "1.0"), (36500, "100.0")],
)
def test_tenure_is_rounded_to_one_decimal(value_of, days, years):
    start = day("2000-01-01")
    assert value_of(dates.tenure_years(start, start + days)) == Decimal(years)


def test_date_differences_count_calendar_boundaries(value_of):
    before = timestamp_literal("2000-12-31 23:59")
    after = timestamp_literal("2001-01-01 00:01")
    assert value_of(dates.days_between(before, after)) == 1
    assert value_of(dates.calendar_years_between(before, after)) == 1


def test_fill_open_end_replaces_null_with_fallback_date(value_of):
    fallback = timestamp_literal("2014-12-26 23:17:08")
    assert value_of(dates.fill_open_end(F.lit(None).cast("date"), fallback)) == date(
        2014, 12, 26
    )
    assert value_of(dates.fill_open_end(day("2010-05-05"), fallback)) == date(
        2010, 5, 5
    )


@pytest.mark.parametrize("iso", ["1969-12-31", "2012-02-29", "2014-01-01"])
def test_month_index_round_trips_to_month_start(value_of, iso):
    assert value_of(
        dates.month_index_to_date(dates.month_index(day(iso)))
    ) == date.fromisoformat(iso).replace(day=1)


@pytest.mark.parametrize(
    ("amount", "rounded"),
    [("1.00005", "1.0001"), ("-1.00005", "-1.0001"), ("1.000049", "1")],
)
def test_to_money_rounds_half_away_from_zero(value_of, amount, rounded):
    assert value_of(money.to_money(F.lit(Decimal(amount)))) == Decimal(rounded)


def test_avg_money_truncates_toward_zero(spark):
    rng = random.Random(0)
    groups = [
        [10_000, 20_000, 20_000],
        [-10_000, -20_000, -20_000],
        [10**19 - 1] * 6 + [0],
        [None],
        [5, None],
    ]
    groups += [
        [rng.randint(-(10**12), 10**12) for _ in range(size)] for size in range(1, 30)
    ]

    def to_decimal(ten_thousandths):
        return None if ten_thousandths is None else Decimal(ten_thousandths).scaleb(-4)

    def truncated_mean(group):
        non_null = [units for units in group if units is not None]
        return (
            to_decimal(int(Fraction(sum(non_null), len(non_null))))
            if non_null
            else None
        )

    rows = [
        (index, to_decimal(units))
        for index, group in enumerate(groups)
        for units in group
    ]
    means_df = (
        spark.createDataFrame(rows, f"id int, price {money.MONEY}")
        .groupBy("id")
        .agg(money.avg_money("price"))
    )
    assert dict(means_df.collect()) == dict(enumerate(map(truncated_mean, groups)))
