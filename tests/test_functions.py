import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType

from tests.support import values
from tillhouse import Calendar
from tillhouse.functions.dates import (
    to_date_key,
    subtract_months,
    filter_by_date_keys,
    timestamp_ntz_literal,
    epoch_seconds,
)
from tillhouse.functions.numbers import (
    exact_sum,
    format_decimal,
    percent,
    percent_at_least,
    ratio,
    rounded_percent,
)


def test_calendar_matches_python_datetime(spark):
    days = Calendar().days(spark).collect()
    assert [day.date for day in days] == [
        date(2020, 1, 1) + timedelta(n) for n in range(4018)
    ]
    assert sum(day.is_holiday for day in days) == 44
    for day in days:
        today = day.date
        tomorrow = day.date + timedelta(1)
        assert (day.date_key, day.iso_week) == (
            to_date_key(today),
            today.isocalendar().week,
        )
        assert (day.weekday, day.is_weekend) == (
            today.isoweekday() % 7 + 1,
            today.weekday() > 4,
        )
        assert (day.is_month_end, day.is_year_end) == (
            tomorrow.day == 1,
            tomorrow.year > day.year,
        )
        assert day.quarter_name == f"T{(today.month + 2) // 3}"
        assert day.half == (today.month + 5) // 6


def test_calendar_supports_custom_locale_and_holidays(spark):
    calendar = Calendar(2024, 2024, holidays=((1, 3, "Fiesta"),), locale="es")
    holidays_df = calendar.days(spark).filter("is_holiday")
    assert values(holidays_df, "weekday_name", "month_name", "holiday_name") == [
        ("Miércoles", "Enero", "Fiesta")
    ]
    assert Calendar(2024, 2024, holidays=()).days(spark).filter("is_holiday").isEmpty()


@pytest.mark.parametrize(
    "year, days", [(1900, 365), (2000, 366), (2023, 365), (2024, 366)]
)
def test_calendar_restrict_keeps_only_valid_date_keys(spark, year, days):
    keys_df = spark.range((year - 1) * 10000, (year + 2) * 10000).selectExpr(
        "int(id) AS date_key"
    )
    actual_dates = values(Calendar(year, year).restrict(keys_df, "date"), "date")
    assert actual_dates == [date(year, 1, 1) + timedelta(n) for n in range(days)]


@pytest.mark.parametrize("arguments", [{"start_year": 2031}, {"locale": "xx"}])
def test_calendar_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Calendar(**arguments)


def test_subtract_months_clamps_to_month_end():
    assert subtract_months(date(2024, 3, 31), 1) == date(2024, 2, 29)
    assert subtract_months(date(2025, 2, 15), 6) == date(2024, 8, 15)


def test_timestamp_in_dst_gap_is_unchanged(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 15, 999999)
    df = (
        spark.range(1)
        .select(timestamp_ntz_literal(timestamp).alias("at"))
        .select("at", epoch_seconds("at"))
    )
    assert values(df) == [
        (timestamp, (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1))
    ]


def test_filter_by_empty_date_keys_returns_no_rows(rows):
    assert filter_by_date_keys(rows("fact_sales", {}), []).isEmpty()


def create_amounts_df(rows, **columns):
    amount_type = pa.decimal128(18, 2)
    return rows.plain(
        **{
            name: pa.array(
                [None if v is None else Decimal(v) for v in amounts], amount_type
            )
            for name, amounts in columns.items()
        }
    )


@pytest.mark.parametrize(
    "given",
    [
        ["9999999999999999.99"] * 50,
        ["-9999999999999999.99", "0.01", None],
        ["999.99", "-1000.00"],
    ],
)
def test_exact_sum_handles_totals_beyond_bigint_range(rows, given):
    total_df = create_amounts_df(rows, amount=given).agg(
        exact_sum("amount", DecimalType(18, 2))
    )
    assert values(total_df) == [sum(Decimal(amount) for amount in given if amount)]
    assert total_df.dtypes[0][1] == "decimal(28,2)"


@pytest.mark.parametrize("scale", [0, 2, 4, 5, 6])
def test_exact_sum_across_magnitudes_and_scales(rows, scale):
    rng = random.Random(scale)
    unscaled = [
        rng.randint(1 - 10**digits, 10**digits - 1)
        for digits in range(1, 19)
        for _ in range(9)
    ]
    amounts = [
        Decimal(number).scaleb(-scale) for number in [*unscaled, 99999, 100000, -100000]
    ]
    df = rows.plain(amount=pa.array(amounts, pa.decimal128(18, scale)))
    sum_expr = exact_sum("amount", DecimalType(18, scale))
    assert values(df.agg(sum_expr)) == [sum(amounts)]
    assert dict(values(df.distinct().groupBy("amount").agg(sum_expr))) == dict(
        zip(amounts, amounts)
    )


def test_exact_sum_of_all_nulls_is_null(rows):
    assert values(
        create_amounts_df(rows, a=[None]).agg(exact_sum("a", DecimalType(18, 2)))
    ) == [None]


def test_percentages_are_rounded_once_half_away_from_zero(rows):
    rng = random.Random(1)
    pairs = [
        (1, 20000),
        (-1, 20000),
        (1, -20000),
        (499999999, 10**13),
        (10**17, 1),
        (1, 0),
    ]
    pairs += [
        (rng.randint(-999, 999), rng.choice([-800, 16, 4000, 7])) for _ in range(300)
    ]

    def expected_percent(numerator, denominator):
        if denominator == 0 or abs(numerator * 100 / denominator) >= 10**8:
            return None
        hundredths = int(abs(Fraction(numerator * 10000, denominator)) + Fraction(1, 2))
        return Decimal(hundredths if numerator * denominator > 0 else -hundredths) / 100

    numerators, denominators = (
        [Decimal(cents) / 100 for cents in column] for column in zip(*pairs)
    )
    result_df = create_amounts_df(rows, a=numerators, b=denominators).select(
        rounded_percent("a", "b", DecimalType(10, 2))
    )
    assert values(result_df) == [expected_percent(*pair) for pair in pairs]


def test_percent_at_least_compares_exact_amounts(rows):
    df = create_amounts_df(
        rows,
        part=["0.70", "99999999999999.99", "-0.70", "0.70", "1"],
        whole=["7", "1000000000000000", "-7", "-7", "0"],
    )
    result_df = df.select(percent_at_least("part", "whole", 10))
    assert values(result_df) == [True, False, True, False, None]


def test_division_by_zero_is_null(spark):
    assert values(spark.range(1).select(ratio("1", "id"), percent("1", "id"))) == [
        (None, None)
    ]


@pytest.mark.parametrize(
    "number, decimals, text",
    [
        ("1234.5", 0, "1,235"),
        ("1234.5", 2, "1,234.50"),
        ("-0.245", 2, "-0.25"),
        ("-0.4", 0, "0"),
    ],
)
def test_format_decimal(spark, number, decimals, text):
    assert values(
        spark.range(1).select(format_decimal(lit(Decimal(number)), decimals))
    ) == [text]
