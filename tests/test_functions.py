"""Test column expressions against Python's exact arithmetic and CSV reader."""

import csv
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tenorbook.functions import csv_text, dates, money, rates
from tenorbook.functions.columns import floor_div
from tests.books import BAD_DATES, utc_timestamp


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on each input row, preserving order."""

    def evaluate_expression(expression, schema: str, inputs) -> list:
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in inputs], schema
        )
        return [value for (value,) in df.select(expression).collect()]

    return evaluate_expression


def test_parse_date_accepts_only_strict_iso_dates(evaluate):
    texts = ["2024-02-29", "9999-12-31", *BAD_DATES]
    expected = [date(2024, 2, 29), date(9999, 12, 31)] + [None] * len(BAD_DATES)
    assert evaluate(dates.parse_date("text"), "text string", texts) == expected


def test_parse_any_date_uses_first_matching_format(evaluate):
    parsed = dates.parse_any_date("text", ["dd/MM/yyyy", "MM/dd/yyyy", "d MMM yyyy"])
    texts = ["05/01/2024", "01/25/2024", "7 Mar 2024", "5/1/2024"]
    assert evaluate(parsed, "text string", texts) == [
        date(2024, 1, 5),
        date(2024, 1, 25),
        date(2024, 3, 7),
        None,
    ]


def test_date_rolls_over_at_midnight_utc(evaluate):
    timestamps = [
        utc_timestamp(text)
        for text in (
            "2024-12-31T23:59:59.999999",
            "2025-01-01T00:00",
            "1969-12-31T23:59:59.5",
        )
    ]
    expected = [date(2024, 12, 31), date(2025, 1, 1), date(1969, 12, 31)]
    assert evaluate(dates.utc_date("at"), "at timestamp", timestamps) == expected


def test_floor_div_rounds_towards_negative_infinity(evaluate):
    numbers = [-31, -30, -1, 0, 29, 30]
    assert evaluate(floor_div("n", 30), "n int", numbers) == [
        number // 30 for number in numbers
    ]


def test_instalments_use_exact_half_even_rounding_up_to_max_amount(evaluate):
    rng = random.Random(0)
    daily_amounts = [
        Decimal(text)
        for text in ("0.125", "0.345", "0.355", "0.0005", "999999999999.999999")
    ]
    daily_amounts += [Decimal(rng.randrange(10**5)) / 2000 for _ in range(200)]
    cases = [
        (sign * daily, days)
        for daily in daily_amounts
        for sign in (1, -1)
        for days in (28, 29, 30, 31)
    ]
    cents = money.instalment_cents(money.usd_to_micros("daily"), "days")
    expected = [round(Fraction(daily) * days * 100) for daily, days in cases]
    assert evaluate(cents, "daily decimal(18,6), days int", cases) == expected


def test_percentages_use_exact_half_even_rounding(evaluate):
    trillion_usd_cents = 10**14
    near_ties = [
        (trillion_usd_cents * 625 // 20_000 + delta, trillion_usd_cents)
        for delta in (-1, 0, 1)
    ]
    cases = [
        (part, whole) for part in range(-40, 41) for whole in (-32, 3, 32, 160, 20_000)
    ] + near_ties
    rate = rates.percent(money.cents_to_usd("part"), money.cents_to_usd("whole"))
    expected = [round(Fraction(100 * part, whole), 2) for part, whole in cases]
    assert evaluate(rate, "part long, whole long", [*cases, (1, 0)]) == [
        *expected,
        None,
    ]


def test_splitting_valid_lines_matches_csv_reader(evaluate):
    long_field = '"' + 'a ""quoted"", long note ' * 20_000 + '"'
    lines = [
        "a",
        ",",
        "a,,b,",
        '""',
        '"""",""""""',
        ' a ," b,c ",é',
        f"x,{long_field},y",
        '"a",' * 5_000,
    ]
    fields = transform(csv_text.split_fields(col("line")), csv_text.unescape)
    csv.field_size_limit(len(long_field))
    assert evaluate(fields, "line string", lines) == list(csv.reader(lines))
    assert evaluate(csv_text.count_fields(col("line")), "line string", lines) == list(
        map(len, csv.reader(lines))
    )


def test_field_count_is_null_for_blank_and_malformed_lines(evaluate):
    # Synthetic, deliberately malformed lines.
    lines = [None, "", '"', '"a,b', 'a"b', '"a"b', '"a" ,b', ' "a"', '"a""']
    assert evaluate(csv_text.count_fields(col("line")), "line string", lines) == [
        None
    ] * len(lines)


@pytest.mark.parametrize(
    ("data_type", "readings"),
    [
        (
            IntegerType(),
            {
                "180": 180,
                "180.0": 180,
                "-0.00": 0,
                "4.5": None,
                "2147483648": None,
                " 1": None,
            },
        ),
        (IntegerType(), {"1.8e2": 180, "1e-1": None, "+1": None}),
        (LongType(), {"9007199254740993": 2**53 + 1, "2.0": 2}),
        (
            money.MONEY,
            {
                "-1.5": Decimal("-1.5"),
                "7,25": None,
                "1e3": 1000,
                ".5": None,
                "1e12": None,
                "NaN": None,
            },
        ),
        (
            money.MONEY,
            {
                "0.4666666667": Decimal("0.466667"),
                "1e-999999999": 0,
                "1e999999999": None,
            },
        ),
        (
            DoubleType(),
            {
                "0.4666666667": 0.4666666667,
                "1.2E7": 1.2e7,
                "-1e12": None,
                "1d": None,
                "1.": None,
            },
        ),
        (
            StringType(),
            {"NA": None, "": None, "None": None, " NA": " NA", "none": "none"},
        ),
    ],
)
def test_invalid_values_are_cast_to_null(evaluate, data_type, readings):
    parsed = csv_text.STRICT_FORMAT.read(col("text"), data_type)
    assert evaluate(parsed, "text string", readings) == list(readings.values())
