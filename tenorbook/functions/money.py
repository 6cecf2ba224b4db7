"""Exact money arithmetic.

Inputs and reports store dollars as decimals. Intermediate tables at payment or contract-month grain
store amounts as 64-bit integers, which Spark sums much faster than high-precision decimals:
`*_cents` columns are rounded amounts and `*_micros` columns are unrounded millionths of a dollar.
Micros are only ever summed within one contract; totals across contracts use cents or decimals.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, call_function, col, lit, pmod
from pyspark.sql.types import DecimalType

from tenorbook.functions.columns import ColumnLike, as_column, floor_div, total

MONEY = DecimalType(18, 6)
MICROS_PER_USD = 1_000_000
MICROS_PER_CENT = 10_000


def usd_to_micros(amount: ColumnLike) -> Column:
    """Convert dollars to integer micros."""
    return (as_column(amount).cast(MONEY) * MICROS_PER_USD).cast("long")


def micros_to_usd(micros: ColumnLike) -> Column:
    """Convert micros to exact decimal dollars."""
    return (as_column(micros) * lit(Decimal("0.000001"))).cast("decimal(19,6)")


def cents_to_usd(cents: ColumnLike) -> Column:
    """Convert cents to exact decimal dollars."""
    return (as_column(cents) * lit(Decimal("0.01"))).cast("decimal(19,2)")


def micros_to_cents(micros: ColumnLike) -> Column:
    """Convert micros to integer cents using half-even rounding."""
    return call_function("div", bround(as_column(micros), -4), lit(MICROS_PER_CENT))


def instalment_cents(daily_micros: ColumnLike, days: ColumnLike) -> Column:
    """Multiply a daily amount by a number of days and round half-even to cents."""
    daily_micros = as_column(daily_micros)
    days = as_column(days)
    # Multiples of two cents do not affect half-even rounding. Multiplying them separately avoids
    # 64-bit overflow for the largest daily amount that the input type can hold.
    two_cents = 2 * MICROS_PER_CENT
    even_cents = floor_div(daily_micros, two_cents) * 2
    return even_cents * days + micros_to_cents(pmod(daily_micros, two_cents) * days)


def total_usd(cents: ColumnLike) -> Column:
    """Sum a cents column as decimal dollars, returning 0 for empty or all-null input."""
    return cents_to_usd(total(cents))


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the output type for published reports."""
    decimal_cols = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns({name: col(name).cast("double") for name in decimal_cols})
