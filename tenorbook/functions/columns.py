"""Column helpers shared by the other expression modules."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    when,
)

ColumnLike = Column | str | date | int | float


def as_column(value: ColumnLike) -> Column:
    """Convert a value to a Column, treating strings as column names and other scalars as literals."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def coalesce_zero(value: ColumnLike) -> Column:
    """Replace null with 0 of the same type."""
    return coalesce(as_column(value), lit(0))


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(as_column(value)))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def clip_upper(value: ColumnLike, upper: ColumnLike) -> Column:
    """Clip a value to an upper bound. Unlike `least`, a null value stays null."""
    value, upper = as_column(value), as_column(upper)
    return when(value > upper, upper).otherwise(value)


def clip_lower(value: ColumnLike, lower: ColumnLike) -> Column:
    """Clip a value to a lower bound. Unlike `greatest`, a null value stays null."""
    value, lower = as_column(value), as_column(lower)
    return when(value < lower, lower).otherwise(value)


def clamp(value: ColumnLike, lower: ColumnLike, upper: ColumnLike) -> Column:
    """Clamp a value to the range [`lower`, `upper`], preserving nulls."""
    value = as_column(value)
    lower = as_column(lower)
    upper = as_column(upper)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def floor_div(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Compute exact floor division by a positive divisor, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)
