"""Ratios, percentages and discounting. Division by zero always returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, try_divide

from tenorbook.functions.columns import ColumnLike, as_column


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / denominator` as an unrounded double."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / denominator` to 19 decimal places, for counts or amounts in whole cents.

    For totals up to a trillion dollars, this is enough precision to distinguish an exact rounding tie
    from a nearby value, which a double cannot do.
    """
    return try_divide(
        as_column(numerator).cast("decimal(19,2)"),
        as_column(denominator).cast("decimal(19,2)"),
    )


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `100 * numerator / denominator`, rounded half-even to two decimal places and not capped at 100."""
    return (bround(exact_ratio(numerator, denominator), 4) * 100).cast("decimal(24,2)")


def discount_factor(annual_rate: ColumnLike, months: ColumnLike) -> Column:
    """Return the present value of one dollar received in `months` months, at an annually compounded rate."""
    return F.pow(as_column(annual_rate) + 1, -as_column(months) / 12)
