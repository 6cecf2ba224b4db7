"""Strict date parsing and calendar arithmetic. A month is represented by its first day."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    last_day,
    month,
    trunc,
    try_to_date,
    unix_seconds,
    when,
    year,
)

from tenorbook.functions.columns import ColumnLike, as_column, floor_div

ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATES = ("dd/MM/yyyy", "dd.MM.yyyy")

_FIELD_REGEXES = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_SECONDS_PER_DAY = 86_400


def is_date_column_name(name: str) -> bool:
    """Return whether the name indicates a date column."""
    return "date" in name.lower() or "month" in name.lower()


def parse_date(text: ColumnLike, pattern: str = ISO_DATE) -> Column:
    """Parse the full, untrimmed string as a date using a Spark datetime pattern. Return null if it is invalid."""
    text = as_column(text)
    # Casting ISO dates is several times faster than parsing them with a pattern.
    parsed = (
        text.try_cast("date") if pattern == ISO_DATE else try_to_date(text, pattern)
    )
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]+", pattern)
    if any(token.isalpha() and token not in _FIELD_REGEXES for token in tokens):
        return parsed
    regex = "".join(_FIELD_REGEXES.get(token, re.escape(token)) for token in tokens)
    return when(text.rlike(rf"\A{regex}\z"), parsed)


def parse_any_date(text: ColumnLike, patterns: Sequence[str]) -> Column:
    """Parse a date using the first matching pattern. Return null if none matches."""
    return coalesce(*[parse_date(text, pattern) for pattern in patterns])


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(as_column(date_col), "month")


def month_index(date_col: ColumnLike) -> Column:
    """Return an index that increases by one per calendar month."""
    date_col = as_column(date_col)
    return year(date_col) * 12 + month(date_col)


def months_apart(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar months from `start` to `end`, negative if `end` is in an earlier month."""
    return month_index(end) - month_index(start)


def days_in_month(date_col: ColumnLike) -> Column:
    """Return the number of days in the date's month (28 to 31)."""
    return dayofmonth(last_day(as_column(date_col)))


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = floor_div(unix_seconds(as_column(timestamp)), _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
