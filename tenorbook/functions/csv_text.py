"""Expressions that split a CSV line and cast its fields.

Spark's built-in CSV reader silently repairs malformed quoting and maps columns by position. Inputs
whose headers vary between files need strict validation and mapping by name, so lines are split here
according to RFC 4180.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, NumericType

from tenorbook.functions.dates import ISO_DATE, parse_any_date

# Strings that represent null in source exports.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_TWELVE_DIGITS = r"\A-?[0-9]{12}\.[0-9]++\z"
_AMOUNT_LIMIT = 1e12


def count_fields(line: Column) -> Column:
    """Count the fields in a line. Return null if the line is null, empty or has malformed quoting."""

    def count_by_delimiter(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(","))) + 1

    return (
        when(line == "", None)
        .when(~line.contains('"'), count_by_delimiter(line))
        .when(
            line.rlike(_VALID_CSV_LINE),
            count_by_delimiter(regexp_replace(line, '"[^"]*+"', "")),
        )
    )


def split_fields(line: Column) -> Column:
    """Split a line validated by `count_fields` into fields, stripping their enclosing quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return replace(field, lit('""'), lit('"'))


def _parse_number(text: Column, data_type: NumericType) -> Column:
    number = text.try_cast("double")
    if isinstance(data_type, IntegralType):
        int_value = when(number % 1 == 0, number).try_cast(data_type)
        return when(text.rlike(_NUMBER), coalesce(text.try_cast(data_type), int_value))
    # Amounts just below the limit round up to it when cast to double.
    is_valid = text.rlike(_NUMBER) & (
        (F.abs(number) < _AMOUNT_LIMIT) | text.rlike(_TWELVE_DIGITS)
    )
    if isinstance(data_type, DoubleType):
        return when(is_valid, number)
    # Decimal rounding time is proportional to the exponent, so substitute "0" for values that underflow a double.
    return when(is_valid, when(number == 0, "0").otherwise(text).try_cast(data_type))


@dataclass(frozen=True)
class CsvValueFormat:
    """Parsing rules for the values in a CSV export.

    Numbers consist of digits with an optional minus sign, fraction and exponent. Amounts must be below 10^12 and are
    rounded only for decimal types. Integers may have a zero fractional part, such as 180.0.
    """

    date_formats: Sequence[str] = (ISO_DATE,)

    def read(self, text: Column, data_type: DataType) -> Column:
        """Parse a field as `data_type`, returning null for null markers and invalid values."""
        if isinstance(data_type, DateType):
            return parse_any_date(text, self.date_formats)
        if isinstance(data_type, NumericType):
            return _parse_number(text, data_type)
        return when(~array_contains(lit(list(NULL_MARKERS)), text), text)


STRICT_FORMAT = CsvValueFormat()
