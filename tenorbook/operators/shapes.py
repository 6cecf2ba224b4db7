"""Shared reshaping helpers: grouping, month ranges and running windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from tenorbook.functions.columns import ColumnLike, as_column
from tenorbook.functions.dates import month_index, month_start, months_apart


def group_by_non_null(
    df: DataFrame, by: Sequence[str], *extra_keys: Column | str
) -> GroupedData:
    """Group by `by` and `extra_keys`, dropping rows with a null in any `by` column."""
    return df.dropna(subset=list(by)).groupBy(*by, *extra_keys)


def add_missing_string_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add any optional columns missing from an export as null string columns."""
    return df.withColumns(
        {name: lit(None).cast("string") for name in names if name not in df.columns}
    )


def cumulative_window(by: Sequence[str], order: Column | str = "month") -> WindowSpec:
    """Return a window over each group's rows up to and including the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def trailing_months_window(
    by: Sequence[str], max_lag: int, min_lag: int = 0
) -> WindowSpec:
    """Return a window over each group's rows from `max_lag` to `min_lag` calendar months before the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(month_index("month"))
        .rangeBetween(-max_lag, -min_lag)
    )


def explode_months(
    df: DataFrame, start: ColumnLike, end: ColumnLike, step: str = "step"
) -> DataFrame:
    """Explode each row into one row per calendar `month` from `start` to `end`, inclusive.

    The `step` column holds the zero-based month offset. Rows with a null or reversed range are dropped.
    """
    with_bounds = df.withColumns(
        {"_first": month_start(start), "_last": as_column(end)}
    )
    span = months_apart("_first", "_last")
    exploded = with_bounds.withColumn(
        step, explode(when(span >= 0, sequence(lit(0), span)))
    )
    return exploded.withColumn("month", add_months("_first", step)).drop(
        "_first", "_last"
    )


def fill_missing_months(
    monthly: DataFrame, by: Sequence[str], through: ColumnLike
) -> DataFrame:
    """Return every month from each group's first month to `through`, inclusive, zero-filling missing months."""
    through = as_column(through)
    measures = [name for name in monthly.columns if name not in (*by, "month")]
    next_month = lead("month").over(Window.partitionBy(*by).orderBy("month"))
    spans = monthly.filter(col("month") <= through).withColumn(
        "until", coalesce(add_months(next_month, -1), through)
    )
    return explode_months(spans, "month", "until").select(
        *by,
        "month",
        *[
            when(col("step") == 0, col(name)).otherwise(0).alias(name)
            for name in measures
        ]
    )


def unpivot_attributes(
    df: DataFrame, id_columns: Sequence[Column | str], attributes: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and attribute, with the `id_columns`, `attribute` and `attribute_value`."""
    values = [col(name).cast("string").alias(name) for name in attributes]
    return df.unpivot(list(id_columns), values, "attribute", "attribute_value")
