"""Origination metrics: growth of the financed portfolio and drift in the customer mix."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, log, posexplode, trunc, when

from tenorbook.functions.columns import clip_lower, total
from tenorbook.operators.ledger import filter_financed
from tenorbook.operators.shapes import (
    unpivot_attributes,
    fill_missing_months,
    group_by_non_null,
    cumulative_window,
)
from tenorbook.policy import AS_OF, BY_COMPANY
from tenorbook.workspace import materialize

DRIFT_ATTRIBUTES = (
    "country",
    "gender",
    "occupation",
    "source_of_light",
    "product_family",
)


def stock_and_flow(
    contracts: DataFrame, by: Sequence[str] = BY_COMPANY, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly opening, originated, matured and closing financed contract counts and deposits up to `as_of`."""
    portfolio = filter_financed(contracts).filter(
        (col("registration_date") <= as_of) & (col("contract_tenor_days") >= 0)
    )
    events = portfolio.select(
        "*", posexplode(array("start_month", "end_month")).alias("event", "month")
    )
    is_origination = col("event") == 0
    monthly = group_by_non_null(events, by, "month").agg(
        count_if(is_origination).alias("originated"),
        count_if(~is_origination).alias("matured"),
        total(when(is_origination, col("down_payment_usd"))).alias("deposits"),
    )
    net_change = col("originated") - col("matured")
    with_closing = fill_missing_months(monthly, by, as_of).withColumn(
        "closing", F.sum(net_change).over(cumulative_window(by))
    )
    opening = (col("closing") - net_change).alias("opening")
    return with_closing.select(
        *by, "month", opening, "originated", "matured", "closing", "deposits"
    )


def mix_drift(
    contracts: DataFrame,
    baseline_year: int,
    by: Sequence[str] = BY_COMPANY,
    attributes: Sequence[str] = DRIFT_ATTRIBUTES,
) -> DataFrame:
    """Compute the population stability index (PSI) of each later quarter's financed sales against `baseline_year`.

    Null is treated as a category. Counts are smoothed by adding 0.5 so that the index stays finite when a
    category appears or disappears. A group without sales in the baseline year has no rows.
    """
    year = F.year("registration_date")
    comparison_quarter = when(
        year > baseline_year, trunc("registration_date", "quarter")
    )
    sales = (
        filter_financed(contracts)
        .filter(year >= baseline_year)
        .withColumn("quarter_start", comparison_quarter)
    )
    unpivoted = unpivot_attributes(sales, [*by, "quarter_start"], attributes)
    category_keys = ("quarter_start", "attribute", "attribute_value")
    counts = materialize(
        group_by_non_null(unpivoted, by, *category_keys).count(), "sales-mix"
    )

    current = counts.filter(col("quarter_start").isNotNull()).withColumnRenamed(
        "count", "now"
    )
    baseline = counts.filter(col("quarter_start").isNull()).withColumnRenamed(
        "count", "before"
    )
    quarters = current.select(*by, "quarter_start").distinct()
    aligned_counts = (
        current.unionByName(
            baseline.drop("quarter_start").join(quarters, list(by)),
            allowMissingColumns=True,
        )
        .groupBy(*by, *category_keys)
        .agg(total("now").alias("now"), total("before").alias("before"))
    )

    # Both distributions sum to 1, so the totals cancel out of the logarithm and one aggregation is enough.
    actual = col("now") + 0.5
    expected = col("before") + 0.5
    log_ratio = log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    drift = aligned_counts.groupBy(*by, "quarter_start", "attribute").agg(
        F.sum("now").alias("contracts"),
        clip_lower(psi, 0.0).alias("stability_index"),
        F.sum("before").alias("baseline_contracts"),
    )
    return drift.filter(col("baseline_contracts") > 0).drop("baseline_contracts")
