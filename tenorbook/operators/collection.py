"""Collection and repayment rates: the amount paid as a percentage of the amount due."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    grouping_id,
    last_day,
    least,
    rank,
    when,
)

from tenorbook.functions.columns import clip_lower, coalesce_zero, total
from tenorbook.functions.dates import days_in_month, utc_date
from tenorbook.functions.money import micros_to_cents, total_usd
from tenorbook.functions.rates import exact_ratio, percent, ratio
from tenorbook.operators.ledger import (
    build_account_ledger,
    paid_in_month,
    build_payment_history,
    join_payment_history,
)
from tenorbook.operators.shapes import (
    group_by_non_null,
    trailing_months_window,
    cumulative_window,
    add_missing_string_columns,
)
from tenorbook.policy import AS_OF, BY_COMPANY, BY_PRODUCT, COLLECTIONS_THROUGH

SEGMENTS = ("company", "country", "gender", "occupation", "source_of_light")


def due_and_paid_aggs() -> list[Column]:
    """Return aggregate expressions that sum ledger rows into `expected_payment` and `total_paid`, in USD."""
    return [
        total_usd("due_cents").alias("expected_payment"),
        total_usd("paid_cents").alias("total_paid"),
    ]


def sum_cents_aggs() -> list[Column]:
    """Return sum expressions that keep the ledger's column names, so the result can be re-aggregated."""
    return [
        total("due_cents").alias("due_cents"),
        total("paid_cents").alias("paid_cents"),
    ]


def unrounded_collection_rate(
    due_col: str = "expected_payment", paid_col: str = "total_paid"
) -> Column:
    """Return the amount paid as an unrounded percentage of the amount due."""
    return 100 * ratio(paid_col, due_col)


def aggregate_collections(
    ledger: DataFrame, by: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Compute `expected_payment`, `total_paid` and `collection_rate` (percent), grouped by `by` and `extra_keys`."""
    totals = group_by_non_null(ledger, by, *extra_keys).agg(*due_and_paid_aggs())
    return totals.withColumn(
        "collection_rate", percent("total_paid", "expected_payment")
    )


def collection_rate(
    ledger: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    through: date = COLLECTIONS_THROUGH,
) -> DataFrame:
    """Compute the collection rate per group and month. Months not yet due are reported as 0% collected."""
    return aggregate_collections(ledger.filter(col("month") <= through), by, "month")


def repayment_rate(
    collection_report: DataFrame, by: Sequence[str] = BY_COMPANY
) -> DataFrame:
    """Add running totals and their ratio, `repayment_rate`, to a `collection_rate` report."""
    running_window = cumulative_window(by)
    return collection_report.withColumns(
        {
            "cum_total_paid": F.sum("total_paid").over(running_window),
            "cum_expected_payment": F.sum("expected_payment").over(running_window),
        }
    ).withColumn("repayment_rate", percent("cum_total_paid", "cum_expected_payment"))


def product_performance(
    on_book: DataFrame, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Compute the collection rate per product and month. The result is empty if the export has no product columns."""
    return aggregate_collections(add_missing_string_columns(on_book, by), by, "month")


def segment_cube(ledger: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Compute contract counts and collection rates for every combination of segment columns, with all subtotals.

    Null is a valid segment value. `rolled_up` is the grouping ID: one bit per rolled-up column, with the first
    column as the most significant bit. The ledger is pre-aggregated so the cube expands only the totals.
    """
    base_totals = ledger.groupBy(*segments).agg(
        count_if(col("age") == 0).alias("contracts"), *sum_cents_aggs()
    )
    cube = base_totals.cube(*segments).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("contracts").alias("contracts"),
        *due_and_paid_aggs(),
    )
    measures = [
        "contracts",
        "expected_payment",
        "total_paid",
        unrounded_collection_rate().alias("collection_rate"),
    ]
    return cube.select("rolled_up", *segments, *measures)


def rolling_collection(
    ledger: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    product_col: str = "baseunit_productname",
) -> DataFrame:
    """Compute trailing 3- and 12-month rates, the year-ago 3-month rate and in-group rank per product and month."""
    series_keys = (*by, product_col)
    monthly = group_by_non_null(ledger, series_keys, "month").agg(*sum_cents_aggs())
    trailing_totals = monthly.withColumns(
        {
            f"{measure}_{months}m": F.sum(f"{measure}_cents").over(
                trailing_months_window(series_keys, months - 1)
            )
            for measure in ("due", "paid")
            for months in (3, 12)
        }
    )
    rate_3m = unrounded_collection_rate("due_3m", "paid_3m")
    rank_window = Window.partitionBy(*by, "month").orderBy(
        exact_ratio("paid_3m", "due_3m").desc_nulls_last()
    )
    return trailing_totals.select(
        *series_keys,
        "month",
        rate_3m.alias("rate_3m"),
        unrounded_collection_rate("due_12m", "paid_12m").alias("rate_12m"),
        F.max(rate_3m)
        .over(trailing_months_window(series_keys, 12, 12))
        .alias("rate_3m_year_ago"),
        when(rate_3m.isNotNull(), rank().over(rank_window)).alias("product_rank"),
    )


def prorated_collection(ledger: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Compute the monthly collection rate and a prorated rate that counts only days within the tenor as due."""
    days_at_month_start = datediff("month", "registration_date")
    days_at_month_end = least(
        days_at_month_start + days_in_month("month"), "contract_tenor_days"
    )
    billable_days = clip_lower(
        days_at_month_end - clip_lower(days_at_month_start, 0), 0
    )
    due_agg, paid_agg = due_and_paid_aggs()
    prorated_agg = total(col("daily_payment_amount_usd") * billable_days).alias(
        "prorated_payment"
    )
    totals = group_by_non_null(ledger, by, "month").agg(due_agg, prorated_agg, paid_agg)
    return totals.withColumns(
        {
            "collection_rate": unrounded_collection_rate(),
            "prorated_rate": unrounded_collection_rate("prorated_payment"),
        }
    )


def restatements(
    contracts: DataFrame,
    payments: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare collections and missed payments at each month's close (UTC) with totals including late-arriving data."""
    received_by_close = utc_date("received_at") <= last_day("pay_month")
    history = build_payment_history(payments, at_close_by_year=received_by_close)
    ledger = build_account_ledger(
        join_payment_history(contracts, history), as_of
    ).withColumn(
        "at_close_cents",
        micros_to_cents(coalesce_zero(paid_in_month("month", "at_close_by_year"))),
    )
    due = col("due_cents")
    paid_at_close = col("at_close_cents")
    paid_final = col("paid_cents")
    return group_by_non_null(ledger, by, "month").agg(
        total_usd(due).alias("expected_payment"),
        total_usd(paid_at_close).alias("paid_at_close"),
        total_usd(paid_final).alias("paid_final"),
        count_if(paid_at_close < due).alias("missed_at_close"),
        count_if(paid_final < due).alias("missed_final"),
        count_if(paid_at_close != paid_final).alias("restated_contracts"),
    )
