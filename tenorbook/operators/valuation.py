"""Instalment projections and discounted cash flow valuation.

For every contract type, the projected payment is the unrounded daily amount times the number of days
in each month that starts within the tenor. Projections assume full collection, even for contracts in
default; `risk_adjusted_value` and `backtest_projection` compare that assumption with actual collections.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bround,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    last_day,
    lit,
    row_number,
    when,
)

from tenorbook.functions.columns import ColumnLike, clip_lower, clip_upper, total
from tenorbook.functions.dates import (
    days_in_month,
    month_index,
    month_start,
    months_apart,
)
from tenorbook.functions.money import micros_to_usd
from tenorbook.functions.rates import discount_factor, ratio
from tenorbook.operators.delinquency import WORST_BUCKET, bucket_number, missed_streaks
from tenorbook.operators.ledger import paid_in_month
from tenorbook.operators.shapes import explode_months, group_by_non_null
from tenorbook.policy import (
    AS_OF,
    BY_COMPANY,
    DISCOUNT_RATE,
    PROJECTION_MONTHS,
    PROJECTION_START,
)
from tenorbook.workspace import materialize

# Metric label for the single-row portfolio value report.
VALUE_LABEL = "Estimated Portfolio Value ({months}-month discounted cash flow)"


def _first_projected_month() -> Column:
    """Return the first month that starts on or after the registration date."""
    return date_add(last_day(date_sub("registration_date", 1)), 1)


def _project_payments(
    contracts: DataFrame, first_month: ColumnLike, last_month: ColumnLike
) -> DataFrame:
    schedule = explode_months(
        contracts,
        clip_lower(_first_projected_month(), first_month),
        clip_upper("end_month", last_month),
    )
    return schedule.withColumn(
        "expected_payment", col("daily_payment_amount_usd") * days_in_month("month")
    )


def cashflow_projection(
    contracts: DataFrame,
    start: date = PROJECTION_START,
    months: int = PROJECTION_MONTHS,
) -> DataFrame:
    """Return one row per contract and projected `month`, with its `expected_payment`.

    `step` is 0 in the contract's first projected month.
    """
    return _project_payments(
        contracts, month_start(start), add_months(month_start(start), months - 1)
    )


def monthly_projection(projection: DataFrame) -> DataFrame:
    """Sum projected payments by month across the portfolio, rounding half-even to cents."""
    return projection.groupBy("month").agg(
        bround(total("expected_payment"), 2).alias("expected_payment")
    )


def discounted_cashflow(
    monthly_totals: DataFrame,
    annual_rate: float = DISCOUNT_RATE,
    calendar_start: date | None = None,
) -> DataFrame:
    """Discount each month of a `monthly_projection` by its `period`.

    By default, `period` is the 1-based row number, so a missing month shifts later months to earlier
    periods. If `calendar_start` is set, periods count calendar months, with that month as period 1.
    """
    if calendar_start:
        period = months_apart(calendar_start, "month") + 1
    else:
        # An unpartitioned window is safe here: there is only one row per projected month.
        period = row_number().over(Window.orderBy("month"))
    with_period = monthly_totals.select(
        "month", period.alias("period"), "expected_payment"
    )
    factor = discount_factor(annual_rate, "period")
    return with_period.withColumns(
        {
            "discount_factor": factor,
            "discounted_cashflow": col("expected_payment") * factor,
        }
    )


def portfolio_value(
    discounted_cashflows: DataFrame, months: int = PROJECTION_MONTHS
) -> DataFrame:
    """Sum the output of `discounted_cashflow` into a single row with a `metric` label and its `value`."""
    label = lit(VALUE_LABEL.format(months=months))
    return discounted_cashflows.agg(
        label.alias("metric"), total("discounted_cashflow").alias("value")
    )


def value_by_group(
    projection: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    start: date = PROJECTION_START,
    annual_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Return the number of projected contracts, projected amount and present value for each group.

    Amounts are discounted by calendar month. Null grouping keys are retained.
    """
    monthly_totals = projection.groupBy(*by, "month").agg(
        count_if(col("step") == 0).alias("starting"),
        total("expected_payment").alias("amount"),
    )
    return monthly_totals.groupBy(*by).agg(
        F.sum("starting").alias("contracts"),
        F.sum("amount").alias("projected_amount"),
        F.sum(
            col("amount")
            * discount_factor(annual_rate, months_apart(start, "month") + 1)
        ).alias("value"),
    )


def run_off(contracts: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Project each group's monthly `amount` over the full contract terms. Null grouping keys are retained.

    Contracts with the same month range are pre-aggregated before the range is exploded.
    """
    month_ranges = contracts.groupBy(
        *by, _first_projected_month().alias("first_month"), "end_month"
    ).agg(total("daily_payment_amount_usd").alias("daily"))
    schedule = explode_months(month_ranges, "first_month", "end_month")
    return schedule.groupBy(*by, "month").agg(
        F.sum(col("daily") * days_in_month("month")).alias("amount")
    )


def scenario_values(
    contracts: DataFrame, scenarios: DataFrame, by: Sequence[str] = BY_COMPANY
) -> DataFrame:
    """Compute each group's present value under every valid scenario.

    A valid scenario has a start date, a horizon, and an annual rate and collection share between 0 and 1.
    Contracts are scanned once, regardless of the number of scenarios.
    """
    monthly_totals = materialize(run_off(contracts, by), "run-off")
    valid_scenarios = scenarios.filter(
        col("annual_rate").between(0, 1) & col("collection_share").between(0, 1)
    )
    remaining_months = (
        monthly_totals.agg(F.max(month_index("month"))).scalar()
        - month_index("start_date")
        + 1
    )
    # Cap the horizon at the last projected month: it may extend far beyond it, and later months add no value.
    horizon = clip_upper(
        clip_lower("horizon_months", 0), coalesce(remaining_months, lit(0))
    )
    periods = explode_months(
        valid_scenarios, "start_date", add_months("start_date", horizon - 1)
    )
    weight = col("collection_share") * discount_factor("annual_rate", col("step") + 1)
    weighted_cashflows = monthly_totals.join(
        periods.select("scenario_id", "month", weight.alias("worth")), "month"
    )
    return weighted_cashflows.groupBy("scenario_id", *by).agg(
        F.sum("amount").alias("projected_amount"),
        F.sum(col("amount") * col("worth")).alias("value"),
    )


def risk_adjusted_value(
    ledger: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    as_of: date = AS_OF,
    months: int = PROJECTION_MONTHS,
    annual_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Scale each risk bucket's present value by its actual collection rate over the `months` up to `as_of`.

    `full_value` is the present value of future instalments for contracts currently in the bucket.
    `past_yield` is the paid-to-due ratio for contracts that were in the bucket `months` ago.
    The ledger must include future months.
    """
    offset = col("offset")
    # Buckets depend only on the last few months, so filter out older months and contracts before sorting.
    filtered_ledger = ledger.withColumn("offset", months_apart(as_of, "month")).filter(
        (months_apart("end_month", as_of) <= months)
        & offset.between(-months - WORST_BUCKET + 1, months)
    )
    bucket = bucket_number("consec_missed")
    in_lookback = offset.between(1 - months, 0)
    present_value = col("due_cents") / 100 * discount_factor(annual_rate, offset)
    contract_metrics = group_by_non_null(
        missed_streaks(filtered_ledger), by, "contract_id"
    ).agg(
        F.max(when(offset == 0, bucket)).alias("bucket_now"),
        F.max(when(offset == -months, bucket)).alias("bucket_then"),
        F.sum(when(offset > 0, present_value)).alias("value"),
        F.sum(when(in_lookback, col("due_cents"))).alias("past_due"),
        F.sum(when(in_lookback, col("paid_cents"))).alias("past_paid"),
    )

    # Explode each contract into two rows: one for its current bucket's value, one for its past bucket's yield.
    is_current = col("is_now")
    exploded = contract_metrics.withColumn("is_now", explode(lit([True, False])))
    streak = when(is_current, col("bucket_now")).otherwise(col("bucket_then"))
    lookback_due, lookback_paid = (
        F.sum(when(~is_current, col(name))) for name in ("past_due", "past_paid")
    )
    buckets = exploded.groupBy(*by, streak.alias("streak")).agg(
        count_if(is_current).alias("contracts"),
        total(when(is_current, col("value"))).alias("full_value"),
        when(lookback_due > 0, ratio(lookback_paid, lookback_due)).alias("past_yield"),
    )
    non_empty_buckets = buckets.filter(
        col("streak").isNotNull() & (col("contracts") > 0)
    )
    return non_empty_buckets.withColumn(
        "adjusted_value", col("full_value") * col("past_yield")
    )


def backtest_projection(
    accounts: DataFrame,
    first_start: date,
    by: Sequence[str] = BY_COMPANY,
    as_of: date = AS_OF,
    months: int = PROJECTION_MONTHS,
) -> DataFrame:
    """Compare projected with actual collections for every `start_month` since `first_start`.

    Each projection covers the contracts registered before its start month. Eligibility depends only on
    vintage, so contracts are aggregated by vintage once and only the totals are replicated per start month.
    """
    projection = _project_payments(accounts, month_start(first_start), as_of)
    cohort_totals = group_by_non_null(
        projection, by, "vintage", col("month").alias("target")
    ).agg(
        total("expected_payment").alias("projected"),
        total(micros_to_usd(paid_in_month("month"))).alias("collected"),
    )
    earliest_start = greatest(
        add_months("vintage", 1), add_months("target", 1 - months), lit(first_start)
    )
    with_start_month = explode_months(
        cohort_totals, earliest_start, "target"
    ).withColumnRenamed("month", "start_month")
    totals = with_start_month.groupBy(
        *by, "start_month", col("target").alias("month")
    ).agg(F.sum("projected").alias("projected"), F.sum("collected").alias("collected"))
    return totals.withColumn("realised_share", ratio("collected", "projected"))
