"""Loss metrics for contracts written off after consecutive missed monthly payments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, product, when

from tenorbook.functions.columns import clip_lower, total
from tenorbook.functions.dates import months_apart
from tenorbook.functions.money import cents_to_usd, micros_to_usd
from tenorbook.functions.rates import percent, ratio
from tenorbook.operators.balances import amount_owed
from tenorbook.operators.delinquency import latest_payment_date
from tenorbook.operators.ledger import paid_in_month, join_payment_history
from tenorbook.operators.shapes import (
    explode_months,
    fill_missing_months,
    group_by_non_null,
    cumulative_window,
)
from tenorbook.policy import (
    AS_OF,
    BY_COMPANY,
    BY_FAMILY,
    DAYS_PER_MONTH,
    WRITE_OFF_DAYS,
    WRITE_OFF_STREAK,
)


def with_write_off_month(streaks: DataFrame) -> DataFrame:
    """Add `write_off_month`, the first month the contract reaches `WRITE_OFF_STREAK` (null in earlier rows)."""
    breach_month = when(col("consec_missed") >= WRITE_OFF_STREAK, col("month"))
    return streaks.withColumn(
        "write_off_month",
        F.min(breach_month).over(cumulative_window(["contract_id"], "age")),
    )


def write_off_rate(
    streaks: DataFrame,
    payments: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    threshold_days: int = WRITE_OFF_DAYS,
) -> DataFrame:
    """Return the monthly percentage of billed contracts more than `threshold_days` overdue.

    Covers months up to the latest payment. This is a point-in-time (stock) metric: a contract is no
    longer counted once it pays a month in full or its schedule ends.
    """
    observed_streaks = streaks.filter(col("month") <= latest_payment_date(payments))
    counts = group_by_non_null(observed_streaks, by, "month").agg(
        count("*").alias("contracts"),
        count_if(col("consec_missed") * DAYS_PER_MONTH > threshold_days).alias(
            "written_off"
        ),
    )
    return counts.withColumn("write_off_rate", percent("written_off", "contracts"))


def write_offs_and_recoveries(
    streaks: DataFrame,
    payment_history: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the number of new write-offs, the written-off balance and the recovered amount per month.

    Each contract is written off at most once. Recoveries come from the output of `build_payment_history`,
    so they include payments made after the schedule has ended.
    """
    cumulative_paid = cents_to_usd(
        F.sum("paid_cents").over(cumulative_window(["contract_id"], "age"))
    )
    threshold_breaches = streaks.withColumn(
        "loss", clip_lower(amount_owed() - cumulative_paid, 0)
    ).filter(col("consec_missed") == WRITE_OFF_STREAK)
    write_offs = group_by_non_null(threshold_breaches, by, "contract_id").agg(
        F.min("month").alias("write_off_month"), min_by("loss", "month").alias("loss")
    )
    is_write_off = col("step") == 0
    contract_months = explode_months(
        join_payment_history(write_offs, payment_history), "write_off_month", as_of
    )
    events = contract_months.filter(is_write_off | paid_in_month("month").isNotNull())
    return events.groupBy(*by, "month").agg(
        count_if(is_write_off).alias("new_write_offs"),
        total(when(is_write_off, col("loss"))).alias("written_off_amount"),
        total(when(~is_write_off, micros_to_usd(paid_in_month("month")))).alias(
            "recovered_amount"
        ),
    )


def survival_curves(streaks: DataFrame, by: Sequence[str] = BY_FAMILY) -> DataFrame:
    """Estimate the Kaplan-Meier probability of surviving to each `age` without a write-off.

    Contracts are right-censored after their last ledger month, so active contracts do not bias the curve.
    """
    write_off_month = col("write_off_month")
    at_risk = with_write_off_month(streaks).filter(
        write_off_month.isNull() | (write_off_month == col("month"))
    )
    counts = group_by_non_null(at_risk, by, "age").agg(
        count("*").alias("at_risk"), count(write_off_month).alias("write_offs")
    )
    conditional_survival = 1 - ratio("write_offs", "at_risk")
    return counts.withColumn(
        "survival", product(conditional_survival).over(cumulative_window(by, "age"))
    )


def loss_curves(
    streaks: DataFrame, by: Sequence[str] = BY_COMPANY, as_of: date = AS_OF
) -> DataFrame:
    """Return the cumulative share of contracts written off, by cohort and `age`, up to `as_of`."""
    cohort_keys = (*by, "vintage")
    monthly_counts = group_by_non_null(
        with_write_off_month(streaks), by, "vintage", "month"
    ).agg(
        count_if(col("age") == 0).alias("opened"),
        count_if(col("write_off_month") == col("month")).alias("lost"),
    )
    curves = fill_missing_months(monthly_counts, cohort_keys, as_of).select(
        *cohort_keys,
        months_apart("vintage", "month").alias("age"),
        F.sum("opened").over(cumulative_window(cohort_keys)).alias("contracts"),
        F.sum("lost").over(cumulative_window(cohort_keys)).alias("written_off"),
    )
    return curves.withColumn("loss_share", ratio("written_off", "contracts"))
