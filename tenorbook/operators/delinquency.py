"""Delinquency reports: missed-payment streaks, portfolio at risk (PAR) and collections worklists."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    when,
)

from tenorbook.functions.columns import clip_upper, total
from tenorbook.functions.dates import month_start, months_apart
from tenorbook.functions.money import total_usd
from tenorbook.functions.rates import percent
from tenorbook.operators.collection import due_and_paid_aggs
from tenorbook.operators.shapes import group_by_non_null
from tenorbook.operators.skew import top_n_per_group
from tenorbook.policy import AS_OF, BY_COMPANY, PAR_BUCKETS, WRITE_OFF_STREAK

WORST_BUCKET = len(PAR_BUCKETS) - 1


def bucket_number(streak: Column | str) -> Column:
    """Return the PAR bucket index for a streak, capped at `WORST_BUCKET`."""
    return clip_upper(streak, WORST_BUCKET)


def bucket_name(streak: Column | str) -> Column:
    """Return the PAR bucket name for a streak."""
    return lit(list(PAR_BUCKETS))[bucket_number(streak)]


def is_missed() -> Column:
    """Return whether a ledger month was underpaid. False if the amount due is null."""
    return coalesce(col("paid_cents") < col("due_cents"), lit(False))


def missed_streaks(ledger: DataFrame) -> DataFrame:
    """Add `missed_payment`, the count of consecutive missed months (`consec_missed`) and its `par_bucket`.

    `prior_streak` is the previous month's streak, null in a contract's first row. Months are evaluated
    independently: prepayments do not carry forward, and a fully paid month resets the streak regardless of arrears.
    """
    prior_window = (
        Window.partitionBy("contract_id")
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    age_after_last_paid = F.max(when(~is_missed(), col("age") + 1)).over(prior_window)
    streak_start = coalesce(age_after_last_paid, F.min("age").over(prior_window))
    flagged = ledger.withColumns(
        {"missed_payment": is_missed(), "prior_streak": col("age") - streak_start}
    )
    streak = when(
        col("missed_payment"), coalesce(col("prior_streak") + 1, lit(1))
    ).otherwise(0)
    return flagged.withColumn("consec_missed", streak).withColumn(
        "par_bucket", bucket_name("consec_missed")
    )


def latest_payment_date(payments: DataFrame) -> Column:
    """Return the latest payment date as a scalar subquery, including payments with no matching contract."""
    return payments.agg(F.max("pay_month")).scalar()


def par_buckets(streaks: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Compute `par_amount` per group, month and bucket from the month's instalments, not outstanding balances."""
    return group_by_non_null(streaks, by, "month", "par_bucket").agg(
        total_usd("due_cents").alias("par_amount")
    )


def par_trend(
    buckets: DataFrame, payments: DataFrame, by: Sequence[str] = BY_COMPANY
) -> DataFrame:
    """Pivot `par_buckets` into columns with a total and percentages, up to the latest payment month.

    Buckets are mutually exclusive and `total_par` includes `current`. Percentages are 0 unless the total is positive.
    """
    bucket_aggs = {
        bucket.lower(): total(when(col("par_bucket") == bucket, col("par_amount")))
        for bucket in PAR_BUCKETS
    }
    observed = buckets.filter(col("month") <= latest_payment_date(payments))
    pivoted = observed.groupBy(*by, "month").agg(
        *[agg.alias(name) for name, agg in bucket_aggs.items()],
        F.sum("par_amount").alias("total_par"),
    )
    has_positive_total = col("total_par") > 0
    return pivoted.withColumns(
        {
            f"{name}_pct": when(
                has_positive_total, percent(name, "total_par")
            ).otherwise(0)
            for name in bucket_aggs
        }
    )


def _aggregate_missed_runs(
    streaks: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per run of consecutive missed months, keeping the contract-level `passthrough_cols`."""
    run_start_month = add_months("month", 1 - col("consec_missed"))
    missed_months = streaks.filter("missed_payment")
    return missed_months.groupBy(
        "contract_id", run_start_month.alias("start_month"), *passthrough_cols
    ).agg(
        F.max("month").alias("end_month"),
        F.max("consec_missed").alias("months_missed"),
        total_usd(col("due_cents") - col("paid_cents")).alias("shortfall"),
    )


def episodes(streaks: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each run of missed months up to `as_of`, with its length, shortfall and outcome.

    A run is `cured` if a fully paid month follows it, `matured` if it ends with the schedule, and otherwise `open`.
    """
    runs = _aggregate_missed_runs(
        streaks.filter(col("month") <= as_of), col("end_month").alias("maturity")
    )
    outcome = (
        when(col("end_month") == col("maturity"), "matured")
        .when(col("end_month") == month_start(as_of), "open")
        .otherwise("cured")
    )
    return runs.withColumn("outcome", outcome).drop("maturity")


def build_worklist(
    ledger: DataFrame,
    team_cols: Sequence[str] = ("company", "country"),
    top_n: int = 100,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each team's `top_n` delinquent contracts by current shortfall, excluding write-offs.

    Contracts with a null company are excluded. Null is a valid value in the other team columns.
    """
    # A lookback of WRITE_OFF_STREAK months is enough to distinguish collectable contracts from write-offs.
    in_lookback = months_apart("month", as_of).between(0, WRITE_OFF_STREAK - 1)
    is_active = col("company").isNotNull() & (col("end_month") >= month_start(as_of))
    runs = _aggregate_missed_runs(
        missed_streaks(ledger.filter(is_active & in_lookback)), *team_cols
    )
    candidates = runs.filter(
        (col("end_month") == month_start(as_of))
        & (col("months_missed") < WRITE_OFF_STREAK)
    )
    ranked = top_n_per_group(
        candidates,
        team_cols,
        [desc("shortfall"), "contract_id"],
        top_n,
        rank="priority",
    )
    streak = col("months_missed").alias("consec_missed")
    return ranked.select(*team_cols, "priority", "contract_id", streak, "shortfall")


def loan_tape(
    streaks: DataFrame, as_of: date = AS_OF, history_months: int = 24
) -> DataFrame:
    """Return one row per contract with its totals up to `as_of` and a payment history string.

    `history` has one character per month, oldest first: the streak length capped at 9, or a hyphen
    for an unbilled month.
    """
    billed = streaks.filter(col("month") <= as_of).withColumns(
        {
            "months_ago": months_apart("month", as_of),
            "digit": clip_upper("consec_missed", 9),
        }
    )
    digits = [
        expr(f"max(if(months_ago = {offset}, digit, null))")
        for offset in reversed(range(history_months))
    ]
    return billed.groupBy("contract_id", "company").agg(
        count("*").cast("int").alias("months_billed"),
        *due_and_paid_aggs(),
        F.max("consec_missed").alias("worst_streak"),
        F.max(when(col("paid_cents") > 0, col("month"))).alias("last_paid_month"),
        array_join(array(*digits).cast("array<string>"), "", "-").alias("history"),
    )


def latest_delinquency_status(streaks: DataFrame) -> DataFrame:
    """Return each contract's latest ledger `month`, latest streak, longest streak and missed month count."""
    return streaks.groupBy("contract_id").agg(
        F.max("month").alias("month"),
        max_by("consec_missed", "age").alias("consec_missed"),
        F.max("consec_missed").alias("worst_streak"),
        count_if("missed_payment").cast("int").alias("missed_months"),
    )
