"""Balances and arrears. Unlike streaks, these credit every dated payment, early or late."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    last_day,
    least,
    lit,
    log,
    when,
)

from tenorbook.functions.columns import (
    ColumnLike,
    as_column,
    clip_lower,
    clip_upper,
    floor_div,
    coalesce_zero,
    total,
)
from tenorbook.functions.dates import month_start, months_apart
from tenorbook.functions.money import MICROS_PER_CENT, micros_to_usd
from tenorbook.functions.rates import ratio
from tenorbook.operators.ledger import (
    expand_billing_months,
    filter_financed,
    with_paid_amounts,
)
from tenorbook.operators.shapes import group_by_non_null, cumulative_window
from tenorbook.policy import AS_OF, BY_COMPANY

OVERDUE_DAYS = (30, 60, 90, 120)

# Balances are ranked within log-scale bands about 0.4% wide, so there are at most roughly
# 16,000 bands and no task sorts more than one of them.
_BANDS_PER_E_FOLD = 256


def filter_loans(contracts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Filter to financed contracts registered by `as_of` with a positive daily amount and tenor."""
    return filter_financed(contracts).filter(
        (col("registration_date") <= as_of)
        & (col("daily_payment_amount_usd") > 0)
        & (col("contract_tenor_days") > 0)
    )


def amount_owed() -> Column:
    """Return the total amount repayable on a loan, excluding the deposit."""
    return col("daily_payment_amount_usd") * col("contract_tenor_days")


def _days_billed(end_date: ColumnLike) -> Column:
    return least(
        datediff(as_column(end_date), "registration_date") + 1, "contract_tenor_days"
    )


def arrears(
    contracts: DataFrame, payments: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Add each loan's `billed` and `paid` totals, `arrears`, `balance` and `days_past_due` at `as_of`."""
    paid_by_cutoff = when(col("pay_month") <= as_of, col("total_paid"))
    totals = payments.groupBy("contract_id").agg(F.sum(paid_by_cutoff).alias("paid"))
    daily_amount = col("daily_payment_amount_usd")
    days_billed = _days_billed(as_of)
    paid = coalesce_zero("paid")
    return (
        filter_loans(contracts, as_of)
        .join(totals, "contract_id", "left")
        .withColumns(
            {
                "billed": daily_amount * days_billed,
                "paid": paid,
                "arrears": clip_lower(daily_amount * days_billed - paid, 0),
                "balance": clip_lower(amount_owed() - paid, 0),
                "days_past_due": clip_lower(
                    days_billed - floor_div(paid, daily_amount), 0
                ),
            }
        )
    )


def cumulative_payments(accounts: DataFrame, end_date: ColumnLike) -> DataFrame:
    """Return one row per account and month through `end_date`, with the month-end running total `paid_so_far_micros`.

    Rows start at registration or the first payment, whichever is earlier, and are not limited by the tenor.
    """
    monthly = with_paid_amounts(
        expand_billing_months(
            accounts, least("start_month", "first_paid"), end_date, step="age"
        )
    )
    return monthly.withColumn(
        "paid_so_far_micros",
        F.sum("paid_micros").over(cumulative_window(["contract_id"], "age")),
    )


def month_end_positions(accounts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each loan's `balance` and `days_past_due` at every month end from registration through `as_of`."""
    monthly = cumulative_payments(filter_loans(accounts, as_of), as_of).filter(
        col("month") >= col("start_month")
    )
    days_covered = floor_div("paid_so_far_micros", "daily_micros")
    return monthly.withColumns(
        {
            "balance": greatest(
                amount_owed() - micros_to_usd("paid_so_far_micros"), lit(0)
            ),
            "days_past_due": clip_lower(
                _days_billed(last_day("month")) - days_covered, 0
            ),
        }
    )


def balance_weighted_par(
    positions: DataFrame, by: Sequence[str] = BY_COMPANY
) -> DataFrame:
    """Compute the month-end outstanding balance and portfolio at risk (PAR) over 30, 60, 90 and 120 days past due."""
    dpd_band = sum((col("days_past_due") > days).cast("int") for days in OVERDUE_DAYS)
    bands = group_by_non_null(positions, by, "month", dpd_band.alias("band")).agg(
        count_if(col("balance") > 0).alias("loans"), F.sum("balance").alias("amount")
    )
    overdue_aggs = [
        total(when(col("band") >= band, col("amount"))).alias(f"balance_{days}")
        for band, days in enumerate(OVERDUE_DAYS, start=1)
    ]
    totals = bands.groupBy(*by, "month").agg(
        F.sum("loans").alias("open_loans"),
        F.sum("amount").alias("balance"),
        *overdue_aggs,
    )
    return totals.withColumn("par30_share", ratio("balance_30", "balance"))


def payoffs(accounts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Find the first month each loan ended fully repaid, and classify its status against the scheduled end month.

    A later refund does not reverse a payoff.
    """
    last_active = clip_upper(greatest("start_month", "last_paid"), as_of)
    monthly = cumulative_payments(filter_loans(accounts, as_of), last_active)
    is_paid_off = micros_to_usd("paid_so_far_micros") >= amount_owed()
    group_cols = (
        "contract_id",
        "daily_payment_amount_usd",
        "contract_tenor_days",
        "end_month",
    )
    payoff_months = monthly.groupBy(*group_cols).agg(
        F.min(when(is_paid_off, col("month"))).alias("payoff_month")
    )
    payoff = col("payoff_month")
    maturity = col("end_month")
    status = (
        when(payoff < maturity, "early")
        .when(payoff == maturity, "on_time")
        .when(payoff > maturity, "late")
        .when(maturity < month_start(as_of), "overdue")
        .otherwise("running")
    )
    return payoff_months.select(
        "contract_id",
        amount_owed().alias("amount_owed"),
        maturity,
        payoff,
        status.alias("status"),
    )


def settle_instalments(accounts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Allocate payments to instalments in FIFO order and find the month each instalment was settled.

    Cumulative instalments and cumulative payments are sorted together per contract, by descending amount.
    An instalment's settlement month is the earliest month among the preceding payment rows. This takes
    a single sort and avoids a quadratic comparison of every instalment with every month.
    """
    scheduled = filter_financed(accounts).filter(col("end_month").isNotNull())
    monthly = cumulative_payments(
        scheduled, clip_upper(greatest("end_month", "last_paid"), as_of)
    )
    is_due = col("month").between(col("start_month"), col("end_month")) & (
        col("due_cents") > 0
    )
    cumulative_due = F.sum(when(is_due, col("due_cents"))).over(
        cumulative_window(["contract_id"], "age")
    )

    is_instalment = col("is_instalment")
    cumulative_paid = floor_div("paid_so_far_micros", MICROS_PER_CENT)
    events = (
        monthly.withColumn("owed_so_far", cumulative_due)
        .withColumn("is_instalment", explode(lit([False, True])))
        .filter(when(is_instalment, is_due).otherwise(col("paid_micros") > 0))
        .withColumn(
            "level", when(is_instalment, col("owed_so_far")).otherwise(cumulative_paid)
        )
    )
    descending_window = Window.partitionBy("contract_id").orderBy(
        desc("level"), is_instalment
    )
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    settled = events.withColumn(
        "settled_month", F.min(when(~is_instalment, col("month"))).over(running_window)
    )
    return settled.filter(is_instalment).select(
        "contract_id",
        "month",
        (col("due_cents") / 100).alias("expected_payment"),
        "settled_month",
        months_apart("month", "settled_month").alias("months_late"),
    )


def _rank_balances(balances: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each group and distinct balance, count its `ties`, the `smaller` balances and the group's total `loans`."""
    band = floor(log("balance") * _BANDS_PER_E_FOLD)
    balance_counts = (
        group_by_non_null(balances, by, "balance")
        .agg(count("*").alias("ties"))
        .withColumn("band", band)
    )
    band_sizes = balance_counts.groupBy(*by, "band").agg(F.sum("ties").alias("size"))
    band_offsets = band_sizes.select(
        *by,
        "band",
        (F.sum("size").over(cumulative_window(by, "band")) - col("size")).alias(
            "in_lower_bands"
        ),
        F.sum("size").over(Window.partitionBy(*by)).alias("loans"),
    )
    rank_in_band = F.sum("ties").over(
        cumulative_window([*by, "band"], "balance")
    ) - col("ties")
    return balance_counts.join(band_offsets, [*by, "band"]).withColumn(
        "smaller", col("in_lower_bands") + rank_in_band
    )


def concentration(
    balances: DataFrame, by: Sequence[str] = BY_COMPANY, top_percent: int = 1
) -> DataFrame:
    """Measure concentration of positive balances: the largest loans' share, Herfindahl index and Gini coefficient."""
    ranked = _rank_balances(balances.filter(col("balance") > 0), by)
    tie_count = col("ties")
    smaller_count = col("smaller")
    loan_count = col("loans")
    amount = col("balance").cast("double")
    cutoff_rank = loan_count - ceil(loan_count * top_percent / 100)
    ties_in_top = least(
        tie_count, clip_lower(smaller_count + tie_count - cutoff_rank, 0)
    )
    totals = ranked.groupBy(*by).agg(
        F.sum(tie_count).alias("loans"),
        F.sum(col("balance") * tie_count).alias("balance"),
        F.sum(amount * ties_in_top).alias("top"),
        F.sum(amount * amount * tie_count).alias("squares"),
        F.sum(amount * tie_count * (2 * smaller_count + tie_count - loan_count)).alias(
            "rank_weighted"
        ),
    )
    return totals.select(
        *by,
        "loans",
        "balance",
        ratio("top", amount).alias("top_share"),
        ratio("squares", amount * amount).alias("herfindahl"),
        ratio("rank_weighted", amount * loan_count).alias("gini"),
    )
