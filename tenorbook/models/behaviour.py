"""Monthly snapshots of payment behaviour, with point-in-time features and subsequent outcomes per contract.

The behavioural models train on all snapshots with known outcomes, and score the
snapshots for the month in which they are run.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    dayofmonth,
    lead,
    lit,
)

from tenorbook.functions.columns import clamp, coalesce_zero
from tenorbook.functions.dates import days_in_month, months_apart
from tenorbook.functions.rates import ratio
from tenorbook.operators.balances import amount_owed
from tenorbook.operators.delinquency import missed_streaks
from tenorbook.policy import WRITE_OFF_STREAK

HORIZON_MONTHS = 6

# Cap each month's payment at this many instalments, so that one large payment cannot mask many missed ones.
_MAX_PAID_SHARE = 2

_STREAK_FLAGS = tuple(
    f"streak_reached_{streak}" for streak in range(1, WRITE_OFF_STREAK + 1)
)
FEATURES = (
    *_STREAK_FLAGS,
    "last_share",
    "recent_share",
    "mean_share",
    "missed_share",
    "silent_share",
    "last_silent",
    "newness",
    "progress",
)


def build_snapshots(ledger: DataFrame, as_of: date) -> DataFrame:
    """Build one row per contract and billed `snapshot_month` up to `as_of`, with the snapshot's age in `months_ago`.

    `FEATURES`, `streak`, `months_left` and `balance_cents` use no payments after the snapshot month. Outcomes for the
    following months are in `worst_streak_ahead` and the arrays `due_ahead` and `paid_ahead`.
    """
    snapshots = _add_window_aggregates(missed_streaks(ledger)).withColumn(
        "months_ago", months_apart("snapshot_month", as_of)
    )
    owed_cents = coalesce_zero(amount_owed().cast("double") * 100)
    maturity_date = date_add("registration_date", "contract_tenor_days")
    return snapshots.filter(col("months_ago") >= 0).withColumns(
        {
            **{
                name: (col("streak") > threshold).cast("double")
                for threshold, name in enumerate(_STREAK_FLAGS)
            },
            "progress": clamp(
                coalesce(ratio("paid_cents", owed_cents), lit(1.0)), 0, 1
            ),
            "balance_cents": owed_cents - col("paid_cents"),
            "months_left": months_apart("snapshot_month", maturity_date),
            "last_month_owed": dayofmonth(maturity_date) / days_in_month(maturity_date),
        }
    )


def _add_window_aggregates(streaks: DataFrame) -> DataFrame:
    """Add historical features and future outcomes to each ledger row, in one pass over the contract's months."""
    contract_window = Window.partitionBy("contract_id").orderBy("age")
    cumulative_window = contract_window.rowsBetween(Window.unboundedPreceding, 0)
    paid_share = clamp(
        coalesce(ratio("paid_cents", "due_cents"), lit(1.0)), 0, _MAX_PAID_SHARE
    )
    no_payment = (col("paid_cents") <= 0).cast("double")

    def collect_future_values(column: str) -> Column:
        return array(
            *[
                lead(column, month + 1).over(contract_window)
                for month in range(HORIZON_MONTHS)
            ]
        )

    return streaks.select(
        "contract_id",
        "registration_date",
        "daily_payment_amount_usd",
        "contract_tenor_days",
        col("month").alias("snapshot_month"),
        col("consec_missed").alias("streak"),
        paid_share.alias("last_share"),
        avg(paid_share).over(contract_window.rowsBetween(-2, 0)).alias("recent_share"),
        avg(paid_share).over(cumulative_window).alias("mean_share"),
        avg(col("missed_payment").cast("double"))
        .over(cumulative_window)
        .alias("missed_share"),
        avg(no_payment).over(cumulative_window).alias("silent_share"),
        no_payment.alias("last_silent"),
        (1 / (col("age") + 1)).alias("newness"),
        coalesce_zero(
            F.max("consec_missed").over(contract_window.rowsBetween(1, HORIZON_MONTHS))
        ).alias("worst_streak_ahead"),
        collect_future_values("due_cents").alias("due_ahead"),
        collect_future_values("paid_cents").alias("paid_ahead"),
        F.sum("paid_cents").over(cumulative_window).alias("paid_cents"),
    )


def filter_matured_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots whose full outcome horizon has elapsed."""
    return snapshots.filter(col("months_ago") >= HORIZON_MONTHS)


def filter_current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots for the current month."""
    return snapshots.filter(col("months_ago") == 0)
