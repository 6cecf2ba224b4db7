"""Finance income by the effective interest method.

A loan's instalments amortise its principal (contract value less deposit) at a constant daily rate. Each month
accrues interest at that rate on the carrying amount. Rates are expressed as the force of interest,
`force` = log(1 + rate), which keeps the formulas numerically stable for rates near 0 and for very long tenors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    date_add,
    datediff,
    exp,
    expm1,
    greatest,
    lit,
    log,
    sequence,
    when,
)

from tenorbook.functions.columns import coalesce_zero
from tenorbook.operators.balances import amount_owed
from tenorbook.operators.ledger import filter_financed
from tenorbook.operators.shapes import explode_months

# The log annuity factor is convex in the force of interest, so Newton's method converges monotonically. This many
# iterations are more than enough to reach full precision for any tenor and amounts that the input types can hold.
_NEWTON_STEPS = 20


def _log_annuity(force: Column, days: Column) -> Column:
    """Return the log present value of an annuity paying 1 at the end of each day for `days` days."""
    decay = F.abs(force)
    log_max_term = when(force > 0, -force).otherwise(-force * days)
    return when(force == 0, log(days)).otherwise(
        log_max_term + log(expm1(-decay * days) / expm1(-decay))
    )


def _solve_force_of_interest(markup: Column, days: Column) -> Column:
    """Solve for the force of interest that discounts level daily payments to exp(-`markup`) times their sum."""

    def newton_step(force: Column, _: Column) -> Column:
        duration = greatest(-1 / expm1(-force) - days / expm1(force * days), lit(1.0))
        return when(force == 0, 0.0).otherwise(
            force + (_log_annuity(force, days) - log(days) + markup) / duration
        )

    return aggregate(
        sequence(lit(1), lit(_NEWTON_STEPS)), 2 * markup / (days + 1), newton_step
    )


def income_schedule(contracts: DataFrame) -> DataFrame:
    """Compute `instalments`, `daily_rate`, closing `carrying_amount` and `finance_income` per loan and tenor month.

    Loans are financed contracts with a registration date and a positive daily amount, tenor and principal. The daily
    amount is due at the end of each day from registration. The rate is negative if the total due is below principal.
    """
    daily_due = col("daily_payment_amount_usd").cast("double")
    tenor = col("contract_tenor_days")
    principal = col("contract_value_usd") - coalesce_zero("down_payment_usd")
    loans = filter_financed(contracts).filter(
        (daily_due > 0) & (tenor > 0) & (principal > 0)
    )
    markup = when(amount_owed() == principal, 0.0).otherwise(
        log(daily_due * tenor / principal.cast("double"))
    )
    with_markup = loans.withColumn("markup", markup)
    with_force = with_markup.withColumn(
        "force", _solve_force_of_interest(col("markup"), tenor.cast("double"))
    )
    loan_months = explode_months(
        with_force, "registration_date", date_add("registration_date", tenor - 1)
    )

    def remaining_days(day: Column) -> Column:
        return greatest(
            tenor - greatest(datediff(day, "registration_date"), lit(0)), lit(0)
        )

    def balance(days: Column) -> Column:
        present_value = daily_due * exp(_log_annuity(col("force"), days))
        return when((days == 0) | (col("force") == 0), daily_due * days).otherwise(
            present_value
        )

    days_at_start = remaining_days(col("month"))
    days_at_end = remaining_days(add_months("month", 1))
    opening = when(col("step") == 0, principal.cast("double")).otherwise(
        balance(days_at_start)
    )
    amount_due = (col("daily_payment_amount_usd") * (days_at_start - days_at_end)).cast(
        "double"
    )
    return loan_months.select(
        "contract_id",
        "company",
        "month",
        amount_due.alias("instalments"),
        expm1("force").alias("daily_rate"),
        balance(days_at_end).alias("carrying_amount"),
        when(col("force") == 0, 0.0)
        .otherwise(amount_due + balance(days_at_end) - opening)
        .alias("finance_income"),
    )
