"""Monthly ledger of amounts due and paid, used as the basis for all historical metrics.

Payments are first aggregated to one payment history row per contract and joined one-to-one to the
contracts. Each contract is exploded into months only after that join. The ledger, the largest table in
the analysis, is therefore never shuffled: it is already partitioned by contract, as required by the
per-contract windows and aggregations.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    datediff,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    year,
)

from tenorbook.functions.columns import (
    ColumnLike,
    as_column,
    clip_upper,
    floor_div,
    coalesce_zero,
)
from tenorbook.functions.dates import days_in_month, month_start
from tenorbook.functions.money import instalment_cents, micros_to_cents, usd_to_micros
from tenorbook.operators.shapes import explode_months
from tenorbook.operators.sizing import spread, estimate_task_count
from tenorbook.operators.skew import preaggregate_hot_keys
from tenorbook.policy import DAYS_PER_MONTH, FINANCED
from tenorbook.schemas import TERM_COLUMNS

HISTORY_COLUMN = "paid_by_year"

_MONTH_TOTAL_COLUMNS = {month: f"paid_{month}" for month in range(1, 13)}


def filter_financed(contracts: DataFrame) -> DataFrame:
    """Keep the contracts that are paid in instalments."""
    return contracts.filter(col("contract_type") == FINANCED)


def select_billing_terms(contracts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return financed contracts with only the columns the ledger needs and the `by` grouping columns."""
    return filter_financed(contracts).select(
        *dict.fromkeys(["contract_id", *TERM_COLUMNS, "start_month", "end_month", *by])
    )


def build_payment_history(payments: DataFrame, **subset_filters: Column) -> DataFrame:
    """Return one row per contract id, with its dated payments summed by calendar month.

    `paid_by_year` maps a year to its twelve monthly totals in micros; read it with `paid_in_month`.
    `first_paid` and `last_paid` are the earliest and latest payment dates. `lifetime_rows` and
    `lifetime_micros` also include undated payments. Each keyword argument adds a history column of that
    name for the payments that match the given condition.

    Hot keys are pre-aggregated in each task before the shuffle, and only one entry per year is collected, so
    row size does not grow with the number of payments. The result is partitioned by contract, with a partition
    count that scales with the input size. A ledger built on it inherits that partitioning.
    """
    amounts = payments.select(
        "contract_id",
        "pay_month",
        lit(1).alias("rows"),
        usd_to_micros("total_paid").alias("micros"),
        *[condition.alias(name) for name, condition in subset_filters.items()],
    )
    if tasks := estimate_task_count(payments):
        # A split of a large export has about one payment per contract, so pre-aggregating every key would waste memory.
        amounts = spread(
            preaggregate_hot_keys(amounts, "contract_id", ["rows", "micros"]),
            "contract_id",
            tasks=tasks,
        )
    with_date_parts = amounts.withColumns(
        {"year": year("pay_month"), "month_of_year": F.month("pay_month")}
    )
    # Group by the subset flags, since twelve more sums would double the aggregation state per contract.
    yearly_totals = with_date_parts.groupBy("contract_id", "year", *subset_filters).agg(
        F.min("pay_month").alias("first_paid"),
        F.max("pay_month").alias("last_paid"),
        F.sum("rows").alias("lifetime_rows"),
        F.sum("micros").alias("lifetime_micros"),
        *[
            expr(f"sum(if(month_of_year = {month}, micros, null)) {name}")
            for month, name in _MONTH_TOTAL_COLUMNS.items()
        ],
    )
    lifetime_aggs = [
        F.min("first_paid").alias("first_paid"),
        F.max("last_paid").alias("last_paid"),
        *[F.sum(name).alias(name) for name in ("lifetime_rows", "lifetime_micros")],
    ]
    by_contract = yearly_totals if tasks else yearly_totals.repartition("contract_id")
    if subset_filters:
        history_aggs = [
            _monthly_totals_array("true").alias(HISTORY_COLUMN),
            *[_monthly_totals_array(name).alias(name) for name in subset_filters],
        ]
        yearly_history = by_contract.groupBy("contract_id", "year").agg(
            *lifetime_aggs, *history_aggs
        )
    else:
        yearly_history = by_contract.withColumn(
            HISTORY_COLUMN, array(*_MONTH_TOTAL_COLUMNS.values())
        )
    return yearly_history.groupBy("contract_id").agg(
        *lifetime_aggs,
        *[
            _collect_totals_by_year(name).alias(name)
            for name in (HISTORY_COLUMN, *subset_filters)
        ],
    )


def _monthly_totals_array(condition: str) -> Column:
    sum_exprs = ", ".join(
        f"sum(if({condition}, {name}, null))" for name in _MONTH_TOTAL_COLUMNS.values()
    )
    return expr(f"array({sum_exprs})")


def _collect_totals_by_year(totals_column: str) -> Column:
    # Skip undated payments here: a filter would be pushed down to the scan and parse every date twice.
    return map_from_entries(
        collect_list(when(col("year").isNotNull(), struct("year", totals_column)))
    )


def paid_in_month(month: ColumnLike, history_column: str = HISTORY_COLUMN) -> Column:
    """Return an account's unrounded payment total for a month in micros, or null if the month has no payments."""
    month = as_column(month)
    return try_element_at(try_element_at(history_column, year(month)), F.month(month))


def join_payment_history(
    contracts: DataFrame, history: DataFrame, how: str = "left"
) -> DataFrame:
    """Build accounts by joining each contract to its row from `build_payment_history`."""
    # Both sides grow with the portfolio, and a sort-merge join keeps the ordering that downstream windows need.
    return contracts.join(history.hint("merge"), "contract_id", how)


def monthly_totals(payments: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate `payment_rows`, unrounded `paid_micros` and any extra measures per contract id and `month`.

    Null ids and undated payments (a null month) are kept as their own groups.
    """
    totals = payments.groupBy(
        "contract_id", month_start("pay_month").alias("month_key")
    ).agg(
        # A filter on the grouping key would be pushed down to the scan and parse every date a second time.
        month_start(F.min("pay_month")).alias("month"),
        count("*").alias("payment_rows"),
        F.sum(usd_to_micros("total_paid")).alias("paid_micros"),
        *measures,
    )
    return totals.drop("month_key")


def monthly_actuals(totals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the dated `monthly_totals` of contracts with a non-null `company`, with `total_paid` rounded to cents."""
    contract_companies = contracts.select("contract_id", "company").filter(
        col("company").isNotNull()
    )
    matched_totals = totals.filter(col("month").isNotNull()).join(
        contract_companies, "contract_id"
    )
    total_paid = (micros_to_cents("paid_micros") / 100).alias("total_paid")
    extra_columns = totals.drop("contract_id", "month", "payment_rows").columns
    return matched_totals.select(
        "contract_id", "company", "month", "payment_rows", total_paid, *extra_columns
    )


def expand_billing_months(
    contracts: DataFrame, start: ColumnLike, end: ColumnLike, step: str = "step"
) -> DataFrame:
    """Return one row per contract and `month` in a range, with `due_cents` (daily amount times days in the month)."""
    with_daily_amount = contracts.withColumn(
        "daily_micros", usd_to_micros("daily_payment_amount_usd")
    )
    contract_months = explode_months(with_daily_amount, start, end, step)
    return contract_months.withColumn(
        "due_cents", instalment_cents("daily_micros", days_in_month("month"))
    )


def expected_schedule(
    contracts: DataFrame, through: date | Column | None = None
) -> DataFrame:
    """Expand each contract into its instalments: `month`, `age` (0 in the first month) and `due_cents`.

    The schedule runs from `start_month` to the earlier of `end_month` and `through`, inclusive.
    The first and last months are billed in full, so the total due exceeds daily amount times tenor.
    A contract without a date or tenor has no rows, and one without a daily amount has null instalments.
    """
    end = "end_month" if through is None else clip_upper("end_month", through)
    return expand_billing_months(contracts, "start_month", end, step="age")


def with_paid_amounts(account_months: DataFrame) -> DataFrame:
    """Add the amount paid in `month` as `paid_micros` and `paid_cents` (rounded half-even), defaulting to 0."""
    with_micros = account_months.withColumn(
        "paid_micros", coalesce_zero(paid_in_month("month"))
    )
    return with_micros.withColumn("paid_cents", micros_to_cents("paid_micros"))


def build_account_ledger(
    accounts: DataFrame, through: date | Column | None = None
) -> DataFrame:
    """Build the same ledger as `financed_ledger` from contracts already joined to their payment history."""
    return with_paid_amounts(expected_schedule(filter_financed(accounts), through))


def financed_ledger(
    contracts: DataFrame, payments: DataFrame, through: date | Column | None = None
) -> DataFrame:
    """Build the schedule of every financed contract, with the amount paid in each month.

    Rows include all contract columns. Deposits, undated payments and payments outside the
    schedule are excluded.
    """
    return build_account_ledger(
        join_payment_history(contracts, build_payment_history(payments)), through
    )


def with_months_on_book(ledger: DataFrame) -> DataFrame:
    """Add `months_on_book`, the number of full 30-day periods from registration to the first of the month."""
    periods = floor_div(datediff("month", "registration_date"), DAYS_PER_MONTH)
    return ledger.withColumn("months_on_book", periods.cast("int"))


def filter_on_book(ledger: DataFrame) -> DataFrame:
    """Keep the ledger months that start within the tenor and add `months_on_book`.

    The registration month is dropped unless the sale was on the 1st, so totals are lower than the full
    ledger's. 30-day periods do not align with calendar months, so a contract can repeat or skip a value.
    """
    return with_months_on_book(ledger.filter(col("month") >= col("registration_date")))


def ledger_amounts() -> list[Column]:
    """Return the `expected_payment` and `total_paid` columns in dollars, for display."""
    return [
        (col("due_cents") / 100).alias("expected_payment"),
        (col("paid_cents") / 100).alias("total_paid"),
    ]
