"""Queries on balances, arrears and instalment settlement."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import balances
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    AS_OF_MONTH_SQL,
    AS_OF_DATE_SQL,
    month_series,
    ratio,
)

_PAID_SO_FAR = f"""paid_so_far AS (
    SELECT contract_id, month AS by_month, sum(amount) OVER (PARTITION BY contract_id ORDER BY month) AS so_far
    FROM monthly
    WHERE month <= {AS_OF_MONTH_SQL}
)"""

_POSITIONS = f"""positions AS (
    SELECT contract_id, company, daily, daily * tenor AS owed,
        daily * least(tenor, {AS_OF_DATE_SQL} - registration_date + 1) AS charged,
        (SELECT coalesce(sum(amount), 0) FROM payments
         WHERE payments.contract_id = loans.contract_id AND pay_date <= {AS_OF_DATE_SQL}) AS received
    FROM loans
)"""


def arrears_aging(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each loan's balance, arrears and actual days past due, crediting prepayments and late payments."""
    book = LoanBook(spark, data_dir, options)
    arrears = balances.arrears(book.contracts, book.payments, options.as_of)
    return cast_decimals_to_double(
        arrears.select(
            "contract_id",
            "company",
            "billed",
            "paid",
            "arrears",
            "balance",
            "days_past_due",
        )
    )


ARREARS_AGING_SQL = f"""{BOOK_CTES}, {_POSITIONS}
SELECT contract_id, company, charged::DOUBLE AS billed, received::DOUBLE AS paid,
    greatest(charged - received, 0)::DOUBLE AS arrears, greatest(owed - received, 0)::DOUBLE AS balance,
    (((greatest(charged - received, 0) + daily) * 1000000 - 1)::HUGEINT // (daily * 1000000)::HUGEINT)::BIGINT
        AS days_past_due
FROM positions
"""


def balance_weighted_par(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute month-end portfolio at risk: the outstanding balance more than 30, 60, 90 and 120 days overdue."""
    positions = balances.month_end_positions(
        LoanBook(spark, data_dir, options).accounts, options.as_of
    )
    return cast_decimals_to_double(balances.balance_weighted_par(positions))


BALANCE_WEIGHTED_PAR_SQL = f"""{BOOK_CTES}, {_PAID_SO_FAR}, month_ends AS (
    SELECT company, month, daily, greatest(daily * tenor - coalesce(so_far, 0), 0) AS open,
        daily * least(tenor, last_day(month) - registration_date + 1) - coalesce(so_far, 0) AS behind
    FROM (SELECT *, {month_series("vintage", AS_OF_MONTH_SQL)} AS month FROM loans WHERE company IS NOT NULL) grid
    ASOF LEFT JOIN paid_so_far ON grid.contract_id = paid_so_far.contract_id AND month >= by_month
)
SELECT company, month, count(*) FILTER (open > 0) AS open_loans, sum(open)::DOUBLE AS balance,
    sum(if(behind > 30 * daily, open, 0))::DOUBLE AS balance_30,
    sum(if(behind > 60 * daily, open, 0))::DOUBLE AS balance_60,
    sum(if(behind > 90 * daily, open, 0))::DOUBLE AS balance_90,
    sum(if(behind > 120 * daily, open, 0))::DOUBLE AS balance_120,
    {ratio("balance_30", "balance")} AS par30_share
FROM month_ends
GROUP BY company, month
"""


def instalment_settlement(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the month each instalment was settled, allocating payments to the oldest instalments first (FIFO)."""
    accounts = LoanBook(spark, data_dir, options).accounts
    return balances.settle_instalments(accounts, as_of=options.as_of)


INSTALMENT_SETTLEMENT_SQL = f"""{BOOK_CTES}, {_PAID_SO_FAR}, instalments AS (
    SELECT contract_id, month, due, sum(due) OVER (PARTITION BY contract_id ORDER BY month) AS owed
    FROM past
    WHERE due > 0
)
SELECT instalments.contract_id, month, due::DOUBLE AS expected_payment, min(by_month) AS settled_month,
    date_diff('month', month, min(by_month))::INT AS months_late
FROM instalments LEFT JOIN paid_so_far ON instalments.contract_id = paid_so_far.contract_id AND so_far >= owed
GROUP BY instalments.contract_id, month, due
"""


def contract_payoff(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each loan's payoff month and status: early, on time, late, overdue or running."""
    accounts = LoanBook(spark, data_dir, options).accounts
    return cast_decimals_to_double(balances.payoffs(accounts, as_of=options.as_of))


CONTRACT_PAYOFF_SQL = f"""{BOOK_CTES}, {_PAID_SO_FAR}, found AS (
    SELECT contract_id, (daily * tenor)::DOUBLE AS amount_owed, end_month,
        min(by_month) FILTER (so_far >= daily * tenor) AS payoff_month
    FROM loans LEFT JOIN paid_so_far USING (contract_id)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN payoff_month IS NULL THEN if(end_month < {AS_OF_MONTH_SQL}, 'overdue', 'running')
    WHEN payoff_month = end_month THEN 'on_time'
    ELSE if(payoff_month < end_month, 'early', 'late') END AS status
FROM found
"""


def exposure_concentration(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure the concentration of each company's outstanding balance in its largest loans."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(
        balances.concentration(
            balances.arrears(book.contracts, book.payments, options.as_of)
        )
    )


EXPOSURE_CONCENTRATION_SQL = f"""{BOOK_CTES}, {_POSITIONS}, ranked AS (
    SELECT company, (owed - received)::DOUBLE AS x, count(*) OVER (PARTITION BY company) AS n,
        row_number() OVER (PARTITION BY company ORDER BY owed - received) AS i
    FROM positions
    WHERE owed > received AND company IS NOT NULL
)
SELECT company, n AS loans, sum(x) AS balance, sum(x) FILTER (n - i < ceil(n / 100)) / balance AS top_share,
    sum(x * x) / balance / balance AS herfindahl, sum((2 * i - n - 1) * x) / n / balance AS gini
FROM ranked
GROUP BY company, n
"""
