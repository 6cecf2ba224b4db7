"""Cash flow, projection and portfolio valuation queries."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.jobs import reports
from tenorbook.operators import cash, income, valuation
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    AS_OF_MONTH_SQL,
    round_to_cents,
    month_series,
    ratio,
)
from tenorbook.schemas import SCENARIOS

BACKTEST_MONTHS_BACK = 30

_COMING_YEAR = "month BETWEEN DATE '2025-08-01' AND DATE '2026-07-01'"


def cash_flow(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute monthly disbursements, inflows and cumulative net cash flow per company and product."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(
        cash.cash_flow(cash.disbursements(book.contracts), cash.inflows(book.on_book()))
    )


CASH_FLOW_SQL = f"""{BOOK_CTES}, sold AS (
    SELECT company, product_family, baseunit_productname, vintage AS month, sum(contract_value_usd) AS value
    FROM contracts
    GROUP BY ALL
), billed AS (
    SELECT company, product_family, baseunit_productname, month, sum(due) AS due, sum(paid) AS paid
    FROM on_book
    GROUP BY ALL
), aligned AS (
    SELECT *, coalesce(paid, 0) - coalesce(value, 0) AS net
    FROM sold FULL JOIN billed USING (company, product_family, baseunit_productname, month)
    WHERE company || product_family || baseunit_productname || month IS NOT NULL
)
SELECT company, product_family, baseunit_productname, month, coalesce(value, 0)::DOUBLE AS disbursed_amount,
    coalesce(due, 0)::DOUBLE AS expected_payment, coalesce(paid, 0)::DOUBLE AS total_paid,
    net::DOUBLE AS net_cash_flow,
    sum(net) OVER (PARTITION BY company, product_family, baseunit_productname ORDER BY month)::DOUBLE
        AS cumulative_net_cash_flow
FROM aligned
"""


def total_cash_flow(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute monthly cash flow per company, including deposits, cash sales and payments outside the schedule."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(cash.all_cash(book.contracts, book.payments))


TOTAL_CASH_FLOW_SQL = f"""{BOOK_CTES}, sold AS (
    SELECT company, vintage AS month, sum(contract_value_usd) AS value, sum(down_payment_usd) AS deposits
    FROM contracts
    GROUP BY ALL
), taken AS (
    SELECT company, month, sum(amount) AS receipts FROM payments JOIN contracts USING (contract_id) GROUP BY ALL
), billed AS (
    SELECT company, month, sum(unrounded) AS in_ledger FROM ledger GROUP BY ALL
), aligned AS (
    SELECT company, month, coalesce(COLUMNS(['value', 'deposits', 'receipts', 'in_ledger']), 0)
    FROM sold FULL JOIN taken USING (company, month) LEFT JOIN billed USING (company, month)
    WHERE company IS NOT NULL AND month IS NOT NULL
)
SELECT company, month, value::DOUBLE AS disbursed_amount, deposits::DOUBLE AS upfront,
    in_ledger::DOUBLE AS instalments, (receipts - in_ledger)::DOUBLE AS other_receipts,
    (deposits + receipts - value)::DOUBLE AS net_cash_flow,
    sum(deposits + receipts - value) OVER (PARTITION BY company ORDER BY month)::DOUBLE AS cumulative_net_cash_flow
FROM aligned
"""


def cashflow_projection(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Project each contract's payments for the next twelve months."""
    return cast_decimals_to_double(
        reports.projection_report(LoanBook(spark, data_dir, options).contracts, options)
    )


CASHFLOW_PROJECTION_SQL = f"""{BOOK_CTES}
SELECT month, contract_id, company, projected::DOUBLE AS expected_payment FROM projection WHERE {_COMING_YEAR}
"""


def discounted_cashflow(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the monthly projected totals and discount factors used to value the portfolio."""
    return cast_decimals_to_double(
        reports.discounted_projection(
            LoanBook(spark, data_dir, options).contracts, options
        )
    )


DISCOUNTED_CASHFLOW_SQL = f"""{BOOK_CTES}
SELECT month, row_number() OVER (ORDER BY month)::INT AS period,
    {round_to_cents("coalesce(sum(projected), 0)")}::DOUBLE AS expected_payment,
    pow(1.15, -period / 12) AS discount_factor, expected_payment * discount_factor AS discounted_cashflow
FROM projection
WHERE {_COMING_YEAR}
GROUP BY month
"""


def portfolio_value(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Value the portfolio as twelve months of projected payments, discounted at 15% a year."""
    return reports.value_report(LoanBook(spark, data_dir, options).contracts, options)


PORTFOLIO_VALUE_SQL = f"""
SELECT '{valuation.VALUE_LABEL.format(months=12)}' AS metric, coalesce(sum(discounted_cashflow), 0) AS value
FROM ({DISCOUNTED_CASHFLOW_SQL})
"""


def portfolio_value_by_company(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Value each company's portfolio, discounting the twelve-month projection by calendar month offset."""
    contracts = LoanBook(spark, data_dir, options).contracts
    start = options.projection_start
    projection = valuation.cashflow_projection(
        contracts, start, options.projection_months
    )
    return cast_decimals_to_double(
        valuation.value_by_group(
            projection, start=start, annual_rate=options.discount_rate
        )
    )


PORTFOLIO_VALUE_BY_COMPANY_SQL = f"""{BOOK_CTES}
SELECT company, count(DISTINCT contract_id) AS contracts, coalesce(sum(projected), 0)::DOUBLE AS projected_amount,
    coalesce(sum(projected * pow(1.15, -date_diff('month', {AS_OF_MONTH_SQL}, month) / 12)), 0) AS value
FROM projection
WHERE {_COMING_YEAR}
GROUP BY ALL
"""


def scenario_valuation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Value each company's portfolio per scenario (start date, horizon, discount rate and collection share)."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(
        valuation.scenario_values(book.contracts, book.raw(SCENARIOS))
    )


SCENARIO_VALUATION_SQL = f"""{BOOK_CTES}, periods AS (
    SELECT *, date_diff('month', start_date, month) + 1 AS period
    FROM valuation_scenarios JOIN projection ON date_diff('month', start_date, month) + 1 BETWEEN 1 AND horizon_months
    WHERE annual_rate BETWEEN 0 AND 1 AND collection_share BETWEEN 0 AND 1 AND isfinite(annual_rate + collection_share)
)
SELECT scenario_id, company, coalesce(sum(projected), 0)::DOUBLE AS projected_amount,
    coalesce(sum(projected * collection_share * pow(1 + annual_rate, -period / 12)), 0) AS value
FROM periods
GROUP BY ALL
"""


def risk_adjusted_value(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Value the active portfolio using each risk bucket's actual collection rate over the past year."""
    ledger = LoanBook(spark, data_dir, options).ledger(
        options.month(options.projection_months)
    )
    return valuation.risk_adjusted_value(
        ledger,
        as_of=options.as_of,
        months=options.projection_months,
        annual_rate=options.discount_rate,
    )


RISK_ADJUSTED_VALUE_SQL = f"""{BOOK_CTES}, following_year AS (
    SELECT seen.company, seen.month, least(seen.streak, 4) AS streak, count(DISTINCT seen.contract_id) AS contracts,
        coalesce(sum(later.due * pow(1.15, (seen.age - later.age) / 12)), 0) AS full_value,
        CASE WHEN sum(later.due) > 0 THEN {ratio("sum(later.paid)", "sum(later.due)")} END AS past_yield
    FROM streaks seen
    LEFT JOIN ledger later ON later.contract_id = seen.contract_id AND later.age - seen.age BETWEEN 1 AND 12
    WHERE seen.company IS NOT NULL AND seen.month IN (DATE '2024-07-01', {AS_OF_MONTH_SQL})
    GROUP BY ALL
)
SELECT company, streak, contracts, full_value, past_yield, full_value * past_yield AS adjusted_value
FROM (SELECT company, streak, contracts, full_value FROM following_year WHERE month = {AS_OF_MONTH_SQL})
LEFT JOIN (SELECT company, streak, past_yield FROM following_year WHERE month < {AS_OF_MONTH_SQL}) USING (company, streak)
"""


def projection_backtest(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Backtest the twelve-month projection against actual collections, starting from each of the past 31 months."""
    accounts = LoanBook(spark, data_dir, options).accounts
    earliest_start = options.month(-BACKTEST_MONTHS_BACK)
    return cast_decimals_to_double(
        valuation.backtest_projection(
            accounts,
            earliest_start,
            as_of=options.as_of,
            months=options.projection_months,
        )
    )


PROJECTION_BACKTEST_SQL = f"""{BOOK_CTES}, replayed AS (
    SELECT company, registration_date, month, projected AS billed, amount,
        {month_series("month - INTERVAL 11 MONTH", "month")} AS start_month
    FROM projection LEFT JOIN monthly USING (contract_id, month)
    WHERE company IS NOT NULL AND month <= {AS_OF_MONTH_SQL}
)
SELECT company, start_month, month, coalesce(sum(billed), 0)::DOUBLE AS projected,
    coalesce(sum(amount), 0)::DOUBLE AS collected, {ratio("collected", "projected")} AS realised_share
FROM replayed
WHERE start_month >= DATE '2023-01-01' AND registration_date < start_month
GROUP BY company, start_month, month
"""


def finance_income_schedule(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each loan's effective interest rate, with monthly income and carrying amount over its term."""
    return income.income_schedule(LoanBook(spark, data_dir, options).contracts)
