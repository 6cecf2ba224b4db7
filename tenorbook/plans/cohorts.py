"""Queries on loan performance by registration cohort."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import cohorts
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    COLLECTION_RATE,
    DUE_AND_PAID,
    AS_OF_MONTH_SQL,
    month_series,
    ratio,
)


def vintage_analysis(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each cohort's collection rate by months on book."""
    return cast_decimals_to_double(
        cohorts.vintage_analysis(LoanBook(spark, data_dir, options).on_book())
    )


VINTAGE_ANALYSIS_SQL = f"""{BOOK_CTES}
SELECT company, vintage, months_on_book, {DUE_AND_PAID}, {COLLECTION_RATE}
FROM on_book
WHERE company IS NOT NULL
GROUP BY ALL
"""


def cohort_repayment_curves(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each cohort's repayment rate (cumulative paid over cumulative due) by months on book."""
    vintages = cohorts.vintage_analysis(
        LoanBook(spark, data_dir, options).on_book(options.as_of)
    )
    return cast_decimals_to_double(cohorts.repayment_curves(vintages))


COHORT_REPAYMENT_CURVES_SQL = f"""{BOOK_CTES}
SELECT company, vintage, months_on_book,
    coalesce(sum(sum(due)) OVER so_far, 0)::DOUBLE AS cum_expected_payment,
    (sum(sum(paid)) OVER so_far)::DOUBLE AS cum_total_paid,
    100 * {ratio("cum_total_paid", "cum_expected_payment")} AS repayment_rate
FROM on_book
WHERE company IS NOT NULL AND month <= {AS_OF_MONTH_SQL}
GROUP BY company, vintage, months_on_book
WINDOW so_far AS (PARTITION BY company, vintage ORDER BY months_on_book)
"""


def vintage_ultimate_collections(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Project recent cohorts' cumulative collections at 24 months using chain-ladder factors from older cohorts."""
    book = LoanBook(spark, data_dir, options)
    cashflows = cohorts.cohort_flows(book.contracts, book.payments, as_of=options.as_of)
    return cast_decimals_to_double(
        cohorts.ultimate_collections(cashflows, as_of=options.as_of)
    )


VINTAGE_ULTIMATE_COLLECTIONS_SQL = f"""{BOOK_CTES}, lagged AS (
    SELECT company, vintage, least(date_diff('month', vintage, {AS_OF_MONTH_SQL}), 24)::INT AS age,
        date_diff('month', vintage, month) AS lag, sum(amount) AS amount
    FROM financed LEFT JOIN monthly USING (contract_id)
    WHERE company IS NOT NULL AND vintage <= {AS_OF_MONTH_SQL}
    GROUP BY ALL
), triangle AS (
    SELECT company, vintage, age, k, coalesce(sum(amount) FILTER (lag <= k), 0) AS paid,
        coalesce(sum(amount) FILTER (lag <= k + 1), 0) AS paid_next
    FROM (SELECT *, unnest(range(25)) AS k FROM lagged)
    GROUP BY ALL
), factors AS (
    SELECT company, k, if(sum(paid) > 0, {ratio("sum(paid_next)", "sum(paid)")}, 1) AS factor
    FROM triangle
    WHERE age > k
    GROUP BY ALL
)
SELECT triangle.company, vintage, age, paid::DOUBLE AS paid_so_far, coalesce(product(factor), 1) AS development,
    paid_so_far * development AS paid_at_24
FROM triangle LEFT JOIN factors ON triangle.company = factors.company AND factors.k >= age
WHERE triangle.k = age
GROUP BY triangle.company, vintage, age, paid
"""


def _valued_cohort_flows(book: LoanBook) -> DataFrame:
    contracts_with_value = book.contracts.dropna(subset=["contract_value_usd"])
    return cohorts.cohort_flows(
        contracts_with_value, book.payments, as_of=book.options.as_of
    )


def cohort_payback(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each cohort's payback period: the months taken to recover the amount invested."""
    return cast_decimals_to_double(
        cohorts.payback(_valued_cohort_flows(LoanBook(spark, data_dir, options)))
    )


COHORT_PAYBACK_SQL = f"""{BOOK_CTES}, members AS (
    FROM financed WHERE company IS NOT NULL AND vintage <= {AS_OF_MONTH_SQL} AND contract_value_usd IS NOT NULL
), cohorts AS (
    SELECT company, vintage, count(*) AS contracts, sum(contract_value_usd) - sum(down_payment_usd) AS outlay
    FROM members
    GROUP BY ALL
), receipts AS (
    SELECT company, vintage, month, sum(amount) AS amount FROM members JOIN monthly USING (contract_id) GROUP BY ALL
), month_ends AS (
    SELECT company, vintage, contracts, outlay, by_month,
        coalesce(sum(amount) FILTER (month <= by_month), 0) AS so_far
    FROM (SELECT *, {month_series("vintage", AS_OF_MONTH_SQL)} AS by_month FROM cohorts) LEFT JOIN receipts USING (company, vintage)
    GROUP BY ALL
)
SELECT company, vintage, contracts, outlay::DOUBLE AS invested, arg_max(so_far, by_month)::DOUBLE AS collected,
    date_diff('month', vintage, min(by_month) FILTER (so_far >= outlay))::INT AS payback_months,
    CASE WHEN outlay > 0 THEN collected / invested END AS cash_multiple
FROM month_ends
GROUP BY company, vintage, contracts, outlay
"""


def cohort_irr(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each cohort's realised internal rate of return (IRR) to date."""
    return cast_decimals_to_double(
        cohorts.realised_irr(_valued_cohort_flows(LoanBook(spark, data_dir, options)))
    )


def vintage_age_period_effects(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Decompose loan performance into cohort, loan age and calendar month effects."""
    return cast_decimals_to_double(
        cohorts.fit_age_period_effects(
            LoanBook(spark, data_dir, options).ledger(options.as_of)
        )
    )
