"""Queries on collection and repayment rates."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.jobs import reports
from tenorbook.operators import collection
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    COLLECTION_RATE,
    DUE_AND_PAID,
    UNROUNDED_COLLECTION_RATE,
    round_to_cents,
    percent,
    ratio,
    to_utc,
)


def collection_rate_trend(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each company's monthly collection rate (amount paid over amount due), with running totals."""
    ledger = LoanBook(spark, data_dir, options).ledger(options.year_end)
    monthly_rates = collection.collection_rate(ledger, through=options.year_end)
    return cast_decimals_to_double(collection.repayment_rate(monthly_rates))


COLLECTION_RATE_TREND_SQL = f"""{BOOK_CTES}, trend AS (
    SELECT company, month, {DUE_AND_PAID}, {COLLECTION_RATE},
        sum(sum(paid)) OVER so_far AS all_paid, coalesce(sum(sum(due)) OVER so_far, 0) AS all_due
    FROM ledger
    WHERE company IS NOT NULL AND month <= DATE '2025-12-31'
    GROUP BY company, month
    WINDOW so_far AS (PARTITION BY company ORDER BY month)
)
SELECT * EXCLUDE (all_paid, all_due), all_paid::DOUBLE AS cum_total_paid,
    all_due::DOUBLE AS cum_expected_payment, {percent("all_paid", "all_due")} AS repayment_rate
FROM trend
"""


def repayment_rate_trend(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each company's cumulative repayment rate by month."""
    return collection_rate_trend(spark, data_dir, options).select(
        "company", "month", "repayment_rate"
    )


REPAYMENT_RATE_TREND_SQL = (
    f"SELECT company, month, repayment_rate FROM ({COLLECTION_RATE_TREND_SQL})"
)


def product_collection_rate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the monthly collection rate for each product."""
    return cast_decimals_to_double(
        reports.product_report(LoanBook(spark, data_dir, options).on_book())
    )


PRODUCT_COLLECTION_RATE_SQL = f"""{BOOK_CTES}
SELECT company, month, baseunit_productname, product_family, {DUE_AND_PAID}, {COLLECTION_RATE}
FROM on_book
WHERE company IS NOT NULL AND baseunit_productname IS NOT NULL AND product_family IS NOT NULL
GROUP BY ALL
"""


def segment_collection_cube(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build a cube of collection rates by company, country and customer attributes, including subtotals."""
    return cast_decimals_to_double(
        collection.segment_cube(
            LoanBook(spark, data_dir, options).ledger(options.as_of)
        )
    )


SEGMENT_COLLECTION_CUBE_SQL = f"""{BOOK_CTES}
SELECT grouping(company, country, gender, occupation, source_of_light)::INT AS rolled_up,
    company, country, gender, occupation, source_of_light,
    count(DISTINCT contract_id) AS contracts, {DUE_AND_PAID}, {UNROUNDED_COLLECTION_RATE}
FROM past
GROUP BY CUBE (company, country, gender, occupation, source_of_light)
HAVING count(*) > 0
"""


def rolling_collection_trend(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute trailing 3- and 12-month collection rates per product, with the prior-year rate and product rank."""
    return collection.rolling_collection(
        LoanBook(spark, data_dir, options).ledger(options.as_of)
    )


ROLLING_COLLECTION_TREND_SQL = f"""{BOOK_CTES}, totals AS (
    SELECT company, baseunit_productname, month, sum(due) * 100 AS due, sum(paid) * 100 AS paid
    FROM past
    GROUP BY ALL
), pairs AS (
    SELECT company, baseunit_productname, later.month, earlier.due, earlier.paid,
        date_diff('month', earlier.month, later.month) AS ago
    FROM totals later JOIN totals earlier USING (company, baseunit_productname)
), rates AS (
    SELECT company, baseunit_productname, month,
        100 * {ratio("sum(paid) FILTER (ago < 3)", "sum(due) FILTER (ago < 3)")} AS rate_3m,
        100 * {ratio("sum(paid)", "sum(due)")} AS rate_12m
    FROM pairs
    WHERE ago BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT *,
    (SELECT rate_3m FROM rates other
     WHERE other.company = this.company AND other.baseunit_productname = this.baseunit_productname
        AND other.month = this.month - INTERVAL 1 YEAR) AS rate_3m_year_ago,
    CASE WHEN rate_3m IS NOT NULL THEN (
        SELECT 1 + count(*) FROM rates other
        WHERE other.company = this.company AND other.month = this.month AND other.rate_3m > this.rate_3m
    )::INT END AS product_rank
FROM rates this
"""


def prorated_collection_rate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure how much billing the first and last months in full, without proration, understates collection rates."""
    return cast_decimals_to_double(
        collection.prorated_collection(
            LoanBook(spark, data_dir, options).ledger(options.as_of)
        )
    )


PRORATED_COLLECTION_RATE_SQL = f"""{BOOK_CTES}, prorated AS (
    SELECT *, coalesce(daily, 0) * greatest(
        least(last_day(month), registration_date + tenor - 1) - greatest(month, registration_date) + 1, 0
    ) AS owed
    FROM past
)
SELECT company, month, coalesce(sum(due), 0)::DOUBLE AS expected_payment, sum(owed)::DOUBLE AS prorated_payment,
    sum(paid)::DOUBLE AS total_paid, {UNROUNDED_COLLECTION_RATE},
    100 * {ratio("sum(paid)", "sum(owed)")} AS prorated_rate
FROM prorated
WHERE company IS NOT NULL
GROUP BY ALL
"""


def collection_restatement(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare collections and missed payments at month close with figures restated for late-arriving payments."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(
        collection.restatements(book.contracts, book.payments, as_of=options.as_of)
    )


COLLECTION_RESTATEMENT_SQL = f"""{BOOK_CTES}, in_time AS (
    SELECT contract_id, month, {round_to_cents("sum(amount)")} AS known
    FROM payments
    WHERE {to_utc("received_at")} < month + INTERVAL 1 MONTH
    GROUP BY ALL
), both_views AS (
    SELECT *, coalesce(known, 0) AS at_close FROM past LEFT JOIN in_time USING (contract_id, month)
)
SELECT company, month, coalesce(sum(due), 0)::DOUBLE AS expected_payment,
    sum(at_close)::DOUBLE AS paid_at_close, sum(paid)::DOUBLE AS paid_final,
    count(*) FILTER (at_close < due) AS missed_at_close, count(*) FILTER (paid < due) AS missed_final,
    count(*) FILTER (at_close <> paid) AS restated_contracts
FROM both_views
WHERE company IS NOT NULL
GROUP BY ALL
"""
