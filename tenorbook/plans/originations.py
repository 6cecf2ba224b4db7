"""Financed portfolio growth and origination mix."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import originations
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    AS_OF_MONTH_SQL,
    AS_OF_DATE_SQL,
    month_series,
)

BASELINE_YEARS_BACK = 2


def portfolio_stock_flow(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build a monthly roll-forward of financed contracts (opening, originated, matured, closing) with deposits."""
    contracts = LoanBook(spark, data_dir, options).contracts
    return cast_decimals_to_double(
        originations.stock_and_flow(contracts, as_of=options.as_of)
    )


PORTFOLIO_STOCK_FLOW_SQL = f"""{BOOK_CTES}, members AS (
    FROM financed WHERE registration_date <= {AS_OF_DATE_SQL} AND tenor >= 0
), calendar AS (
    SELECT company, {month_series("min(vintage)", AS_OF_MONTH_SQL)} AS month FROM members GROUP BY company
)
SELECT company, month, count(*) FILTER (vintage < month AND end_month >= month) AS opening,
    count(*) FILTER (vintage = month) AS originated, count(*) FILTER (end_month = month) AS matured,
    count(*) FILTER (vintage <= month AND end_month > month) AS closing,
    sum(if(vintage = month, down_payment_usd, 0))::DOUBLE AS deposits
FROM calendar JOIN members USING (company)
GROUP BY ALL
"""


def origination_mix_drift(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure drift in each company's new customer and product mix with the population stability index (PSI).

    The baseline is the calendar year two years before the as-of date.
    """
    contracts = LoanBook(spark, data_dir, options).contracts
    return originations.mix_drift(
        contracts, baseline_year=options.as_of.year - BASELINE_YEARS_BACK
    )


ORIGINATION_MIX_DRIFT_SQL = f"""{BOOK_CTES}, sales AS (
    SELECT company, date_trunc('quarter', registration_date)::DATE AS sold_in, attribute, category, count(*) AS n
    FROM financed
    UNPIVOT INCLUDE NULLS (category FOR attribute IN (country, gender, occupation, source_of_light, product_family))
    GROUP BY ALL
), quarters AS (
    SELECT DISTINCT company, sold_in AS quarter_start
    FROM sales
    WHERE year(sold_in) > 2023 AND company IN (SELECT company FROM sales WHERE year(sold_in) = 2023)
), counts AS (
    SELECT company, quarter_start, attribute, category, sum(if(sold_in = quarter_start, n, 0)) AS recent,
        sum(if(year(sold_in) = 2023, n, 0)) AS base
    FROM quarters JOIN sales USING (company)
    WHERE sold_in = quarter_start OR year(sold_in) = 2023
    GROUP BY ALL
), shares AS (
    SELECT *, (recent + 0.5e0) / (sum(recent) OVER side + count(*) OVER side / 2) AS recent_share,
        (base + 0.5e0) / (sum(base) OVER side + count(*) OVER side / 2) AS base_share
    FROM counts
    WINDOW side AS (PARTITION BY company, quarter_start, attribute)
)
SELECT company, quarter_start, attribute, sum(recent)::BIGINT AS contracts,
    sum((recent_share - base_share) * ln(recent_share / base_share)) AS stability_index
FROM shares
GROUP BY ALL
"""
