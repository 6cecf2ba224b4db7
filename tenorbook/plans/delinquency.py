"""Missed payments, portfolio at risk (PAR) and roll rates between PAR buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import delinquency, transitions
from tenorbook.operators.ledger import financed_ledger
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    DUE_AND_PAID,
    AS_OF_MONTH_SQL,
    month_series,
    percent,
)
from tenorbook.policy import WRITE_OFF_STREAK


def missed_streaks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the missed-payment flag, consecutive missed months and PAR bucket for each contract month."""
    streaks = LoanBook(spark, data_dir, options).streaks()
    return streaks.select(
        "contract_id",
        "company",
        "month",
        "missed_payment",
        "consec_missed",
        "par_bucket",
    )


MISSED_STREAKS_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, month, missed AS missed_payment, streak AS consec_missed, bucket AS par_bucket
FROM streaks
"""


def par_trend(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute monthly portfolio at risk: the amount due, bucketed by consecutive missed months."""
    book = LoanBook(spark, data_dir, options)
    streaks = book.streaks(through=delinquency.latest_payment_date(book.payments))
    return cast_decimals_to_double(
        delinquency.par_trend(delinquency.par_buckets(streaks), book.payments)
    )


PAR_TREND_SQL = f"""{BOOK_CTES}, amounts AS (
    SELECT company, month,
        coalesce(sum(due) FILTER (streak = 0), 0) AS paid_up,
        coalesce(sum(due) FILTER (streak = 1), 0) AS one,
        coalesce(sum(due) FILTER (streak = 2), 0) AS two,
        coalesce(sum(due) FILTER (streak = 3), 0) AS three,
        coalesce(sum(due) FILTER (streak > 3), 0) AS more,
        coalesce(sum(due), 0) AS whole
    FROM streaks
    WHERE company IS NOT NULL AND month <= (SELECT max(pay_date) FROM payments)
    GROUP BY ALL
)
SELECT company, month, paid_up::DOUBLE AS "current", one::DOUBLE AS par30, two::DOUBLE AS par60,
    three::DOUBLE AS par90, more::DOUBLE AS par120, whole::DOUBLE AS total_par,
    if(whole > 0, {percent("paid_up", "whole")}, 0) AS current_pct,
    if(whole > 0, {percent("one", "whole")}, 0) AS par30_pct,
    if(whole > 0, {percent("two", "whole")}, 0) AS par60_pct,
    if(whole > 0, {percent("three", "whole")}, 0) AS par90_pct,
    if(whole > 0, {percent("more", "whole")}, 0) AS par120_pct
FROM amounts
"""


def delinquency_episodes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each episode of consecutive missed months with its duration, shortfall and outcome."""
    streaks = LoanBook(spark, data_dir, options).streaks(options.as_of)
    return cast_decimals_to_double(delinquency.episodes(streaks, as_of=options.as_of))


DELINQUENCY_EPISODES_SQL = f"""{BOOK_CTES}, runs AS (
    SELECT contract_id, end_month AS maturity, min(month) AS first_miss, max(month) AS last_miss,
        count(*)::INT AS months_missed, sum(due - paid)::DOUBLE AS shortfall
    FROM past
    WHERE missed
    GROUP BY contract_id, end_month, island
)
SELECT runs.contract_id, first_miss AS start_month, last_miss AS end_month, months_missed, shortfall,
    CASE WHEN past.month IS NOT NULL THEN 'cured' WHEN last_miss = maturity THEN 'matured' ELSE 'open' END
        AS outcome
FROM runs LEFT JOIN past ON past.contract_id = runs.contract_id AND past.month = last_miss + INTERVAL 1 MONTH
"""


def collections_worklist(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the top 100 delinquent contracts by current shortfall for each company and country."""
    book = LoanBook(spark, data_dir, options)
    recent_payments = book.payments.filter(
        col("pay_month") >= options.month(1 - WRITE_OFF_STREAK)
    )
    return cast_decimals_to_double(
        delinquency.build_worklist(
            financed_ledger(book.contracts, recent_payments, options.as_of),
            as_of=options.as_of,
        )
    )


COLLECTIONS_WORKLIST_SQL = f"""{BOOK_CTES}, candidates AS (
    SELECT july.company, july.country, contract_id, july.streak, sum(run.due - run.paid) AS short
    FROM past july JOIN past run USING (contract_id, island)
    WHERE july.month = {AS_OF_MONTH_SQL} AND july.streak BETWEEN 1 AND 4 AND july.company IS NOT NULL AND run.missed
    GROUP BY ALL
)
SELECT company, country,
    row_number() OVER (PARTITION BY company, country ORDER BY short DESC, contract_id)::INT AS priority,
    contract_id, streak AS consec_missed, short::DOUBLE AS shortfall
FROM candidates
QUALIFY priority <= 100
"""


def loan_tape(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the due-diligence loan tape: one row per financed contract with totals and a 24-month history."""
    streaks = LoanBook(spark, data_dir, options).streaks(options.as_of)
    return cast_decimals_to_double(delinquency.loan_tape(streaks, as_of=options.as_of))


LOAN_TAPE_SQL = f"""{BOOK_CTES}, totals AS (
    SELECT contract_id, company, count(*)::INT AS months_billed, {DUE_AND_PAID}, max(streak) AS worst_streak,
        max(month) FILTER (paid > 0) AS last_paid_month
    FROM past
    GROUP BY ALL
), histories AS (
    SELECT contract_id,
        string_agg(if(streak IS NULL, '-', least(streak, 9)::TEXT), '' ORDER BY month) AS history
    FROM (SELECT contract_id, {month_series("DATE '2023-08-01'", AS_OF_MONTH_SQL)} AS month FROM totals)
    LEFT JOIN past USING (contract_id, month)
    GROUP BY ALL
)
FROM totals JOIN histories USING (contract_id)
"""


def roll_rate_matrix(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute month-over-month roll rates between PAR buckets."""
    return transitions.roll_rates(
        LoanBook(spark, data_dir, options).streaks(options.as_of)
    )


ROLL_RATE_MATRIX_SQL = f"""{BOOK_CTES}, moves AS (
    SELECT later.company, later.month, earlier.bucket AS from_bucket, later.bucket AS to_bucket,
        count(*) AS contracts
    FROM past later JOIN past earlier ON later.contract_id = earlier.contract_id AND later.age = earlier.age + 1
    WHERE later.company IS NOT NULL
    GROUP BY ALL
)
SELECT *, contracts / sum(contracts) OVER (PARTITION BY company, month, from_bucket) AS share FROM moves
"""


def par_bucket_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Forecast each company's PAR bucket distribution for twelve months from its observed transition rates."""
    streaks = LoanBook(spark, data_dir, options).streaks(options.as_of)
    return transitions.forecast_buckets(streaks, as_of=options.as_of)


PAR_BUCKET_FORECAST_SQL = f"""{BOOK_CTES}, moves AS (
    SELECT later.company, least(earlier.streak, 4) AS streak, least(later.streak, 4) AS reached, count(*) AS n
    FROM past later JOIN past earlier ON later.contract_id = earlier.contract_id AND later.age = earlier.age + 1
    GROUP BY ALL
), chances AS MATERIALIZED (
    SELECT *, n / sum(n) OVER (PARTITION BY company, streak) AS chance FROM moves
), rolled(company, months_ahead, streak, share) AS (
    SELECT company, 0, least(streak, 4), count(*) / sum(count(*)) OVER (PARTITION BY company)
    FROM past
    WHERE month = {AS_OF_MONTH_SQL} AND company IS NOT NULL
    GROUP BY company, least(streak, 4)
    UNION ALL
    SELECT company, months_ahead + 1, coalesce(reached, streak), sum(share * coalesce(chance, 1))
    FROM rolled LEFT JOIN chances USING (company, streak)
    WHERE months_ahead < 12
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT company, months_ahead, unnest([0, 1, 2, 3, 4]) AS streak FROM rolled WHERE months_ahead > 0
)
SELECT grid.*, coalesce(share, 0) AS share FROM grid LEFT JOIN rolled USING (company, months_ahead, streak)
"""
