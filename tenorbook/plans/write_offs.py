"""Write-offs: contracts more than 120 days overdue."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import delinquency, transitions, write_offs
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    AS_OF_MONTH_SQL,
    month_series,
    percent,
)


def write_off_rate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the monthly share of contracts more than 120 days overdue, as a proxy for loss."""
    book = LoanBook(spark, data_dir, options)
    streaks = book.streaks(through=delinquency.latest_payment_date(book.payments))
    return cast_decimals_to_double(write_offs.write_off_rate(streaks, book.payments))


WRITE_OFF_RATE_SQL = f"""{BOOK_CTES}
SELECT company, month, count(*) AS contracts, count(*) FILTER (streak >= 5) AS written_off,
    {percent("count(*) FILTER (streak >= 5)", "count(*)")} AS write_off_rate
FROM streaks
WHERE company IS NOT NULL AND month <= (SELECT max(pay_date) FROM payments)
GROUP BY ALL
"""


def write_offs_and_recoveries(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate new write-offs, written-off amounts and subsequent recoveries by month."""
    book = LoanBook(spark, data_dir, options)
    streaks = book.streaks(options.as_of)
    return cast_decimals_to_double(
        write_offs.write_offs_and_recoveries(streaks, book.history, as_of=options.as_of)
    )


WRITE_OFFS_AND_RECOVERIES_SQL = f"""{BOOK_CTES}, losses AS (
    SELECT contract_id, company, write_off_month, greatest(any_value(daily * tenor) - sum(paid), 0) AS loss
    FROM past JOIN write_offs USING (contract_id)
    WHERE month <= write_off_month AND company IS NOT NULL
    GROUP BY ALL
), events AS (
    SELECT company, write_off_month AS month, loss, 0::DECIMAL(18, 6) AS recovery FROM losses
    UNION ALL
    SELECT company, month, NULL, amount
    FROM losses JOIN payments USING (contract_id)
    WHERE month > write_off_month AND month <= {AS_OF_MONTH_SQL}
)
SELECT company, month, count(loss) AS new_write_offs, coalesce(sum(loss), 0)::DOUBLE AS written_off_amount,
    sum(recovery)::DOUBLE AS recovered_amount
FROM events
GROUP BY ALL
"""


def write_off_survival(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate survival curves by product family: the probability of no write-off through each contract age."""
    return write_offs.survival_curves(
        LoanBook(spark, data_dir, options).streaks(options.as_of)
    )


WRITE_OFF_SURVIVAL_SQL = f"""{BOOK_CTES}, ages AS (
    SELECT company, product_family, age, count(*) AS at_risk, count(*) FILTER (streak = 5) AS write_offs
    FROM past LEFT JOIN write_offs USING (contract_id)
    WHERE company IS NOT NULL AND product_family IS NOT NULL AND month <= coalesce(write_off_month, month)
    GROUP BY ALL
)
SELECT *, product(1 - write_offs / at_risk) OVER (PARTITION BY company, product_family ORDER BY age) AS survival
FROM ages
"""


def vintage_loss_curves(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the cumulative share of each cohort that has ever been more than 120 days overdue."""
    streaks = LoanBook(spark, data_dir, options).streaks(options.as_of)
    return write_offs.loss_curves(streaks, as_of=options.as_of)


VINTAGE_LOSS_CURVES_SQL = f"""{BOOK_CTES}, followed AS (
    SELECT company, vintage, write_off_month, {month_series("vintage", AS_OF_MONTH_SQL)} AS seen_in
    FROM past LEFT JOIN write_offs USING (contract_id)
    WHERE age = 0 AND company IS NOT NULL
)
SELECT company, vintage, date_diff('month', vintage, seen_in)::INT AS age, count(*) AS contracts,
    count(*) FILTER (write_off_month <= seen_in) AS written_off, written_off / contracts AS loss_share
FROM followed
GROUP BY company, vintage, seen_in
"""


def write_off_probability(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the probability of write-off before a contract's schedule ends, given its delinquency streak."""
    streaks = LoanBook(spark, data_dir, options).streaks(options.as_of)
    return transitions.write_off_probability(streaks, as_of=options.as_of)
