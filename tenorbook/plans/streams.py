"""Streaming jobs that run until all available files in a loan book have been processed.

When rerun with the same `output_dir`, a query resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators.cleaning import clean_payments, coerce_dates
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.collection import COLLECTION_RATE_TREND_SQL
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    AS_OF_MONTH_SQL,
    round_to_cents,
    parse_iso_date,
    truncate_to_month,
    to_utc,
)
from tenorbook.schemas import CONTRACTS, PAYMENTS
from tenorbook.streaming.credit import (
    FirstPaymentWatch,
    LiveCollectionRate,
    LiveDelinquency,
)
from tenorbook.streaming.intake import PaymentIntake
from tenorbook.streaming.totals import LiveMonthlyActuals, ReceiptWindows


def _payment_stream(book: LoanBook) -> DataFrame:
    return clean_payments(book.stream(PAYMENTS), book.options.date_formats)


def stream_payment_intake(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Deduplicate redelivered payments and route each payment to the accepted table or quarantine."""
    book = LoanBook(spark, data_dir, options)
    job = PaymentIntake(spark, options.folder(spark, "stream"), book.contracts)
    return cast_decimals_to_double(job.catch_up(book.stream(PAYMENTS)))


STREAM_PAYMENT_INTAKE_SQL = f"""
SELECT {truncate_to_month(to_utc("received_at"))} AS received_month, CASE
        WHEN contract_id IS NULL THEN 'null_id'
        WHEN contractid IS NULL THEN 'unknown_contract'
        WHEN {parse_iso_date("pay_month")} IS NULL THEN 'bad_date'
        WHEN total_paid IS NULL THEN 'null_amount'
        ELSE 'accepted' END AS status,
    count(*) AS payments, coalesce(sum(total_paid), 0)::DOUBLE AS amount
FROM (SELECT DISTINCT * FROM loan_payments)
LEFT JOIN (SELECT DISTINCT contractid FROM loan_contracts) ON contractid = contract_id
GROUP BY ALL
"""


def stream_monthly_actuals(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Update each contract's monthly payment totals as payments arrive."""
    book = LoanBook(spark, data_dir, options)
    job = LiveMonthlyActuals(spark, options.folder(spark, "stream"), book.contracts)
    return cast_decimals_to_double(job.catch_up(_payment_stream(book)))


STREAM_MONTHLY_ACTUALS_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, month, count(*) AS payment_rows, {round_to_cents("sum(amount)")}::DOUBLE AS total_paid,
    max(received_at) AS last_received_at
FROM payments JOIN contracts USING (contract_id)
WHERE company IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
"""


def stream_collection_rate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Update each company's monthly collection rate as payments arrive."""
    book = LoanBook(spark, data_dir, options)
    job = LiveCollectionRate(
        spark, options.folder(spark, "stream"), book.contracts, through=options.year_end
    )
    return cast_decimals_to_double(job.catch_up(_payment_stream(book)))


STREAM_COLLECTION_RATE_SQL = f"""
SELECT company, month, expected_payment, total_paid, collection_rate FROM ({COLLECTION_RATE_TREND_SQL})
"""


def stream_delinquency_state(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Update each contract's delinquency streak as payments arrive, including late payments and refunds."""
    book = LoanBook(spark, data_dir, options)
    job = LiveDelinquency(
        spark, options.folder(spark, "stream"), book.contracts, options.as_of
    )
    return cast_decimals_to_double(job.catch_up(_payment_stream(book)))


STREAM_DELINQUENCY_STATE_SQL = f"""{BOOK_CTES}
SELECT contract_id, max(past.month) AS month, arg_max(streak, past.month) AS consec_missed,
    max(streak) AS worst_streak, (count(*) FILTER (streak > 0))::INT AS missed_months
FROM past
GROUP BY contract_id
"""


def stream_fpd_watch(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Match the contract and payment streams to track first-payment defaults."""
    book = LoanBook(spark, data_dir, options)
    job = FirstPaymentWatch(
        spark, options.folder(spark, "stream"), options.as_of, options.fpd_cutoff_day
    )
    contracts = coerce_dates(book.stream(CONTRACTS), options.date_formats)
    return cast_decimals_to_double(
        job.catch_up(job.events(contracts, _payment_stream(book)))
    )


STREAM_FPD_WATCH_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, fpd_month, (due - unrounded)::DOUBLE AS shortfall
FROM first_payments
WHERE defaulted AND fpd_month <= {AS_OF_MONTH_SQL}
"""


def stream_receipt_windows(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate receipts per company over sliding seven-day windows, counting late arrivals for closed months."""
    book = LoanBook(spark, data_dir, options)
    job = ReceiptWindows(spark, options.folder(spark, "stream"), book.contracts)
    return cast_decimals_to_double(job.catch_up(_payment_stream(book)))


STREAM_RECEIPT_WINDOWS_SQL = f"""{BOOK_CTES}, windowed AS (
    SELECT {to_utc("received_at")}::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, company, amount AS paid,
        month < {truncate_to_month(to_utc("received_at"))} AS late
    FROM payments LEFT JOIN contracts USING (contract_id)
)
SELECT window_start, company, count(*) AS payment_rows, sum(paid)::DOUBLE AS amount,
    count(*) FILTER (late) AS late_rows
FROM windowed
GROUP BY ALL
"""
