"""The base tables: cleaned inputs, schedules and ledgers."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.jobs import reports
from tenorbook.jobs.stored_ledger import StoredLedger
from tenorbook.operators import ledger
from tenorbook.operators.cleaning import clean_payments
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import BOOK_CTES, round_to_cents, to_utc
from tenorbook.schemas import PAYMENTS

REFRESH_BATCHES = 3


def contracts_cleaned(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the first row per contract, with parsed dates, lifetime payment totals and schedule dates."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(
        reports.contracts_report(book.contracts, book.payments)
    )


CONTRACTS_CLEANED_SQL = f"""{BOOK_CTES}
SELECT contracts.* EXCLUDE (daily, tenor, vintage, end_month, fpd_month) REPLACE (
        down_payment_usd::DOUBLE AS down_payment_usd,
        daily::DOUBLE AS daily_payment_amount_usd,
        contract_value_usd::DOUBLE AS contract_value_usd),
    last_day(registration_date) + 1 AS first_full_month,
    coalesce(lifetime, 0)::DOUBLE AS total_paid,
    (coalesce(lifetime, 0) + contracts.down_payment_usd)::DOUBLE AS cumulative_paid,
    vintage AS start_month, end_month, vintage, fpd_month
FROM contracts
LEFT JOIN (SELECT contract_id, sum(amount) AS lifetime FROM payments GROUP BY ALL) USING (contract_id)
"""


def payments_cleaned(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return every payment row with its parsed date, its month and its contract's company."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(
        reports.payments_report(book.payments, book.contracts)
    )


PAYMENTS_CLEANED_SQL = f"""{BOOK_CTES}
SELECT contract_id, pay_date AS pay_month, amount::DOUBLE AS total_paid, company, month, month AS pay_month_only
FROM payments LEFT JOIN contracts USING (contract_id)
"""


def expected_schedule(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the monthly instalment schedule for every contract, regardless of contract type."""
    expected_payment, _ = ledger.ledger_amounts()
    schedule = ledger.expected_schedule(LoanBook(spark, data_dir, options).contracts)
    return schedule.select("contract_id", "company", "month", expected_payment)


EXPECTED_SCHEDULE_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, month, due::DOUBLE AS expected_payment FROM schedule
"""


def monthly_actuals(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate payments by contract and month, including months outside the contract's schedule."""
    book = LoanBook(spark, data_dir, options)
    return ledger.monthly_actuals(
        ledger.monthly_totals(book.payments), book.contracts
    ).drop("paid_micros")


MONTHLY_ACTUALS_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, month, count(*) AS payment_rows, {round_to_cents("sum(amount)")}::DOUBLE AS total_paid
FROM payments JOIN contracts USING (contract_id)
WHERE company IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
"""


def financed_ledger(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the amounts due and paid for each financed contract and scheduled month."""
    ledger_df = LoanBook(spark, data_dir, options).ledger()
    return ledger_df.select("contract_id", "company", "month", *ledger.ledger_amounts())


FINANCED_LEDGER_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, month, due::DOUBLE AS expected_payment, paid::DOUBLE AS total_paid FROM ledger
"""


def on_book_ledger(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the ledger rows within each contract's tenor, with months on book counted in 30-day periods."""
    key_columns = ("contract_id", "company", "vintage", "month", "months_on_book")
    return (
        LoanBook(spark, data_dir, options)
        .on_book()
        .select(*key_columns, *ledger.ledger_amounts())
    )


ON_BOOK_LEDGER_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, vintage, month, months_on_book,
    due::DOUBLE AS expected_payment, paid::DOUBLE AS total_paid
FROM on_book
"""


def ledger_incremental_refresh(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the ledger as it was known two months ago, then incrementally merge later payments in batches."""
    book = LoanBook(spark, data_dir, options)
    stored_ledger = StoredLedger(spark, options.folder(spark, "ledger"))
    payments = clean_payments(
        book.raw(PAYMENTS, with_source=True), options.date_formats
    )
    stored_ledger.refresh(
        book.contracts,
        payments,
        datetime.combine(options.month(-1), time(), UTC),
        REFRESH_BATCHES,
    )
    return stored_ledger.read()


LEDGER_INCREMENTAL_REFRESH_SQL = f"""
WITH received_early AS (
    FROM loan_payments WHERE {to_utc("received_at")} < TIMESTAMP '2025-06-01'
), first_load AS (
    WITH loan_payments AS (FROM received_early) FROM ({BOOK_CTES} FROM streaks)
), rebuilt AS (
    {BOOK_CTES} FROM streaks
)
SELECT contract_id, month, rebuilt.due::DOUBLE AS expected_payment, rebuilt.paid::DOUBLE AS total_paid,
    rebuilt.streak AS consec_missed,
    rebuilt.paid <> first_load.paid OR rebuilt.streak <> first_load.streak AS restated
FROM rebuilt JOIN first_load USING (contract_id, month)
"""
