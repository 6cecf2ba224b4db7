"""Queries on contract amendments: reschedules, transfers and cancellations."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.jobs.contract_master import ContractMaster
from tenorbook.operators import amendments
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import (
    BOOK_CTES,
    DUE_AND_PAID,
    AS_OF_MONTH_SQL,
    UNROUNDED_COLLECTION_RATE,
    round_to_cents,
    parse_iso_date,
    truncate_to_month,
    month_series,
    ratio,
    to_utc,
)

MERGE_BATCHES = 3

_CHANGES = f"""changes AS (
    SELECT contract_id, registration_date, company, contract_type, daily, tenor, false AS cancelled FROM contracts
    UNION BY NAME
    SELECT contractid AS contract_id, {parse_iso_date("registration_date")} AS registration_date, company,
        contract_type, daily_payment_amount_usd AS daily, contract_tenor_days AS tenor,
        cancelled IS TRUE AS cancelled, changed_at, update_id
    FROM contract_updates
    WHERE contractid IS NOT NULL
)"""

_WINNER_FIRST = "ORDER BY changed_at DESC NULLS LAST, update_id DESC"


def contract_master_upsert(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Load the contract master table, then upsert a change feed with late, duplicate and out-of-order updates."""
    book = LoanBook(spark, data_dir, options)
    master = ContractMaster(spark, options.folder(spark, "contract-master"))
    master.load(book.contracts)
    master.catch_up(book.updates, MERGE_BATCHES)
    return cast_decimals_to_double(master.read())


CONTRACT_MASTER_UPSERT_SQL = f"""{BOOK_CTES}, {_CHANGES}
SELECT contract_id, registration_date, company, contract_type, daily::DOUBLE AS daily_payment_amount_usd,
    tenor AS contract_tenor_days, update_id AS last_update_id
FROM changes
QUALIFY row_number() OVER (PARTITION BY contract_id {_WINNER_FIRST}) = 1 AND NOT cancelled
"""


def contract_terms_history(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the SCD Type 2 history of each contract's owner and terms, with a validity period per version."""
    book = LoanBook(spark, data_dir, options)
    change_log = amendments.build_change_log(book.contracts, book.updates)
    return cast_decimals_to_double(amendments.build_terms_history(change_log))


CONTRACT_TERMS_HISTORY_SQL = f"""{BOOK_CTES}, {_CHANGES}, states AS (
    SELECT *, if(cancelled, 'absent', to_json((company, daily::TEXT, tenor))::TEXT) AS state
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY contract_id, changed_at {_WINNER_FIRST}) = 1
), steps AS (
    FROM states
    QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY contract_id ORDER BY changed_at NULLS FIRST)
)
SELECT contract_id, (sum((NOT cancelled)::INT) OVER in_time)::INT AS version, changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to, company, daily::DOUBLE AS daily_payment_amount_usd,
    tenor AS contract_tenor_days
FROM steps
WINDOW in_time AS (PARTITION BY contract_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT cancelled
"""


def _amended_ledger(book: LoanBook) -> DataFrame:
    num_partitions = book.ledger_tasks(book.updates)
    change_log = amendments.build_change_log(
        book.contracts_in(num_partitions),
        amendments.repartition_updates(book.updates, num_partitions),
    )
    return amendments.amended_ledger(change_log, book.history, book.options.as_of)


_AMENDED_LEDGER = f"""{_CHANGES}, calendar AS (
    SELECT contract_id, {month_series(truncate_to_month("min(registration_date)"), AS_OF_MONTH_SQL)} AS month
    FROM changes
    GROUP BY contract_id
), in_force AS (
    FROM calendar JOIN changes USING (contract_id)
    WHERE changed_at IS NULL OR {to_utc("changed_at")} < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY contract_id, month {_WINNER_FIRST}) = 1
), billed AS (
    SELECT *, {round_to_cents("daily * day(last_day(month))")} AS due, {round_to_cents("coalesce(amount, 0)")} AS paid
    FROM in_force LEFT JOIN monthly USING (contract_id, month)
    WHERE contract_type = 'FINANCED' AND NOT cancelled
        AND month BETWEEN {truncate_to_month("registration_date")} AND registration_date + tenor
)"""


def rescheduled_collection_rate(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute monthly collection rates using the contract terms and owner in effect each month."""
    return cast_decimals_to_double(
        amendments.amended_collection_rate(
            _amended_ledger(LoanBook(spark, data_dir, options))
        )
    )


RESCHEDULED_COLLECTION_RATE_SQL = f"""{BOOK_CTES}, {_AMENDED_LEDGER}
SELECT company, month, count(*) AS contracts, {DUE_AND_PAID}, {UNROUNDED_COLLECTION_RATE}
FROM billed
WHERE company IS NOT NULL
GROUP BY ALL
"""


def reschedule_outcomes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare collection rates in the three months before and after rescheduling, and count re-defaults."""
    return amendments.reschedule_outcomes(
        _amended_ledger(LoanBook(spark, data_dir, options))
    )


RESCHEDULE_OUTCOMES_SQL = f"""{BOOK_CTES}, {_AMENDED_LEDGER}, reschedules AS (
    SELECT later.contract_id, later.company, later.month AS rescheduled_in
    FROM billed later ASOF JOIN billed earlier
        ON later.contract_id = earlier.contract_id AND later.month > earlier.month
    WHERE later.daily IS DISTINCT FROM earlier.daily OR later.tenor IS DISTINCT FROM earlier.tenor
    QUALIFY later.month = min(later.month) OVER (PARTITION BY later.contract_id)
), nearby AS (
    SELECT contract_id, reschedules.company, due, paid, date_diff('month', rescheduled_in, month) AS later_by
    FROM reschedules JOIN billed USING (contract_id)
    WHERE abs(later_by) <= 3
    QUALIFY count(*) FILTER (later_by > 0) OVER (PARTITION BY contract_id) = 3
)
SELECT company, count(DISTINCT contract_id) AS contracts,
    100 * {ratio("sum(paid) FILTER (later_by < 0)", "sum(due) FILTER (later_by < 0)")} AS rate_before,
    100 * {ratio("sum(paid) FILTER (later_by > 0)", "sum(due) FILTER (later_by > 0)")} AS rate_after,
    contracts - count(DISTINCT contract_id) FILTER (later_by > 0 AND (paid < due) IS NOT TRUE) AS relapsed
FROM nearby
WHERE company IS NOT NULL
GROUP BY company
"""
