"""Data quality checks on the contract and payment exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import quality
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import BOOK_CTES, parse_iso_date
from tenorbook.schemas import CONTRACT_CSV, CONTRACTS
from tenorbook.sources.sinks import write_datasets


def contract_validation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Validate contracts, write valid and quarantined rows separately, and return one row per rule violation."""
    validated = quality.validate_contracts(
        LoanBook(spark, data_dir, options).raw(CONTRACTS)
    )
    is_valid = size("broken_rules") == 0
    stored_datasets = write_datasets(
        {
            "quarantine": validated.filter(~is_valid),
            "passed": validated.filter(is_valid).drop("broken_rules"),
        },
        options.folder(spark, "validated-contracts"),
    )
    rule = explode("broken_rules").alias("rule")
    return stored_datasets["quarantine"].select(
        "line_no", rule, col("contractid").alias("contract_id")
    )


CONTRACT_VALIDATION_SQL = f"""
WITH checks AS (
    SELECT line_no, contractid AS contract_id, {parse_iso_date("registration_date")} AS registered,
        contractid IS NULL AS null_id,
        contractid IS NOT NULL AND row_number() OVER (PARTITION BY contractid ORDER BY line_no) > 1 AS repeated_id,
        registered IS NULL AS bad_date,
        registered IS NOT NULL AND registration_month IS DISTINCT FROM last_day(registered)::TEXT AS month_mismatch,
        company IS NULL AS null_company,
        product_family IS NULL OR baseunit_productname IS NULL AS null_product,
        coalesce(contract_type, '') NOT IN ('CASH', 'FINANCED') AS unknown_type,
        has_accessory NOT IN (0, 1) AS bad_accessory,
        contract_type = 'FINANCED'
            AND (coalesce(daily_payment_amount_usd, 0) <= 0 OR coalesce(contract_tenor_days, 0) <= 0) AS bad_terms
    FROM loan_contracts
)
SELECT line_no, rule, contract_id
FROM checks UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (line_no, contract_id, registered))))
WHERE broken
"""


def duplicate_contract_conflicts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the contract rows dropped by deduplication and the columns that differ from the retained row."""
    return quality.find_duplicate_conflicts(
        LoanBook(spark, data_dir, options).raw(CONTRACTS)
    )


_DIFFERING = ", ".join(
    f"if(dropped.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
    for name in CONTRACT_CSV.columns
)

DUPLICATE_CONTRACT_CONFLICTS_SQL = f"""
SELECT dropped.line_no AS dropped_line_no, contractid AS contract_id, kept.line_no AS kept_line_no,
    concat_ws(',', {_DIFFERING}) AS differing_columns
FROM loan_contracts dropped JOIN loan_contracts kept USING (contractid)
WHERE dropped.line_no > kept.line_no
    AND kept.line_no IN (SELECT min(line_no) FROM loan_contracts GROUP BY contractid)
"""


def label_spelling_variants(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find case, whitespace and Unicode variants of company, product and customer labels that split report groups."""
    return quality.find_spelling_variants(LoanBook(spark, data_dir, options).contracts)


LABEL_SPELLING_VARIANTS_SQL = rf"""{BOOK_CTES}, labels AS (
    SELECT attribute, attribute_value, count(*) AS contracts
    FROM contracts UNPIVOT (attribute_value FOR attribute IN ({", ".join(quality.LABEL_COLUMNS)}))
    GROUP BY ALL
)
SELECT *, first(attribute_value) OVER alike AS usual_value, first(contracts) OVER alike AS usual_contracts
FROM labels
WINDOW alike AS (
    PARTITION BY attribute,
        lower(nfc_normalize(trim(regexp_replace(attribute_value, '[\s\v\x85\pZ]+', ' ', 'g'), ' ')))
    ORDER BY contracts DESC, attribute_value)
QUALIFY attribute_value <> usual_value
"""


def outsized_payments(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find individual payments and refunds worth six or more instalments, which may be data entry errors."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(
        quality.outsized_payments(book.payments, book.contracts)
    )


OUTSIZED_PAYMENTS_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, pay_date AS pay_month, amount::DOUBLE AS total_paid,
    amount::DOUBLE / daily::DOUBLE / 30 AS instalments, abs(amount) > daily * tenor AS exceeds_contract
FROM payments JOIN financed USING (contract_id)
WHERE daily > 0 AND abs(amount) >= 180 * daily
"""


def repeated_payments(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find potential duplicate payments and the amount by which they overstate collections."""
    return cast_decimals_to_double(
        quality.find_duplicate_payments(LoanBook(spark, data_dir, options).payments)
    )


REPEATED_PAYMENTS_SQL = f"""{BOOK_CTES}
SELECT contract_id, pay_date AS pay_month, amount::DOUBLE AS total_paid, count(*) AS copies,
    count(DISTINCT received_at) AS arrivals, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at, (sum(amount) - amount)::DOUBLE AS excess_amount
FROM payments
WHERE contract_id IS NOT NULL AND pay_date IS NOT NULL AND amount <> 0
GROUP BY contract_id, pay_date, amount
HAVING count(*) > 1
"""


def payment_reconciliation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile all payments received to the reports, breaking down excluded amounts by reason."""
    book = LoanBook(spark, data_dir, options)
    return cast_decimals_to_double(
        quality.reconcile_payments(book.payments, book.contracts)
    )


PAYMENT_RECONCILIATION_SQL = f"""{BOOK_CTES}
SELECT company, CASE
        WHEN contracts.contract_id IS NULL THEN 'orphan'
        WHEN pay_date IS NULL THEN 'undated'
        WHEN contract_type IS DISTINCT FROM 'FINANCED' THEN 'not_financed'
        WHEN registration_date IS NULL OR tenor IS NULL THEN 'unscheduled'
        WHEN last_day(pay_date) < registration_date THEN 'before_schedule'
        WHEN month > registration_date + tenor THEN 'after_schedule'
        WHEN month < registration_date THEN 'off_book'
        ELSE 'on_book' END AS category,
    count(*) AS payment_rows, sum(amount)::DOUBLE AS amount
FROM payments LEFT JOIN contracts ON payments.contract_id = contracts.contract_id
GROUP BY ALL
"""


def heavy_payment_accounts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find heavy-hitter IDs with at least 0.1% of payment rows, such as pooled contracts and holding accounts."""
    book = LoanBook(spark, data_dir, options)
    contract_ids = book.raw(CONTRACTS).select(col("contractid").alias("contract_id"))
    return quality.find_heavy_hitter_accounts(
        book.payments, contract_ids
    ).withColumnRenamed("payment_rows", "estimated_rows")


HEAVY_PAYMENT_ACCOUNTS_SQL = """
SELECT contract_id, count(*) AS estimated_rows,
    EXISTS (FROM loan_contracts WHERE contractid = contract_id) AS has_contract
FROM loan_payments
WHERE contract_id IS NOT NULL
GROUP BY contract_id
HAVING count(*) >= (SELECT count(contract_id) / 1000 FROM loan_payments)
"""
