"""End-to-end pipelines that publish the eleven reports from Parquet or CSV input."""

import posixpath
from datetime import UTC, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tenorbook.book import LoanBook
from tenorbook.functions.dates import parse_any_date
from tenorbook.jobs import reports
from tenorbook.jobs.run_changes import publish_changes
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans import (
    cohorts,
    collection,
    delinquency,
    first_payment,
    ledger,
    valuation,
)
from tenorbook.plans.ingestion import CONTRACT_RECORDS, PAYMENT_RECORDS
from tenorbook.schemas import CONTRACT_LINES, CONTRACTS, PAYMENT_LINES, PAYMENTS
from tenorbook.session import run_concurrently
from tenorbook.sources.arrivals import filter_received_between
from tenorbook.sources.tables import table_path


def credit_reports_run(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the eleven reports as Parquet, and return each report's row count and control total."""
    input_paths = (table_path(data_dir, CONTRACTS), table_path(data_dir, PAYMENTS))
    return reports.run_from_parquet(
        spark, *input_paths, options.folder(spark, "reports"), options=options
    )


CREDIT_REPORTS_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, "
    f"coalesce(sum({column}::TEXT::DECIMAL(38, 14)), 0)::DOUBLE AS control_total FROM ({report_sql})"
    for name, column, report_sql in (
        ("contracts_cleaned", "cumulative_paid", ledger.CONTRACTS_CLEANED_SQL),
        ("payments_cleaned", "total_paid", ledger.PAYMENTS_CLEANED_SQL),
        ("collection_rate_trend", "total_paid", collection.COLLECTION_RATE_TREND_SQL),
        ("repayment_rate_trend", "repayment_rate", collection.REPAYMENT_RATE_TREND_SQL),
        ("par_trend", "total_par", delinquency.PAR_TREND_SQL),
        ("vintage_analysis", "total_paid", cohorts.VINTAGE_ANALYSIS_SQL),
        (
            "product_collection_rate",
            "total_paid",
            collection.PRODUCT_COLLECTION_RATE_SQL,
        ),
        ("fpd_rate_trend", "fpd_count", first_payment.FPD_RATE_TREND_SQL),
        ("cash_flow", "net_cash_flow", valuation.CASH_FLOW_SQL),
        ("cashflow_projection", "expected_payment", valuation.CASHFLOW_PROJECTION_SQL),
        ("portfolio_value", "value", valuation.PORTFOLIO_VALUE_SQL),
    )
)


def credit_reports_from_csv(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run the `credit_reports_run` pipeline on raw CSV input and publish the reports as CSV."""
    book = LoanBook(spark, data_dir, options)
    lines = (book.raw(CONTRACT_LINES), book.raw(PAYMENT_LINES))
    return reports.run_from_csv(
        *lines, options.folder(spark, "reports"), options=options
    )


CREDIT_REPORTS_FROM_CSV_SQL = f"""
WITH loan_contracts AS MATERIALIZED (
    SELECT line_id AS line_no, * EXCLUDE (line_id, file_name)
        REPLACE (registration_month::TEXT AS registration_month, registration_date::TEXT AS registration_date)
    FROM ({CONTRACT_RECORDS})
), loan_payments AS MATERIALIZED (
    SELECT contract_id, pay_month::TEXT AS pay_month, total_paid, NULL AS received_at FROM ({PAYMENT_RECORDS})
)
{CREDIT_REPORTS_RUN_SQL}
"""


def report_run_changes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write the reports before and after the latest monthly load, plus a diff of added, removed and changed rows."""
    book = LoanBook(spark, data_dir, options)
    runs_dir = options.folder(spark, "runs")
    cutoff = options.month(0)
    contracts = book.raw(CONTRACTS)
    payments = book.raw(PAYMENTS)
    is_prior_contract = coalesce(
        parse_any_date("registration_date", options.date_formats) < cutoff, lit(True)
    )
    prior_payments = filter_received_between(
        payments, None, datetime.combine(cutoff, time(), UTC)
    )

    def publish_run(run_name: str, *raw_inputs: DataFrame):
        cleaned_inputs = reports.clean_inputs(*raw_inputs, "line_no", options)
        return reports.publish_reports(
            *cleaned_inputs, posixpath.join(runs_dir, run_name), options=options
        )

    tasks = [
        partial(
            publish_run, "earlier", contracts.filter(is_prior_contract), prior_payments
        )
    ]
    prior_reports, current_reports = run_concurrently(
        spark, [*tasks, partial(publish_run, "later", contracts, payments)]
    )
    return publish_changes(
        prior_reports, current_reports, posixpath.join(runs_dir, "changes")
    )
