"""End-to-end credit reporting job that builds and publishes eleven reports from contracts and payments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tenorbook.functions.columns import total
from tenorbook.functions.money import cast_decimals_to_double, micros_to_usd
from tenorbook.operators import (
    cash,
    cleaning,
    cohorts,
    collection,
    delinquency,
    first_payment,
    ledger,
    valuation,
)
from tenorbook.operators.shapes import add_missing_string_columns
from tenorbook.operators.sizing import spread, estimate_task_count
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.policy import BY_PRODUCT
from tenorbook.schemas import CONTRACT_CSV, CONTRACTS, PAYMENT_CSV, PAYMENTS, Layout
from tenorbook.session import run_concurrently
from tenorbook.sources.csv_files import CsvDelivery, flatten_unknown_columns
from tenorbook.sources.sinks import sort_nulls_last, write_datasets
from tenorbook.sources.tables import read_table
from tenorbook.workspace import materialize


@dataclass(frozen=True)
class Report:
    """Output specification for a report: its control total column, row key and sort order."""

    control_column: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @classmethod
    def in_key_order(cls, control_column: str, *key_cols: str) -> "Report":
        """Create a specification for a report sorted by its key columns."""
        return cls(control_column, key_cols, key_cols)


REPORTS = {
    "contracts_cleaned": Report("cumulative_paid", key=("contract_id",)),
    "payments_cleaned": Report("total_paid", order=("contract_id", "pay_month")),
    "collection_rate_trend": Report.in_key_order("total_paid", "company", "month"),
    "repayment_rate_trend": Report.in_key_order("repayment_rate", "company", "month"),
    "par_trend": Report.in_key_order("total_par", "company", "month"),
    "vintage_analysis": Report.in_key_order(
        "total_paid", "company", "vintage", "months_on_book"
    ),
    "product_collection_rate": Report.in_key_order("total_paid", *BY_PRODUCT, "month"),
    "fpd_rate_trend": Report.in_key_order(
        "fpd_count", "company", "reg_month", "fpd_month"
    ),
    "cash_flow": Report.in_key_order("net_cash_flow", *BY_PRODUCT, "month"),
    "cashflow_projection": Report("expected_payment", key=("month", "contract_id")),
    "portfolio_value": Report("value", key=("metric",)),
}

# Ingestion metadata columns.
LOAD_COLUMNS = ("line_id", "file_name", "received_at")


def _move_calendar_columns_last(contracts: DataFrame) -> DataFrame:
    trailing_cols = (
        "total_paid",
        "cumulative_paid",
        "start_month",
        "end_month",
        "vintage",
        "fpd_month",
    )
    return contracts.select(
        *[name for name in contracts.columns if name not in trailing_cols],
        *trailing_cols
    )


def contracts_report(
    contracts: DataFrame, payments: DataFrame, without: Sequence[str] = LOAD_COLUMNS
) -> DataFrame:
    """Return cleaned contracts with their lifetime payment totals and calendar columns."""
    return flatten_unknown_columns(
        _move_calendar_columns_last(
            cleaning.with_lifetime_payments(contracts.drop(*without), payments)
        )
    )


def payments_report(
    payments: DataFrame,
    contracts: DataFrame,
    without: Sequence[str] = LOAD_COLUMNS,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Enrich each payment with its company and month. `pay_month_only` duplicates `month` for existing dashboards."""
    enriched = cleaning.enrich_payments(payments.drop(*without), contracts, key_counts)
    return flatten_unknown_columns(enriched.withColumn("pay_month_only", col("month")))


def product_report(on_book: DataFrame) -> DataFrame:
    """Return the monthly collection rate per product."""
    keys = ("company", "month", "baseunit_productname", "product_family")
    return collection.product_performance(on_book).select(
        *keys, "expected_payment", "total_paid", "collection_rate"
    )


def projection_report(
    contracts: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return projected payments per contract and month."""
    projection = valuation.cashflow_projection(
        contracts, options.projection_start, options.projection_months
    )
    return projection.select("month", "contract_id", "company", "expected_payment")


def discounted_projection(
    contracts: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the portfolio's projected and discounted cash flow per month."""
    monthly = valuation.monthly_projection(projection_report(contracts, options))
    return valuation.discounted_cashflow(monthly, options.discount_rate)


def value_report(contracts: DataFrame, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Return the present value of the portfolio."""
    return valuation.portfolio_value(
        discounted_projection(contracts, options), options.projection_months
    )


def _aggregate_ledger(accounts: DataFrame) -> DataFrame:
    """Pre-aggregate the ledger by all report dimensions. `months_on_book` is negative for off-book months.

    The reports use only additive measures (cents and counts), so they can read this aggregate instead of the ledger.
    """
    partitioned = spread(
        add_missing_string_columns(accounts, BY_PRODUCT), "contract_id"
    )
    streaks = delinquency.missed_streaks(ledger.build_account_ledger(partitioned))
    keys = (*BY_PRODUCT, "vintage", "month", "months_on_book", "par_bucket")
    measures = (*collection.sum_cents_aggs(), *first_payment.fpd_count_aggs())
    return ledger.with_months_on_book(streaks).groupBy(*keys).agg(*measures)


def build_reports(
    contracts: DataFrame, payments: DataFrame, options: Options = DEFAULT_OPTIONS
) -> dict[str, DataFrame]:
    """Build the eleven reports from cleaned contracts and payments, keyed by name.

    Both inputs are first scanned once, reduced to one row per contract id and materialized. An unreadable input
    therefore fails before anything is published, and only the payments report rescans its source. If the product
    columns are missing, the product and cash flow reports are empty.
    """
    contracts = contracts.drop(*LOAD_COLUMNS)
    history = ledger.build_payment_history(payments)
    # Keep orphan payments, which are needed to detect hot keys and find the latest payment date.
    flagged = contracts.withColumn("is_contract", lit(True))
    joined = materialize(
        ledger.join_payment_history(flagged, history, "full"), "accounts"
    )
    key_counts = joined.select("contract_id", col("lifetime_rows").alias("count"))
    latest_payments = joined.select(col("last_paid").alias("pay_month"))
    accounts = joined.filter("is_contract").drop("is_contract")
    with_totals = cleaning.with_lifetime_totals(
        accounts, micros_to_usd("lifetime_micros")
    )
    cleaned = _move_calendar_columns_last(
        with_totals.drop(*history.drop("contract_id").columns)
    )
    summary = materialize(_aggregate_ledger(accounts), "ledger-summary")
    disbursements = cash.disbursements(add_missing_string_columns(cleaned, BY_PRODUCT))
    on_book = summary.filter(col("months_on_book") >= 0)
    trend = collection.repayment_rate(
        collection.collection_rate(summary, through=options.year_end)
    )
    reports = {
        "contracts_cleaned": flatten_unknown_columns(cleaned),
        "payments_cleaned": payments_report(payments, cleaned, key_counts=key_counts),
        "collection_rate_trend": trend,
        "repayment_rate_trend": trend.select("company", "month", "repayment_rate"),
        "par_trend": delinquency.par_trend(
            delinquency.par_buckets(summary), latest_payments
        ),
        "vintage_analysis": cohorts.vintage_analysis(on_book),
        "product_collection_rate": product_report(on_book),
        "fpd_rate_trend": first_payment.fpd_rates(summary),
        "cash_flow": cash.cash_flow(disbursements, cash.inflows(on_book)),
        "cashflow_projection": projection_report(cleaned, options),
        "portfolio_value": value_report(cleaned, options),
    }
    return {name: cast_decimals_to_double(report) for name, report in reports.items()}


def publish_reports(
    contracts: DataFrame,
    payments: DataFrame,
    output_dir: str,
    file_format: str = "parquet",
    options: Options = DEFAULT_OPTIONS,
) -> Mapping[str, DataFrame]:
    """Write each report to `output_dir/<name>`, overwriting the previous run, and return the published reports."""
    reports = build_reports(contracts, payments, options)
    return write_datasets(
        {name: _prepare_for_write(name, report) for name, report in reports.items()},
        output_dir,
        file_format,
    )


def _prepare_for_write(name: str, report: DataFrame) -> DataFrame:
    """Apply the report's sort order, if any. Only contract-level reports scale with portfolio size."""
    order = REPORTS[name].order
    return (
        sort_nulls_last(
            report,
            order,
            estimate_task_count(report) if "contract_id" in order else None,
        )
        if order
        else report
    )


def write_reports(
    contracts: DataFrame,
    payments: DataFrame,
    output_dir: str,
    file_format: str = "parquet",
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the reports and return one row per `report` with its `row_count` and `control_total`.

    If the job is interrupted, rerun it to recover.
    """
    published = publish_reports(contracts, payments, output_dir, file_format, options)
    return reduce(
        DataFrame.unionByName,
        [_compute_control_totals(name, report) for name, report in published.items()],
    )


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    # Sum as decimals so the total is deterministic regardless of task completion order.
    value = col(REPORTS[name].control_column).cast("decimal(38,14)")
    return report.agg(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        total(value).cast("double").alias("control_total"),
    )


def clean_inputs(
    contracts: DataFrame,
    payments: DataFrame,
    order_by: str,
    options: Options = DEFAULT_OPTIONS,
) -> tuple[DataFrame, DataFrame]:
    """Clean both raw inputs for reporting. Deduplicate contracts, keeping the first row by `order_by`."""
    deduplicated = cleaning.clean_contracts(
        contracts, order_by, options.date_formats, whole_rows=True
    )
    return (
        cleaning.with_contract_calendar(deduplicated, options.fpd_cutoff_day),
        cleaning.clean_payments(payments, options.date_formats),
    )


def run_from_parquet(
    spark: SparkSession,
    contracts_path: str,
    payments_path: str,
    output_dir: str,
    file_format: str = "parquet",
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Clean the two Parquet exports and publish their reports with `write_reports`."""
    raw_inputs = (
        read_table(spark, contracts_path, CONTRACTS),
        read_table(spark, payments_path, PAYMENTS),
    )
    return write_reports(
        *clean_inputs(*raw_inputs, "line_no", options), output_dir, file_format, options
    )


def run_from_csv(
    contract_lines: DataFrame,
    payment_lines: DataFrame,
    output_dir: str,
    file_format: str = "csv",
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Parse and clean the two CSV exports, given as DataFrames of raw lines, and publish their reports.

    Contracts are deduplicated across all files, keeping the earliest line.
    """

    def parse(lines: DataFrame, layout: Layout) -> DataFrame:
        delivery = CsvDelivery(
            lines, layout, options.notation, options.keep_unknown_columns
        )
        return materialize(delivery.load(output_dir), layout.name)

    parsed = run_concurrently(
        contract_lines.sparkSession,
        [
            partial(parse, contract_lines, CONTRACT_CSV),
            partial(parse, payment_lines, PAYMENT_CSV),
        ],
    )
    return write_reports(
        *clean_inputs(*parsed, "line_id", options), output_dir, file_format, options
    )
