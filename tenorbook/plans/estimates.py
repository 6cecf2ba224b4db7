"""Estimates from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.operators import estimates
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.sources.sinks import write_dataset


def approx_paying_contracts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate monthly, trailing-year and all-time distinct paying contracts per company from stored sketches."""
    book = LoanBook(spark, data_dir, options)
    sketches = estimates.build_payer_sketches(book.payments, book.contracts)
    stored_sketches = write_dataset(
        sketches, options.folder(spark, "sketches"), "payer_sketches"
    )
    return estimates.estimate_distinct_payers(stored_sketches)


def approx_repayment_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate quantiles of contract-level repayment rates by company and product family."""
    return estimates.repayment_quantiles(
        LoanBook(spark, data_dir, options).ledger(options.as_of)
    )


def collection_rate_interval(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Bootstrap a confidence interval for each company's collection rate, resampling at the contract level."""
    return estimates.bootstrap_collection_interval(
        LoanBook(spark, data_dir, options).ledger(options.as_of)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Draw a reproducible random sample of 25 financed contracts per company and product family for file review."""
    return estimates.audit_sample(LoanBook(spark, data_dir, options).contracts)
