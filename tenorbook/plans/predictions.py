"""ML models, scored on months with known outcomes so that they can be backtested.

Given the `output_dir` of an earlier run, a query reuses the model saved there instead of retraining,
unless that model was trained on months after this run's cutoff, which would leak future data.
"""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorbook.book import LoanBook
from tenorbook.models import (
    behaviour,
    collection_forecast,
    credit_loss,
    early_warning,
    first_payment_risk,
    segments,
)
from tenorbook.models.training import load_or_train
from tenorbook.operators.first_payment import fpd_flags
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.sources.sinks import write_dataset
from tenorbook.workspace import materialize

# Number of recent months held out for scoring; the first-payment model is trained on earlier months.
FPD_HELD_OUT_MONTHS = 7


def fpd_risk_model(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Train a first-payment default model on origination features and score the latest seven months of contracts."""
    book = LoanBook(spark, data_dir, options)
    observed_flags = fpd_flags(book.accounts).filter(col("fpd_month") <= options.as_of)
    flags = materialize(
        observed_flags.select(*book.contracts.columns, "fpd_flag"), "first-payments"
    )
    model_dir = options.folder(spark, "fpd-model")
    training_cutoff = options.month(-FPD_HELD_OUT_MONTHS)
    model = load_or_train(
        spark,
        model_dir,
        training_cutoff,
        lambda: first_payment_risk.train(flags, training_cutoff),
    )
    predictions = first_payment_risk.score(
        model, flags.filter(col("fpd_month") > training_cutoff)
    )
    return predictions.select(
        "contract_id", col("fpd_flag").alias("defaulted"), "probability"
    )


def _score_behaviour(book: LoanBook, model_module: ModuleType, label: str) -> DataFrame:
    """Score contract snapshots from six months ago with a `model_module` model trained on data up to that month."""
    scoring_month = book.options.month(-behaviour.HORIZON_MONTHS)
    all_snapshots = behaviour.build_snapshots(
        book.ledger(book.options.as_of), scoring_month
    )
    snapshots = materialize(model_module.needed(all_snapshots), "snapshots")
    model_dir = book.options.folder(book.spark, label)
    return model_module.score(
        load_or_train(
            book.spark, model_dir, scoring_month, lambda: model_module.train(snapshots)
        ),
        snapshots,
    )


def write_off_early_warning(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Predict, as of six months ago, which active contracts will soon be more than 120 days past due."""
    return _score_behaviour(
        LoanBook(spark, data_dir, options), early_warning, "warning-model"
    )


def contract_collection_forecast(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Forecast, as of six months ago, each active contract's monthly payments for the following six months."""
    return _score_behaviour(
        LoanBook(spark, data_dir, options), collection_forecast, "forecast-model"
    )


def payer_segments(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Cluster contracts into five segments by repayment behaviour, and write each segment's centroid and size."""
    profiles = segments.build_payer_profiles(
        LoanBook(spark, data_dir, options).ledger(options.as_of)
    )
    segmented = segments.segment_payers(materialize(profiles, "payer-profiles"))
    write_dataset(
        segments.segment_centres(segmented),
        options.folder(spark, "segments"),
        "segment_centres",
    )
    return segmented


def expected_credit_loss(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the expected credit loss (ECL) provision for each financed contract.

    Uses the contract's stage, monthly default probabilities, exposure and expected recovery.
    """
    accounts = LoanBook(spark, data_dir, options).accounts
    return credit_loss.expected_credit_loss(
        accounts, as_of=options.as_of, annual_rate=options.discount_rate
    )
