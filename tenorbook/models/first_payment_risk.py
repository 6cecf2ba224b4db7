"""Predict the probability of first-payment default (FPD) from point-of-sale features."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, floor, log1p

from tenorbook.functions.columns import clip_lower, clamp, coalesce_zero
from tenorbook.functions.rates import ratio
from tenorbook.models.training import fit_classifier, with_probability

CATEGORIES = (
    "company",
    "country",
    "gender",
    "occupation",
    "source_of_light",
    "product_family",
    "baseunit_productname",
)

# Hash categorical features because free-text fields such as occupation have unbounded cardinality.
_HASH_BUCKETS = 4096


def _sale_features() -> dict[str, Column]:
    daily_amount = clip_lower(coalesce_zero("daily_payment_amount_usd"), 0)
    deposit_share = clamp(
        coalesce_zero(ratio("down_payment_usd", "contract_value_usd")), 0, 1
    )
    return {
        "accessory": col("has_accessory").cast("string"),
        "household_band": clamp(floor(col("household_size") / 3), 0, 5).cast("string"),
        "deposit_share": deposit_share,
        "no_deposit": (deposit_share == 0).cast("double"),
        "log_daily_amount": log1p(daily_amount),
        "nothing_due": (daily_amount == 0).cast("double"),
        "log_tenor": log1p(clip_lower(coalesce_zero("contract_tenor_days"), 0)),
        "tested_in_last_month": col("fpd_month")
        .eqNullSafe(col("end_month"))
        .cast("double"),
        "days_until_tested": coalesce_zero(datediff("fpd_month", "registration_date")),
    }


def train(flags: DataFrame, cutoff_date: date) -> PipelineModel:
    """Train the classifier on the `fpd_flags` of contracts whose first payment was evaluated by `cutoff_date`."""
    features = _sale_features()
    examples = flags.filter(col("fpd_month") <= cutoff_date).withColumns(
        {**features, "label": col("fpd_flag")}
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORIES, *features],
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    return fit_classifier(examples, hasher, penalty=0.02)


def score(model: PipelineModel, contracts: DataFrame) -> DataFrame:
    """Add each contract's `probability` of default. No payment history is required, so new sales can be scored."""
    return with_probability(model, contracts.withColumns(_sale_features())).select(
        *contracts.columns, "probability"
    )
