"""Segment contracts by repayment behaviour using k-means clustering."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from tenorbook.functions.columns import clamp
from tenorbook.functions.rates import ratio
from tenorbook.models.training import MAX_ITERATIONS
from tenorbook.session import run_concurrently

FEATURES = ("paid_share", "missed_share", "silent_share")

_MAX_PAID_SHARE = 1.5


def build_payer_profiles(ledger: DataFrame, min_months: int = 6) -> DataFrame:
    """Compute `FEATURES` for each contract with at least `min_months` billed months and a positive total due.

    The features are the ratio of paid to due, the share of underpaid months and the share of months with no payment.
    """
    due = col("due_cents")
    paid = col("paid_cents")
    month_count = count("*")
    profiles = ledger.groupBy("contract_id").agg(
        ((month_count >= min_months) & (F.sum(due) > 0)).alias("has_record"),
        clamp(ratio(F.sum(paid), F.sum(due)), 0, _MAX_PAID_SHARE).alias("paid_share"),
        (count_if(paid < due) / month_count).alias("missed_share"),
        (count_if(paid <= 0) / month_count).alias("silent_share"),
    )
    return profiles.filter("has_record").drop("has_record")


def train(
    profiles: DataFrame, num_segments: int = 5, num_seeds: int = 4
) -> PipelineModel:
    """Run k-means to convergence on all profiles once per seed, and return the model with the lowest training cost."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    params = {
        "k": num_segments,
        "predictionCol": "segment",
        "tol": 1e-3,
        "maxIter": MAX_ITERATIONS,
    }
    fit_jobs = [
        partial(KMeans(seed=seed, **params).fit, assembler.transform(profiles))
        for seed in range(num_seeds)
    ]
    models = run_concurrently(profiles.sparkSession, fit_jobs)
    return PipelineModel(
        [assembler, min(models, key=lambda model: model.summary.trainingCost)]
    )


def segment_payers(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each profile a zero-based `segment`."""
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    return train(profiles, num_segments).transform(profiles).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the number of `contracts` and the mean of each feature per segment."""
    means = [avg(name).alias(name) for name in FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("contracts"), *means)
