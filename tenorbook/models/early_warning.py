"""Predict the probability that an active contract is written off within the next six months."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tenorbook.functions.columns import clip_upper
from tenorbook.models import behaviour
from tenorbook.models.training import fit_classifier, with_probability
from tenorbook.policy import WRITE_OFF_STREAK

_FEATURES = (
    *behaviour.FEATURES,
    "months_exposed",
    "ends_soon",
    "must_miss_all",
    "nothing_due",
)


def _build_examples(snapshots: DataFrame) -> DataFrame:
    months_left = col("months_left")
    daily_amount = col("daily_payment_amount_usd")
    misses_to_write_off = WRITE_OFF_STREAK - col("streak")
    return snapshots.filter(misses_to_write_off > 0).withColumns(
        {
            "months_exposed": clip_upper(months_left, behaviour.HORIZON_MONTHS),
            "ends_soon": months_left <= behaviour.HORIZON_MONTHS,
            "must_miss_all": months_left == misses_to_write_off,
            "nothing_due": daily_amount.isNull() | (daily_amount <= 0),
            "can_happen": daily_amount.isNotNull()
            & (months_left >= misses_to_write_off),
            "written_off": col("worst_streak_ahead") >= WRITE_OFF_STREAK,
        }
    )


def needed(snapshots: DataFrame) -> DataFrame:
    """Prune snapshots to the rows and columns that `train` and `score` read, for materializing between the two."""
    months_ago = col("months_ago")
    is_required = (months_ago == 0) | (
        (months_ago >= behaviour.HORIZON_MONTHS) & col("can_happen")
    )
    base_cols = (
        "contract_id",
        "months_ago",
        "months_left",
        "daily_payment_amount_usd",
        "streak",
        "worst_streak_ahead",
    )
    return (
        _build_examples(snapshots)
        .filter(is_required)
        .select(*base_cols, *behaviour.FEATURES)
    )


def train(snapshots: DataFrame) -> PipelineModel:
    """Train the write-off classifier on behaviour snapshots with a known outcome."""
    examples = _build_examples(behaviour.filter_matured_snapshots(snapshots)).filter(
        "can_happen"
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return fit_classifier(
        examples.withColumnRenamed("written_off", "label"), assembler, penalty=0.005
    )


def score(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Return each active contract's write-off `probability` and the `written_off` outcome observed in the ledger.

    The probability is 0 when too few scheduled months remain to reach the write-off threshold.
    """
    scored = with_probability(
        model, _build_examples(behaviour.filter_current_snapshots(snapshots))
    )
    probability = when(col("can_happen"), col("probability")).otherwise(0.0)
    return scored.select("contract_id", "written_off", probability.alias("probability"))
