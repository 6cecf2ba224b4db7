"""Forecast collections for each active contract in each of the next six months."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, get, posexplode, when

from tenorbook.functions.columns import clip_lower, clamp
from tenorbook.functions.rates import ratio
from tenorbook.models import behaviour
from tenorbook.models.training import fit_least_squares
from tenorbook.operators.ledger import ledger_amounts

# Features of the forecast month. Each also has an interaction term with the contract's `recent_share`.
_MONTH_FEATURES = ("months_ahead", "days_owed_share", "balance_cover")
_FEATURES = (
    *behaviour.FEATURES,
    *_MONTH_FEATURES,
    *(f"recent_{name}" for name in _MONTH_FEATURES),
    "is_last",
)

# Cap the label at this many instalments, so that a mistyped amount cannot distort the fit.
_LARGEST_SHARE = 5


def _build_examples(snapshots: DataFrame) -> DataFrame:
    """Build one row per snapshot and forecast month with an amount due."""
    month_offset = col("months_skipped")
    forecast_months = snapshots.select(
        "*", posexplode("due_ahead").alias("months_skipped", "due_cents")
    )
    is_last = col("months_left") == month_offset + 1
    examples = forecast_months.filter(col("due_cents") > 0).withColumns(
        {
            "month": add_months("snapshot_month", month_offset + 1),
            "paid_cents": get("paid_ahead", month_offset),
            "months_ahead": month_offset + 1,
            "is_last": is_last,
            "days_owed_share": when(is_last, col("last_month_owed")).otherwise(1.0),
            "balance_cover": clamp(
                ratio("balance_cents", "due_cents") - month_offset, 0, 1
            ),
        }
    )
    return examples.withColumns(
        {f"recent_{name}": col("recent_share") * col(name) for name in _MONTH_FEATURES}
    )


def needed(snapshots: DataFrame) -> DataFrame:
    """Select the snapshot columns required by `train` and `score`, so they can be persisted between the two."""
    base_columns = (
        "contract_id",
        "snapshot_month",
        "months_ago",
        "months_left",
        "last_month_owed",
        "balance_cents",
    )
    return snapshots.select(
        *base_columns, "due_ahead", "paid_ahead", *behaviour.FEATURES
    )


def train(snapshots: DataFrame) -> PipelineModel:
    """Fit a regression for the share of each instalment paid, using every snapshot's elapsed forecast months."""
    paid_share = clamp(ratio("paid_cents", "due_cents"), 0, _LARGEST_SHARE)
    examples = (
        _build_examples(snapshots)
        .filter(col("months_ahead") <= col("months_ago"))
        .withColumn("label", paid_share)
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return fit_least_squares(examples, assembler, penalty=1e-4)


def score(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Return the amount due, payments recorded so far and `forecast_paid` per active contract and forecast month."""
    forecast = clip_lower("prediction", 0) * col("due_cents") / 100
    scored = model.transform(
        _build_examples(behaviour.filter_current_snapshots(snapshots))
    )
    return scored.select(
        "contract_id", "month", *ledger_amounts(), forecast.alias("forecast_paid")
    )
