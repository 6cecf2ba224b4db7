"""Fit MLlib models and persist them so that later runs can score without retraining."""

import posixpath
from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenorbook.workspace import find_paths

# MLlib requires an iteration limit. Use the largest allowed value so that fitting stops only on convergence.
MAX_ITERATIONS = 2**31 - 1


def fit(
    examples: DataFrame, encoder: Transformer, estimator: Estimator
) -> PipelineModel:
    """Fit the estimator to the examples' `label`, using the encoder's output as `features`.

    Two all-zero examples, labelled 0 and 1, act as a weak prior. They are negligible in a real portfolio, but let
    a new portfolio with no labels or only one class produce an uninformative model.
    """
    inputs = examples.select(*encoder.getInputCols(), col("label").cast("double"))
    zero_features = [
        lit(0).cast(field.dataType).alias(field.name)
        for field in inputs.drop("label").schema
    ]
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        *zero_features, col("id").alias("label")
    )
    return PipelineModel(
        [encoder, estimator.fit(encoder.transform(inputs.unionByName(prior)))]
    )


def fit_classifier(
    examples: DataFrame, encoder: Transformer, penalty: float
) -> PipelineModel:
    """Fit an L2-regularized logistic regression, for use with `with_probability`."""
    estimator = LogisticRegression(
        regParam=penalty, probabilityCol="chances", tol=1e-6, maxIter=MAX_ITERATIONS
    )
    return fit(examples, encoder, estimator)


def fit_least_squares(
    examples: DataFrame, encoder: Transformer, penalty: float
) -> PipelineModel:
    """Fit a ridge regression on numeric columns in a single columnar pass, matching the result of `fit`.

    The solution depends only on the examples' means and covariances. These are aggregated on the executors, and MLlib
    fits a small synthetic dataset with the same moments instead of scanning every example twice, row by row.
    """
    col_names = [*encoder.getInputCols(), "label"]
    numeric_cols = [
        lit(1.0).alias("_one"),
        *[col(name).cast("double") for name in col_names],
    ]
    gram = _gram_matrix(examples.select(numeric_cols))
    prior = np.zeros((2, len(gram)))
    prior[:, 0], prior[1, -1] = 1, 1
    points = _points_with_moments(gram + prior.T @ prior)
    synthetic = examples.sparkSession.createDataFrame(
        pa.table(dict(zip(col_names, points.T, strict=True)))
    ).coalesce(1)
    estimator = LinearRegression(solver="normal", regParam=penalty)
    return PipelineModel([encoder, estimator.fit(encoder.transform(synthetic))])


def _gram_matrix(df: DataFrame) -> np.ndarray:
    """Compute the Gram matrix (X^T X) of a numeric DataFrame."""
    num_cols = len(df.columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_cols, num_cols))
        for batch in batches:
            columns = np.stack([column.to_numpy() for column in batch.columns])
            partial_gram += columns @ columns.T
        yield pa.record_batch(
            {"place": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    gram = np.zeros((num_cols, num_cols))
    for index, value in (
        df.mapInArrow(aggregate_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .collect()
    ):
        gram.flat[index] = value
    return gram


def _points_with_moments(gram: np.ndarray) -> np.ndarray:
    """Generate points with the means and covariances implied by `gram`, excluding its leading intercept column."""
    means = gram[0, 1:] / gram[0, 0]
    covariances = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    # Constant columns must stay exactly constant, or standardization would amplify their rounding errors.
    offsets = (eigenvectors * np.sqrt(len(means) * eigenvalues.clip(0))).T * (
        covariances.diagonal() > 0
    )
    return np.concatenate([means + offsets, means - offsets])


def with_probability(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the classifier's positive-class `probability` to each example."""
    return model.transform(examples).withColumn(
        "probability", vector_to_array("chances")[1]
    )


def load_or_train(
    spark: SparkSession,
    base_dir: str,
    cutoff_date: date,
    train_fn: Callable[[], PipelineModel],
) -> PipelineModel:
    """Load the latest model in `base_dir` whose training cutoff is on or before `cutoff_date`.

    If no fully written model qualifies, train one and save it under that date.
    """
    # The fitted coefficients are written last, so their presence marks a complete model.
    data_files = find_paths(
        spark,
        posixpath.join(
            base_dir, "model", "through=*", "stages", "*", "data", "*.parquet"
        ),
    )
    saved_cutoffs = {
        date.fromisoformat(path.rpartition("through=")[2].partition("/")[0])
        for path in data_files
    }
    latest_cutoff = max(
        (cutoff for cutoff in saved_cutoffs if cutoff <= cutoff_date), default=None
    )
    path = posixpath.join(base_dir, "model", f"through={latest_cutoff or cutoff_date}")
    if latest_cutoff:
        return PipelineModel.load(path)
    model = train_fn()
    model.write().overwrite().save(path)
    return model
