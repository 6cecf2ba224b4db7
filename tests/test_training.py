"""Compare least-squares regression fitted from aggregated cross-products with an MLlib fit on the full dataset."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tenorbook.models.training import fit, fit_least_squares


@pytest.mark.parametrize("count", [0, 1, 500])
def test_least_squares_scans_input_once_and_matches_mllib(spark, count):
    columns = (
        "id % 7 AS a",
        "id % 7 * 2 AS twice",
        "id % 3 = 0 AS flag",
        "0 AS nothing",
        "sin(id) + id % 7 AS label",
    )
    train_df = spark.range(count).selectExpr(*columns)
    rows_read = spark.sparkContext.accumulator(0)
    assembler = VectorAssembler(inputCols=train_df.columns[:-1], outputCol="features")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    actual = fit_least_squares(
        train_df.mapInArrow(count_rows, train_df.schema), assembler, 1e-4
    ).stages[-1]
    expected = fit(
        train_df, assembler, LinearRegression(solver="normal", regParam=1e-4)
    ).stages[-1]
    assert rows_read.value == count
    np.testing.assert_allclose(actual.coefficients, expected.coefficients, atol=1e-8)
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-8)
