"""Iterative proportional fitting: scale the cells of a table until its margins match given totals."""

import json
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, get, lit

from tenorbook.workspace import materialize

MAX_RAKED_VALUES = 100_000


def fit_effects(
    cells: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str],
    base_col: str,
    observed_col: str,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit cell weights so that `base_col * weight` sums to `observed_col` for each value of each dimension.

    Adds `weight` and its factors, one `<dimension>_effect` per dimension. Each `by` group is fitted independently in
    a single task, so its cell count must be bounded (for example, by the number of calendar months). A sweep rescales
    each dimension in order. The fit converges once a sweep changes no margin by more than `tolerance`, and the job
    fails if it has not converged after `max_sweeps`.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        base_values, observed_values = (
            group[name].cast(pa.float64()).to_numpy()
            for name in (base_col, observed_col)
        )
        codes_by_effect = {
            f"{name}_effect": group[name]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
            for name in dimensions
        }
        target_margins = {
            effect: np.bincount(codes, observed_values)
            for effect, codes in codes_by_effect.items()
        }
        factors = {name: np.ones(len(group)) for name in (*codes_by_effect, "weight")}
        for _ in range(max_sweeps):
            max_change = 0.0
            for effect, codes in codes_by_effect.items():
                margins = np.bincount(codes, base_values * factors["weight"])
                scale = np.divide(
                    target_margins[effect],
                    margins,
                    out=np.ones(len(margins)),
                    where=margins != 0,
                )
                factors[effect] *= scale[codes]
                factors["weight"] *= scale[codes]
                max_change = np.abs(scale - 1).max(initial=max_change)
            if max_change <= tolerance:
                return pa.table(
                    {
                        name: factors.get(name, group[name])
                        for name in group.column_names
                    }
                )
        raise ArithmeticError(
            f"The fit of {group.select(by).to_pylist()[0]} did not converge in {max_sweeps} sweeps."
        )

    initial = cells.withColumns(
        {
            name: lit(1.0)
            for name in (*(f"{name}_effect" for name in dimensions), "weight")
        }
    )
    return initial.groupBy(*by).applyInArrow(fit_group, initial.schema)


def _encode_column(cells: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Dictionary-encode a column as zero-based `<name>_code`. Return the DataFrame and the column's cardinality."""
    values = (
        cells.select(F.col(name).alias("value"))
        .distinct()
        .limit(MAX_RAKED_VALUES + 1)
        .toArrow()
    )
    if len(values) > MAX_RAKED_VALUES:
        raise ValueError(
            f"{name} has more than {MAX_RAKED_VALUES} values, too many to rake by."
        )
    codes = values.append_column(
        f"{name}_code", pa.array(range(len(values)), pa.int32())
    )
    joined = cells.join(
        broadcast(cells.sparkSession.createDataFrame(codes)),
        F.col(name).eqNullSafe(F.col("value")),
    )
    return joined.drop("value"), len(values)


def rake(
    cells: DataFrame,
    dimensions: Sequence[str],
    base_col: str,
    observed_col: str,
    num_sweeps: int,
) -> DataFrame:
    """Rake a table of any size for `num_sweeps` sweeps and add each cell's `weight`. Null is a valid dimension value.

    The cells are materialized up front and not rewritten between sweeps. Each weight is the product of one factor
    per dimension, and each rescaling step runs a distributed aggregation to update one dimension's factors.
    """
    encoded, factors = materialize(cells, "cells"), {}
    for name in dimensions:
        encoded, cardinality = _encode_column(encoded, name)
        factors[f"{name}_code"] = [1.0] * cardinality
    encoded = materialize(encoded, "coded-cells")

    def build_weight_expr() -> Column:
        lookups = {
            col: from_json(lit(json.dumps(values)), "array<double>")
            for col, values in factors.items()
        }
        return math.prod(get(lookup, col) for col, lookup in lookups.items())

    for code_col in list(factors) * num_sweeps:
        margins = encoded.groupBy(code_col).agg(
            F.sum(observed_col), F.sum(F.col(base_col) * build_weight_expr())
        )
        for code, target_margin, fitted_margin in margins.collect():
            if fitted_margin:
                factors[code_col][code] *= float(target_margin) / fitted_margin
    return encoded.withColumn("weight", build_weight_expr()).drop(*factors)
