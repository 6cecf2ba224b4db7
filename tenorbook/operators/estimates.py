"""Approximate statistics from sketches and samples.

Sampling uses seeded hashes of the contract id, so samples are deterministic regardless of row order,
partitioning or task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    stddev,
    struct,
    when,
    xxhash64,
)

from tenorbook.functions.rates import ratio
from tenorbook.operators.collection import sum_cents_aggs, unrounded_collection_rate
from tenorbook.operators.ledger import filter_financed, monthly_totals
from tenorbook.operators.shapes import (
    group_by_non_null,
    trailing_months_window,
    cumulative_window,
)
from tenorbook.operators.skew import top_n_per_group
from tenorbook.policy import BY_COMPANY, BY_FAMILY

# A sketch has 2^14 registers, which gives a standard error of 0.8%.
_SKETCH_BITS = 14

# CDF of the Poisson(1) distribution at 0, 1, 2 and so on; the truncated tail is below 2^-32.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def build_payer_sketches(
    payments: DataFrame, contracts: DataFrame, by: Sequence[str] = BY_COMPANY
) -> DataFrame:
    """Build a HyperLogLog `sketch` of the contracts with a positive payment, per group and month."""
    payers = monthly_totals(payments.filter(col("total_paid") > 0)).filter(
        col("month").isNotNull()
    )
    enriched = payers.join(contracts.select("contract_id", *by), "contract_id")
    return group_by_non_null(enriched, by, "month").agg(
        hll_sketch_agg("contract_id", _SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_payers(
    sketches: DataFrame, by: Sequence[str] = BY_COMPANY
) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct payers from `build_payer_sketches` output."""
    return sketches.select(
        *by,
        "month",
        hll_sketch_estimate("sketch").alias("payers_month"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(trailing_months_window(by, 11))
        ).alias("payers_12m"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window(by))).alias(
            "payers_ever"
        ),
    )


def _billed_contract_totals(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        group_by_non_null(ledger, by, "contract_id")
        .agg(*sum_cents_aggs())
        .filter(col("due_cents") > 0)
    )


def repayment_quantiles(
    ledger: DataFrame,
    by: Sequence[str] = BY_FAMILY,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of per-contract repayment rates, with a rank error of at most 0.1%."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        unrounded_collection_rate("due_cents", "paid_cents"), fractions, accuracy=1000
    )
    percentile_cols = [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        _billed_contract_totals(ledger, by)
        .groupBy(*by)
        .agg(count("*").alias("contracts"), *percentile_cols)
    )


def _hash_to_poisson(hash_value: Column) -> Column:
    """Map a uniform 64-bit hash to a Poisson(1) count by inverse transform sampling."""
    cases = [
        when(hash_value < int((cum_prob - 0.5) * 2**64), k)
        for k, cum_prob in enumerate(_POISSON_CDF)
    ]
    return coalesce(*cases, lit(len(cases)))


def bootstrap_collection_interval(
    ledger: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Compute each group's `collected_share` with a bootstrap standard error and 95% confidence interval.

    Uses the Poisson bootstrap: each contract gets a Poisson(1) weight in each resample. The weights need
    no coordination between tasks, and all resamples are aggregated in a single pass.
    """
    resample_id = col("resample")
    is_original = resample_id == 0
    exploded = _billed_contract_totals(ledger, by).withColumn(
        "resample", explode(lit(list(range(resamples + 1))))
    )
    weighted = exploded.withColumn(
        "draw", xxhash64("contract_id", resample_id, lit(seed))
    ).withColumn("times", when(is_original, 1).otherwise(_hash_to_poisson(col("draw"))))
    paid, due = (
        F.sum(col(name) * col("times")) for name in ("paid_cents", "due_cents")
    )
    shares = weighted.groupBy(*by, resample_id).agg(
        F.sum("times").alias("drawn"), ratio(paid, due).alias("share")
    )
    resampled_share = when(~is_original, col("share"))
    return shares.groupBy(*by).agg(
        F.max(when(is_original, col("drawn"))).alias("contracts"),
        F.max(when(is_original, col("share"))).alias("collected_share"),
        stddev(resampled_share).alias("std_error"),
        F.percentile(resampled_share, 0.025).alias("lower_bound"),
        F.percentile(resampled_share, 0.975).alias("upper_bound"),
    )


def audit_sample(
    contracts: DataFrame,
    strata: Sequence[str] = BY_FAMILY,
    sample_size: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified random sample of up to `sample_size` financed contracts per stratum.

    Null is a valid stratum value. `weight` is the number of contracts that each sampled contract represents.
    """
    population = filter_financed(contracts).select(
        "contract_id", struct(*strata).alias("stratum")
    )
    random_order = [xxhash64("contract_id", lit(seed)), "contract_id"]
    sample = top_n_per_group(
        population, ["stratum"], random_order, sample_size, rank="place"
    )
    counts = population.groupBy("stratum").agg(count("*").alias("stratum_size"))
    weight = ratio("stratum_size", least("stratum_size", lit(sample_size)))
    return sample.join(counts, "stratum").select(
        "contract_id", "stratum.*", "stratum_size", weight.alias("weight")
    )
