"""First-payment default (FPD): contracts that are underpaid in their first tested month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    when,
)

from tenorbook.functions.columns import floor_div
from tenorbook.functions.money import MICROS_PER_CENT, cents_to_usd, micros_to_usd
from tenorbook.functions.rates import percent, ratio
from tenorbook.operators.ledger import (
    expand_billing_months,
    filter_financed,
    with_paid_amounts,
)
from tenorbook.operators.shapes import unpivot_attributes, group_by_non_null
from tenorbook.policy import AS_OF, BY_COMPANY

ATTRIBUTES = (
    "company",
    "country",
    "gender",
    "occupation",
    "source_of_light",
    "product_family",
)


def _is_underpaid() -> Column:
    """Return whether a month's unrounded payments are below its instalment. False if the instalment is null."""
    return coalesce(
        floor_div("paid_micros", MICROS_PER_CENT) < col("due_cents"), lit(False)
    )


def fpd_flags(accounts: DataFrame) -> DataFrame:
    """Return the financed contracts still active in their `fpd_month`, with that month's amounts due and paid.

    `fpd_flag` marks an underpayment and `fpd_zero_flag` a total of exactly 0. Only payments dated in
    that month count, so prepayments are ignored and months not yet due are flagged as defaults.
    """
    tested_month = when(col("fpd_month") <= col("end_month"), col("fpd_month"))
    return with_paid_amounts(
        expand_billing_months(filter_financed(accounts), "fpd_month", tested_month)
    ).withColumns(
        {
            "reg_month": col("start_month"),
            "expected_payment": cents_to_usd("due_cents"),
            "fpd_total_paid": micros_to_usd("paid_micros"),
            "fpd_flag": _is_underpaid(),
            "fpd_zero_flag": col("paid_micros") == 0,
        }
    )


def fpd_count_aggs() -> list[Column]:
    """Return expressions counting tested, defaulted and zero-paid first payments in ledger or `fpd_flags` rows."""
    is_fpd_month = col("month") == col("fpd_month")
    return [
        count_if(is_fpd_month).alias("fpd_tested"),
        count_if(is_fpd_month & _is_underpaid()).alias("fpd_count"),
        count_if(is_fpd_month & (col("paid_micros") == 0)).alias("fpd_zero_count"),
    ]


def fpd_rates(counts: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Compute the `fpd_rate_trend` from `fpd_count_aggs` results grouped by at least `by`, `vintage` and `month`."""
    tested_count = F.sum("fpd_tested")
    default_count = F.sum("fpd_count")
    zero_paid_count = F.sum("fpd_zero_count")
    month_keys = (col("vintage").alias("reg_month"), col("month").alias("fpd_month"))
    return group_by_non_null(counts.filter(col("fpd_tested") > 0), by, *month_keys).agg(
        tested_count.alias("contracts"),
        default_count.alias("fpd_count"),
        percent(default_count, tested_count).alias("fpd_rate"),
        zero_paid_count.alias("fpd_zero_count"),
        percent(zero_paid_count, tested_count).alias("fpd_zero_rate"),
    )


def fpd_rate_trend(flags: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Compute default and zero-payment counts and rates per group, registration month and FPD month."""
    return fpd_rates(flags.groupBy(*by, "vintage", "month").agg(*fpd_count_aggs()), by)


def weight_of_evidence(
    flags: DataFrame, attributes: Sequence[str] = ATTRIBUTES, as_of: date = AS_OF
) -> DataFrame:
    """Compute the weight of evidence (WoE) of each attribute value for contracts tested by `as_of`.

    Positive `evidence` means a lower default rate than the overall portfolio. Null is a valid value.
    Additive smoothing of 0.5 per count keeps the WoE finite for rare values.
    """
    unpivoted = unpivot_attributes(
        flags.filter(col("fpd_month") <= as_of), ["fpd_flag"], attributes
    )
    counts = unpivoted.groupBy("attribute", "attribute_value").agg(
        count("*").alias("contracts"), count_if("fpd_flag").alias("defaults")
    )

    def smoothed_odds(contract_count: Column, default_count: Column) -> Column:
        return (contract_count - default_count + 0.5) / (default_count + 0.5)

    portfolio_odds = counts.groupBy("attribute").agg(
        smoothed_odds(F.sum("contracts"), F.sum("defaults")).alias("book_odds")
    )
    return counts.join(broadcast(portfolio_odds), "attribute").select(
        *counts.columns,
        ratio("defaults", "contracts").alias("fpd_share"),
        log(smoothed_odds(col("contracts"), col("defaults")) / col("book_odds")).alias(
            "evidence"
        ),
    )
