"""First-payment default (FPD)."""

from pyspark.sql import DataFrame, SparkSession

from tenorbook.book import LoanBook
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import first_payment
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import BOOK_CTES, AS_OF_MONTH_SQL, percent, ratio


def fpd_flags(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each eligible contract's default and zero-payment flags for its first payment month."""
    flags = first_payment.fpd_flags(LoanBook(spark, data_dir, options).accounts)
    key_columns = ("contract_id", "company", "reg_month", "fpd_month")
    return cast_decimals_to_double(
        flags.select(
            *key_columns,
            "expected_payment",
            "fpd_total_paid",
            "fpd_flag",
            "fpd_zero_flag",
        )
    )


FPD_FLAGS_SQL = f"""{BOOK_CTES}
SELECT contract_id, company, vintage AS reg_month, fpd_month, due::DOUBLE AS expected_payment,
    unrounded::DOUBLE AS fpd_total_paid, defaulted AS fpd_flag, unrounded = 0 AS fpd_zero_flag
FROM first_payments
"""


def fpd_rate_trend(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute first-payment default and zero-payment rates by company and registration month."""
    flags = first_payment.fpd_flags(LoanBook(spark, data_dir, options).accounts)
    return cast_decimals_to_double(first_payment.fpd_rate_trend(flags))


FPD_RATE_TREND_SQL = f"""{BOOK_CTES}
SELECT company, vintage AS reg_month, fpd_month, count(*) AS contracts,
    count(*) FILTER (defaulted) AS fpd_count, {percent("fpd_count", "contracts")} AS fpd_rate,
    count(*) FILTER (unrounded = 0) AS fpd_zero_count, {percent("fpd_zero_count", "contracts")} AS fpd_zero_rate
FROM first_payments
WHERE company IS NOT NULL
GROUP BY company, vintage, fpd_month
"""


def fpd_attribute_evidence(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute the weight of evidence (WoE) of customer and product attributes for first-payment default."""
    flags = first_payment.fpd_flags(LoanBook(spark, data_dir, options).accounts)
    return first_payment.weight_of_evidence(flags, as_of=options.as_of)


FPD_ATTRIBUTE_EVIDENCE_SQL = f"""{BOOK_CTES}, tested AS (
    SELECT company, country, gender, occupation, source_of_light, product_family, defaulted,
        count(*) FILTER (defaulted) OVER () AS bad, count(*) FILTER (NOT defaulted) OVER () AS good
    FROM first_payments
    WHERE fpd_month <= {AS_OF_MONTH_SQL}
)
SELECT attribute, attribute_value, count(*) AS contracts, count(*) FILTER (defaulted) AS defaults,
    defaults / contracts AS fpd_share,
    ln({ratio("contracts - defaults + 0.5", "good + 0.5")} / {ratio("defaults + 0.5", "bad + 0.5")}) AS evidence
FROM tested UNPIVOT INCLUDE NULLS (
    attribute_value FOR attribute IN (company, country, gender, occupation, source_of_light, product_family))
GROUP BY attribute, attribute_value, good, bad
"""
