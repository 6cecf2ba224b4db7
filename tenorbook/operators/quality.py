"""Data quality checks on the raw exports: rows that cleaning drops or changes, and payments excluded from reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collate,
    concat_ws,
    count,
    desc,
    first,
    last_day,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from tenorbook.functions.columns import total
from tenorbook.functions.dates import parse_date
from tenorbook.functions.money import micros_to_usd
from tenorbook.functions.rates import ratio
from tenorbook.operators.balances import amount_owed
from tenorbook.operators.cleaning import date_columns
from tenorbook.operators.ledger import filter_financed, monthly_totals
from tenorbook.operators.shapes import unpivot_attributes
from tenorbook.operators.skew import lookup, filter_by_keys, salted_join
from tenorbook.policy import CASH, DAYS_PER_MONTH, FINANCED

LABEL_COLUMNS = (
    "company",
    "country",
    "gender",
    "occupation",
    "source_of_light",
    "contract_type",
    "product_family",
    "baseunit_productname",
)


def profile_date_formats(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Return the row count and the earliest and latest dates for each date column and parse `outcome`.

    The outcome is the first matching format, `missing` for null, or `unparsed`. Each distinct string is
    parsed only once.
    """
    value_counts = (
        raw.unpivot([], date_columns(raw), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    parsed_by_format = {pattern: parse_date("text", pattern) for pattern in formats}
    outcome = coalesce(
        *[
            when(parsed_date.isNotNull(), pattern)
            for pattern, parsed_date in parsed_by_format.items()
        ],
        when(col("text").isNull(), "missing").otherwise("unparsed"),
    )
    parsed_date = coalesce(*parsed_by_format.values())
    return value_counts.groupBy("column_name", outcome.alias("outcome")).agg(
        F.sum("count").alias("row_count"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )


def _contract_rules(available_columns: Sequence[str]) -> dict[str, Column]:
    """Map each rule name to the condition a row must satisfy. A null result counts as a violation."""

    def column_or_null(name: str) -> Column:
        return col(name) if name in available_columns else lit(None)

    registration_date = parse_date("registration_date")
    has_valid_terms = (col("daily_payment_amount_usd") > 0) & (
        col("contract_tenor_days") > 0
    )
    month_matches = parse_date(column_or_null("registration_month")) == last_day(
        registration_date
    )
    return {
        "null_id": col("contractid").isNotNull(),
        "repeated_id": col("first_line_no").isNull()
        | (col("line_no") == col("first_line_no")),
        "bad_date": registration_date.isNotNull(),
        "month_mismatch": registration_date.isNull() | month_matches,
        "null_company": col("company").isNotNull(),
        "null_product": column_or_null("product_family").isNotNull()
        & column_or_null("baseunit_productname").isNotNull(),
        "unknown_type": col("contract_type").isin(CASH, FINANCED),
        "bad_accessory": column_or_null("has_accessory").isNull()
        | column_or_null("has_accessory").isin(0, 1),
        "bad_terms": ~col("contract_type").eqNullSafe(FINANCED) | has_valid_terms,
    }


def _find_duplicate_ids(raw: DataFrame, first_row_agg: Column) -> DataFrame:
    """Return duplicated contract ids, each with an aggregate that describes its first row."""
    grouped = raw.filter(col("contractid").isNotNull()).groupBy("contractid")
    return (
        grouped.agg(first_row_agg, count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )


def validate_contracts(raw: DataFrame) -> DataFrame:
    """Add a `broken_rules` column listing the validation rules that each raw contract row violates."""
    first_lines = _find_duplicate_ids(raw, F.min("line_no").alias("first_line_no"))
    violations = [
        when(condition, None).otherwise(rule)
        for rule, condition in _contract_rules(raw.columns).items()
    ]
    joined = lookup(raw, first_lines, "contractid")
    return joined.select(
        *raw.columns, array_compact(array(*violations)).alias("broken_rules")
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return each contract row dropped by deduplication, with the columns that differ from the retained row."""
    retained_rows = _find_duplicate_ids(
        raw, min_by(struct(*raw.columns), "line_no").alias("kept")
    )
    retained_row = col("kept")
    differing_columns = [
        when(~col(name).eqNullSafe(retained_row[name]), name)
        for name in raw.columns
        if name != "line_no"
    ]
    duplicates = salted_join(raw, retained_rows, "contractid", "inner").filter(
        col("line_no") != retained_row["line_no"]
    )
    return duplicates.select(
        col("line_no").alias("dropped_line_no"),
        col("contractid").alias("contract_id"),
        retained_row["line_no"].alias("kept_line_no"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def find_spelling_variants(
    contracts: DataFrame, attributes: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ from the most common spelling (`usual_value`) only in case, whitespace or Unicode form.

    Reports match strings exactly, so each variant splits a group or is excluded from the financed portfolio.
    """
    counts = (
        unpivot_attributes(contracts, [], attributes)
        .dropna()
        .groupBy("attribute", "attribute_value")
        .count()
    )
    normalized_value = trim(regexp_replace("attribute_value", r"[\s\x85\p{Z}]+", " "))
    variant_window = Window.partitionBy(
        "attribute", collate(normalized_value, "UNICODE_CI")
    )
    frequency_window = variant_window.orderBy(desc("count"), "attribute_value")
    with_most_common = counts.select(
        "attribute",
        "attribute_value",
        col("count").alias("contracts"),
        first("attribute_value").over(frequency_window).alias("usual_value"),
        first("count").over(frequency_window).alias("usual_contracts"),
    )
    return with_most_common.filter(col("attribute_value") != col("usual_value"))


def outsized_payments(
    payments: DataFrame, contracts: DataFrame, min_instalments: int = 6
) -> DataFrame:
    """Find possible data entry errors: payments and refunds worth at least `min_instalments` 30-day instalments.

    Contracts are prefiltered by their largest absolute amount, so only the few with outliers are joined to payments.
    """
    abs_amount = F.abs("total_paid")
    instalment = col("daily_payment_amount_usd") * DAYS_PER_MONTH
    max_amounts = payments.groupBy("contract_id").agg(
        F.max(abs_amount).alias("largest")
    )
    with_max_amount = (
        filter_financed(contracts)
        .filter(instalment > 0)
        .join(max_amounts, "contract_id")
    )
    outlier_contracts = with_max_amount.filter(
        col("largest") >= instalment * min_instalments
    ).select(
        "contract_id", "company", "daily_payment_amount_usd", "contract_tenor_days"
    )
    outliers = lookup(payments, outlier_contracts, "contract_id").filter(
        abs_amount >= instalment * min_instalments
    )
    return outliers.select(
        "contract_id",
        "company",
        "pay_month",
        "total_paid",
        ratio("total_paid", instalment).alias("instalments"),
        (abs_amount > amount_owed()).alias("exceeds_contract"),
    )


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Find non-zero payments with the same contract, date and amount, and compute their `excess_amount`."""
    payment_keys = ["contract_id", "pay_month", "total_paid"]
    candidates = payments.filter(
        col("contract_id").isNotNull() & (col("total_paid") != 0)
    )
    counts_by_arrival = candidates.groupBy(*payment_keys, "received_at").agg(
        count("pay_month").alias("dated_rows")
    )
    payment_groups = counts_by_arrival.groupBy(*payment_keys).agg(
        F.sum("dated_rows").alias("copies"),
        count("*").alias("arrivals"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    excess = col("total_paid") * (col("copies") - 1)
    return payment_groups.filter(col("copies") > 1).withColumn("excess_amount", excess)


def reconcile_payments(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count and sum all payments by company and by the first matching reason for exclusion from reports.

    `on_book` payments appear in all reports; `off_book` payments appear only in collection, repayment and PAR.
    """
    month = col("month")
    category = (
        when(col("matched").isNull(), "orphan")
        .when(month.isNull(), "undated")
        .when(~col("contract_type").eqNullSafe(FINANCED), "not_financed")
        .when(col("end_month").isNull(), "unscheduled")
        .when(month < col("start_month"), "before_schedule")
        .when(month > col("end_month"), "after_schedule")
        .when(month < col("registration_date"), "off_book")
        .otherwise("on_book")
    )
    joined = monthly_totals(payments).join(
        contracts.withColumn("matched", lit(True)), "contract_id", "left"
    )
    return joined.groupBy("company", category.alias("category")).agg(
        F.sum("payment_rows").alias("payment_rows"),
        total(micros_to_usd("paid_micros")).alias("amount"),
    )


def find_heavy_hitter_accounts(
    payments: DataFrame, contracts: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find ids with at least 1/`share_denominator` of all `payment_rows` that have an id, and add `has_contract`.

    There are at most `share_denominator` such ids, so they are broadcast for the join to contracts.
    """
    payments_with_id = payments.filter(col("contract_id").isNotNull())
    counts = payments_with_id.groupBy("contract_id").agg(
        count("*").alias("payment_rows")
    )
    heavy_hitters = counts.filter(
        col("payment_rows") * share_denominator
        >= payments_with_id.agg(count("*")).scalar()
    )
    matched_ids = filter_by_keys(
        contracts.select("contract_id"), broadcast(heavy_hitters.select("contract_id"))
    ).distinct()
    flagged = heavy_hitters.join(
        matched_ids.withColumn("has_contract", lit(True)), "contract_id", "left"
    )
    return flagged.fillna({"has_contract": False})
