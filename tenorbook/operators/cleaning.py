"""Clean the raw contract and payment exports for downstream analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    dayofmonth,
    expr,
    lit,
    min_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import NumericType

from tenorbook.functions.columns import coalesce_zero
from tenorbook.functions.dates import (
    ISO_DATE,
    is_date_column_name,
    month_start,
    parse_any_date,
)
from tenorbook.functions.money import MONEY
from tenorbook.operators.sizing import estimate_task_count
from tenorbook.operators.skew import salted_join, repartition_by_key
from tenorbook.policy import FPD_CUTOFF_DAY


def dedupe_first(
    df: DataFrame, keys: Sequence[str], order_by: str, whole_rows: bool = False
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`, which must be unique and non-null.

    Uses an aggregation so duplicates are combined map-side before the shuffle.
    Set `whole_rows` to reduce shuffle size when every column is used downstream.
    """
    value_cols = [name for name in df.columns if name not in keys]
    # Aggregating each column separately allows column pruning, but shuffles the sort key once per column.
    if not whole_rows and isinstance(df.schema[order_by].dataType, NumericType):
        return df.groupBy(*keys).agg(
            *[
                expr(f"min_by(`{name}`, `{order_by}`) AS `{name}`")
                for name in value_cols
            ]
        )
    return (
        df.groupBy(*keys)
        .agg(min_by(struct(*value_cols), order_by).alias("first"))
        .select(*keys, "first.*")
    )


def date_columns(df: DataFrame) -> list[str]:
    """Return the string and timestamp columns with "date" or "month" in their name."""
    source_dtypes = ("string", "timestamp", "timestamp_ntz")
    return [
        name
        for name, dtype in df.dtypes
        if dtype in source_dtypes and is_date_column_name(name)
    ]


def coerce_dates(df: DataFrame, formats: Sequence[str] = (ISO_DATE,)) -> DataFrame:
    """Convert the `date_columns` to dates. Strings use the first matching format, or become null if none match."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: (
                parse_any_date(name, formats) if name in string_cols else to_date(name)
            )
            for name in date_columns(df)
        }
    )


def clean_contracts(
    raw: DataFrame,
    order_by: str = "line_no",
    formats: Sequence[str] = (ISO_DATE,),
    whole_rows: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate on `contract_id`, keeping the first row, then parse dates and fill null deposits with 0.

    Rows with a null id are dropped. If the export has no `contract_value_usd` column, it is added as 0.
    Strings are not normalised. `tasks` sets the deduplication parallelism and defaults to `estimate_task_count`
    of the export. The result stays partitioned by contract.
    """
    if tasks := tasks or estimate_task_count(raw):
        key = "contract_id" if "contract_id" in raw.columns else "contractid"
        raw = repartition_by_key(
            raw, key, tasks, lambda df: dedupe_first(df, [key], order_by, whole_rows)
        )
    valid_rows = raw.withColumnRenamed("contractid", "contract_id").filter(
        col("contract_id").isNotNull()
    )
    contracts = coerce_dates(
        dedupe_first(valid_rows, ["contract_id"], order_by, whole_rows).drop(order_by),
        formats,
    )
    defaults = {"down_payment_usd": coalesce_zero("down_payment_usd")}
    if "contract_value_usd" not in raw.columns:
        defaults["contract_value_usd"] = lit(0).cast(MONEY)
    return contracts.withColumns(defaults)


def clean_payments(raw: DataFrame, formats: Sequence[str] = (ISO_DATE,)) -> DataFrame:
    """Parse dates and fill null amounts with 0. Duplicates, refunds and undated rows are kept."""
    return coerce_dates(raw, formats).withColumn(
        "total_paid", coalesce_zero("total_paid")
    )


def with_contract_calendar(
    contracts: DataFrame, fpd_cutoff_day: int = FPD_CUTOFF_DAY
) -> DataFrame:
    """Add the contract lifecycle month columns, which are all null if the registration date is null.

    `start_month` and `vintage` are the registration month, and `first_full_month` is the following month.
    `end_month` is the month in which the tenor ends. `fpd_month`, when first-payment default is tested,
    is the first full month for sales on or before `fpd_cutoff_day`, and the month after that otherwise.
    """
    start_month = month_start("registration_date")
    months_to_first_payment = when(
        dayofmonth("registration_date") <= fpd_cutoff_day, 1
    ).otherwise(2)
    return contracts.withColumns(
        {
            "first_full_month": add_months(start_month, 1),
            "start_month": start_month,
            "end_month": month_start(
                date_add("registration_date", "contract_tenor_days")
            ),
            "vintage": start_month,
            "fpd_month": add_months(start_month, months_to_first_payment),
        }
    )


def with_lifetime_totals(contracts: DataFrame, paid: Column) -> DataFrame:
    """Add `total_paid` (`paid`, or 0 if null) and `cumulative_paid` (`total_paid` plus the deposit)."""
    paid = coalesce_zero(paid)
    return contracts.withColumns(
        {"total_paid": paid, "cumulative_paid": paid + col("down_payment_usd")}
    )


def with_lifetime_payments(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each contract's `total_paid`, including undated payments, and `cumulative_paid`, which adds the deposit."""
    totals = payments.groupBy("contract_id").agg(
        F.sum("total_paid").alias("total_paid")
    )
    return with_lifetime_totals(
        contracts.join(totals, "contract_id", "left"), col("total_paid")
    )


def enrich_payments(
    payments: DataFrame, contracts: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Add `company` and `month` to each payment. Payments with no matching contract are kept with a null company.

    Pass precomputed `key_counts` (the payment `count` per `contract_id`) to avoid an extra scan of the payments.
    """
    enriched = salted_join(
        payments,
        contracts.select("contract_id", "company"),
        "contract_id",
        key_counts=key_counts,
    )
    return enriched.withColumn("month", month_start("pay_month"))
