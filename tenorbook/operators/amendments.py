"""Apply a change feed of reschedules, transfers and cancellations to contracts.

Updates may be late, duplicated or out of order, so results never depend on arrival time.
Changes are ordered by `changed_at`, ties are broken by the highest `update_id`, and any change
supersedes the contract's original row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    unix_seconds,
    when,
)

from tenorbook.functions.columns import clip_lower, clip_upper, coalesce_zero
from tenorbook.functions.dates import month_start, months_apart, utc_date
from tenorbook.functions.rates import ratio
from tenorbook.operators.cleaning import coerce_dates, with_contract_calendar
from tenorbook.operators.collection import due_and_paid_aggs, unrounded_collection_rate
from tenorbook.operators.delinquency import is_missed
from tenorbook.operators.ledger import (
    expand_billing_months,
    filter_financed,
    join_payment_history,
    with_paid_amounts,
)
from tenorbook.operators.shapes import group_by_non_null, cumulative_window
from tenorbook.operators.skew import filter_by_keys, repartition_by_key
from tenorbook.policy import AS_OF, BY_COMPANY
from tenorbook.schemas import TERM_COLUMNS

TRACKED_TERMS = ("company", "daily_payment_amount_usd", "contract_tenor_days")

_MIN_HOUR_SENTINEL = -(2**40)


def original_terms(contracts: DataFrame) -> DataFrame:
    """Convert cleaned contracts to the `clean_updates` schema, with a null `update_id` and `changed_at`."""
    return contracts.select(
        "contract_id",
        *TERM_COLUMNS,
        lit(False).alias("cancelled"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("long").alias("update_id"),
    )


def clean_updates(raw_updates: DataFrame) -> DataFrame:
    """Drop updates without a contract ID, parse dates and default a null `cancelled` to false."""
    changes = raw_updates.filter(col("contractid").isNotNull()).select(
        col("contractid").alias("contract_id"),
        *TERM_COLUMNS,
        coalesce("cancelled", lit(False)).alias("cancelled"),
        "changed_at",
        "update_id",
    )
    return coerce_dates(changes)


def build_change_log(contracts: DataFrame, raw_updates: DataFrame) -> DataFrame:
    """Union the original terms of the cleaned contracts with the cleaned updates."""
    return original_terms(contracts).unionByName(clean_updates(raw_updates))


def precedence() -> Column:
    """Return the sort key for changes. The highest value takes precedence, and null fields sort first."""
    return struct("changed_at", "update_id")


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate to the latest change per contract, or per contract and `extra_keys` if given."""
    keys = ("contract_id", *extra_keys)
    values = struct(*[name for name in changes.columns if name not in keys])
    return (
        changes.groupBy(*keys)
        .agg(max_by(values, precedence()).alias("winner"))
        .select(*keys, "winner.*")
    )


def build_terms_history(
    changes: DataFrame, tracked_cols: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Build an SCD Type 2 history, with one `version` per period a contract existed with unchanged tracked terms.

    `valid_from` is null for the original terms. `valid_to` is exclusive, and null for the current terms.
    """
    is_original = col("update_id").isNull()
    originals = changes.filter(is_original)
    updates = changes.filter(~is_original)
    amended_ids = updates.select("contract_id").distinct()
    never_amended = originals.join(amended_ids, "contract_id", "left_anti")
    versions = _versions(
        updates.unionByName(filter_by_keys(originals, amended_ids)), tracked_cols
    )
    return versions.unionByName(
        never_amended.select("contract_id", lit(1).alias("version"), *tracked_cols),
        allowMissingColumns=True,
    )


def _versions(changes: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Version amended contracts for `build_terms_history`. `state` holds the tracked terms, or null while cancelled.

    Changes can be heavily skewed towards one contract, so no window spans all of a contract's changes. They
    are sorted within hourly buckets, which are linked through a summary with one row per bucket.
    """
    state = col("state")
    bucket_keys = ["contract_id", "hour"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("changed_at")
    events = get_latest_changes(changes, "changed_at").select(
        "contract_id",
        coalesce(
            floor(unix_seconds("changed_at") / 3600), lit(_MIN_HOUR_SENTINEL)
        ).alias("hour"),
        "changed_at",
        when(~col("cancelled"), struct(*tracked_cols)).alias("state"),
    )
    is_first = row_number().over(bucket_window) == 1
    is_new = ~state.eqNullSafe(lag(state).over(bucket_window))
    candidates = events.withColumns({"opens_hour": is_first, "is_new": is_new}).filter(
        "opens_hour or is_new"
    )
    transitions = candidates.join(_link_hourly_buckets(candidates), bucket_keys).filter(
        "opens_with_change or not opens_hour"
    )
    periods = transitions.select(
        "contract_id",
        (
            col("earlier_versions")
            + count(state).over(cumulative_window(bucket_keys, "changed_at"))
        )
        .cast("int")
        .alias("version"),
        col("changed_at").alias("valid_from"),
        coalesce(lead("changed_at").over(bucket_window), "next_change").alias(
            "valid_to"
        ),
        state,
    )
    return periods.filter(state.isNotNull()).select("*", "state.*").drop("state")


def _link_hourly_buckets(events: DataFrame) -> DataFrame:
    """Summarize each contract-hour: whether its first event changes state, prior version count and next change time."""
    is_subsequent = ~col("opens_hour")
    buckets = events.groupBy("contract_id", "hour").agg(
        F.max(when(~is_subsequent, col("state"))).alias("first_state"),
        # Wrap the timestamp in a struct so that max_by includes the original terms, whose timestamp is null.
        max_by("state", struct("changed_at")).alias("last_state"),
        F.min("changed_at").alias("first_at"),
        F.min(when(is_subsequent, col("changed_at"))).alias("second_at"),
        count(when(is_subsequent, col("state"))).alias("later_versions"),
    )
    contract_window = Window.partitionBy("contract_id").orderBy("hour")
    preceding = contract_window.rowsBetween(Window.unboundedPreceding, -1)
    # Spark recomputes an unbounded following frame for every row, so use a preceding frame in descending order.
    following = preceding.orderBy(desc("hour"))
    unchanged = col("first_state").eqNullSafe(lag("last_state").over(contract_window))
    changed = col("opens_with_change")
    version_count = col("later_versions") + (
        changed & col("first_state").isNotNull()
    ).cast("int")
    return buckets.withColumn("opens_with_change", ~unchanged).select(
        "contract_id",
        "hour",
        changed,
        coalesce_zero(F.sum(version_count).over(preceding)).alias("earlier_versions"),
        F.min(when(changed, col("first_at")).otherwise(col("second_at")))
        .over(following)
        .alias("next_change"),
    )


def _month_of_change() -> Column:
    return month_start(utc_date("changed_at"))


def repartition_updates(
    raw_updates: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Repartition the change feed by contract for `amended_ledger`, if `num_partitions` is set.

    When the cleaned contracts have the same partition count, the ledger reshuffles neither input. Contracts that
    are hot keys are deduplicated to the latest change per month.
    """

    def deduplicate_monthly(updates: DataFrame) -> DataFrame:
        latest_update = max_by(struct("*"), precedence()).alias("winner")
        return (
            updates.groupBy("contractid", _month_of_change())
            .agg(latest_update)
            .select("winner.*")
        )

    return (
        repartition_by_key(
            raw_updates, "contractid", num_partitions, deduplicate_monthly
        )
        if num_partitions
        else raw_updates
    )


def amended_ledger(
    changes: DataFrame, history: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build a ledger that bills each month under the terms in effect at month end (UTC)."""
    monthly_terms = get_latest_changes(
        changes.withColumn("since", _month_of_change()), "since"
    )
    next_change_month = lead("since").over(
        Window.partitionBy("contract_id").orderBy("since")
    )
    periods = monthly_terms.withColumn(
        "until", least(add_months(next_change_month, -1), lit(as_of))
    )
    accounts = join_payment_history(
        with_contract_calendar(filter_financed(periods).filter(~col("cancelled"))),
        history,
    )
    return with_paid_amounts(
        expand_billing_months(
            accounts,
            clip_lower("start_month", "since"),
            clip_upper("end_month", "until"),
        )
    )


def amended_collection_rate(
    ledger: DataFrame, by: Sequence[str] = BY_COMPANY
) -> DataFrame:
    """Aggregate an `amended_ledger` by month: billed contracts, amounts due and paid, and unrounded collection rate."""
    totals = group_by_non_null(ledger, by, "month").agg(
        count("*").alias("contracts"), *due_and_paid_aggs()
    )
    return totals.withColumn("collection_rate", unrounded_collection_rate())


def reschedule_outcomes(
    ledger: DataFrame, by: Sequence[str] = BY_COMPANY, months: int = 3
) -> DataFrame:
    """Compare collection rates in the `months` before and after each contract's first reschedule.

    Expects an `amended_ledger`. A reschedule is a billed month whose daily amount or tenor differs from the previous
    billed month. That month sets the `by` group and is excluded from both periods. Only contracts billed in every
    follow-up month are included; a contract has `relapsed` if it underpaid all of them.
    """
    terms = struct("daily_payment_amount_usd", "contract_tenor_days")
    contract_window = Window.partitionBy("contract_id").orderBy("month")
    full_window = contract_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_change = F.min(
        when(terms != lag(terms).over(contract_window), col("month"))
    ).over(full_window)
    offset = col("offset")
    comparison_rows = ledger.withColumn(
        "offset", months_apart(first_change, "month")
    ).filter(F.abs(offset) <= months)
    period_amounts = {
        f"{amount}_{period}": when(in_period, col(f"{amount}_cents"))
        for period, in_period in (("before", offset < 0), ("after", offset > 0))
        for amount in ("due", "paid")
    }
    contract_totals = comparison_rows.groupBy("contract_id").agg(
        *[F.max(when(offset == 0, col(name))).alias(name) for name in by],
        *[F.sum(amount).alias(name) for name, amount in period_amounts.items()],
        count_if(offset > 0).alias("months_after"),
        count_if((offset > 0) & is_missed()).alias("missed_after"),
    )
    return group_by_non_null(
        contract_totals.filter(col("months_after") == months), by
    ).agg(
        count("*").alias("contracts"),
        (100 * ratio(F.sum("paid_before"), F.sum("due_before"))).alias("rate_before"),
        (100 * ratio(F.sum("paid_after"), F.sum("due_after"))).alias("rate_after"),
        count_if(col("missed_after") == months).alias("relapsed"),
    )
