"""Company benchmarks, such as comparing an acquisition target with a peer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last, when

from tenorbook.functions.columns import coalesce_zero, total
from tenorbook.functions.dates import month_start
from tenorbook.functions.rates import percent, ratio
from tenorbook.operators.collection import sum_cents_aggs, unrounded_collection_rate
from tenorbook.operators.delinquency import latest_payment_date
from tenorbook.operators.first_payment import fpd_count_aggs
from tenorbook.operators.fitting import rake
from tenorbook.operators.ledger import filter_financed
from tenorbook.operators.shapes import group_by_non_null
from tenorbook.policy import AS_OF, BY_COMPANY, WRITE_OFF_STREAK

MIX_ATTRIBUTES = ("country", "product_family", "gender", "source_of_light")


def _company_value(company: str, column: str) -> Column:
    """Return an aggregate that selects the company's value. Assumes at most one row per company in each group."""
    return F.max(when(col("company") == company, col(column)))


def company_benchmark(
    report: DataFrame,
    metrics: Sequence[str],
    target: str,
    peer: str,
    on: Sequence[str] = ("month",),
) -> DataFrame:
    """Compare two companies in a report, returning one row per `metric` and `on` key present for either."""
    company_rows = report.filter(col("company").isin(target, peer))
    unpivoted = company_rows.unpivot(["company", *on], list(metrics), "metric", "value")
    comparison = unpivoted.groupBy("metric", *on).agg(
        _company_value(target, "value").alias("target_value"),
        _company_value(peer, "value").alias("peer_value"),
    )
    return comparison.withColumn("difference", col("target_value") - col("peer_value"))


def mix_adjusted_gap(
    ledger: DataFrame,
    target: str,
    peer: str,
    segment_cols: Sequence[str] = ("country", "product_family"),
) -> DataFrame:
    """Decompose the collection rate gap between two companies, over the segments in which both bill.

    `mix_effect` comes from differences in each segment's billing share, `rate_effect` from its collection rate.
    """
    company_rows = ledger.filter(col("company").isin(target, peer))
    totals = (
        group_by_non_null(company_rows, segment_cols, "company")
        .agg(*sum_cents_aggs())
        .filter(col("due_cents") > 0)
    )
    company_count = count("*").over(Window.partitionBy(*segment_cols))
    shared_segments = totals.withColumn("companies", company_count).filter(
        col("companies") == 2
    )
    segment_metrics = shared_segments.withColumns(
        {
            "weight": ratio(
                "due_cents", F.sum("due_cents").over(Window.partitionBy("company"))
            ),
            "rate": unrounded_collection_rate("due_cents", "paid_cents"),
        }
    )
    comparison = segment_metrics.groupBy(*segment_cols).agg(
        _company_value(target, "weight").alias("target_weight"),
        _company_value(peer, "weight").alias("peer_weight"),
        _company_value(target, "rate").alias("target_rate"),
        _company_value(peer, "rate").alias("peer_rate"),
    )
    return comparison.withColumns(
        {
            "mix_effect": (col("target_weight") - col("peer_weight"))
            * col("peer_rate"),
            "rate_effect": col("target_weight")
            * (col("target_rate") - col("peer_rate")),
        }
    )


def peer_weights(
    contracts: DataFrame,
    target: str,
    peer: str,
    attributes: Sequence[str] = MIX_ATTRIBUTES,
    iterations: int = 30,
) -> DataFrame:
    """Rake the peer's financed contracts to the target's mix, returning a `weight` per attribute combination.

    The peer's weighted marginal counts match the target's for each attribute. Null is treated as its own
    category, and categories absent from the target get weight 0.
    """
    company = col("company")
    company_rows = filter_financed(contracts).filter(company.isin(target, peer))
    cell_counts = company_rows.groupBy(*attributes).agg(
        count_if(company == peer).alias("peer_contracts"),
        count_if(company == target).alias("wanted"),
    )
    raked = rake(cell_counts, attributes, "peer_contracts", "wanted", iterations)
    return raked.filter(col("peer_contracts") > 0).select(
        *attributes, "peer_contracts", "weight"
    )


def scorecard(
    streaks: DataFrame, payments: DataFrame, valuations: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute key metrics for every company that billed in the `as_of` month, ranked by repayment rate.

    The metrics match that month's trend report rows but need only one pass over the ledger. As in those reports, risk
    metrics are null until `payments` covers the month. `valuations` provides each company's portfolio `value`.
    """
    is_current = col("month") == month_start(as_of)
    fpd_eligible, fpd_defaults, _ = fpd_count_aggs()
    due = col("due_cents")
    paid = col("paid_cents")
    billed_count = count_if(is_current)
    current_due = total(when(is_current, due))
    due_at_risk = total(when(is_current & col("missed_payment"), due))
    write_off_count = count_if(is_current & (col("consec_missed") >= WRITE_OFF_STREAK))
    metrics = group_by_non_null(streaks.filter(col("month") <= as_of), BY_COMPANY).agg(
        billed_count.alias("billed"),
        percent(total(when(is_current, paid)), current_due).alias("collection_rate"),
        percent(total(paid), total(due)).alias("repayment_rate"),
        (100 * ratio(due_at_risk, current_due)).alias("at_risk_pct"),
        percent(write_off_count, billed_count).alias("write_off_rate"),
        (100 * ratio(fpd_defaults, fpd_eligible)).alias("fpd_rate"),
    )
    with_valuations = metrics.filter(col("billed") > 0).join(
        valuations.select("company", "value"), "company", "left"
    )
    # An unpartitioned window is safe here because there is only one row per company.
    rank = F.rank().over(Window.orderBy(desc_nulls_last("repayment_rate")))
    has_payment_data = month_start(as_of) <= latest_payment_date(payments)
    return with_valuations.withColumns(
        {
            **{
                name: when(has_payment_data, col(name))
                for name in ("at_risk_pct", "write_off_rate")
            },
            "portfolio_value": coalesce_zero("value"),
            "repayment_rank": when(col("repayment_rate").isNotNull(), rank),
        }
    ).drop("billed", "value")
