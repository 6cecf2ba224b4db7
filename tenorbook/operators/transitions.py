"""Month-to-month delinquency transitions: roll rates, bucket forecasts and write-off probabilities.

A missed-payment streak can only increase by one or reset to zero. The Markov chain is therefore defined by one
probability per streak length, that of missing the next month, and can be solved with short recurrences.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from tenorbook.functions.columns import array_sum, coalesce_zero, total
from tenorbook.functions.dates import month_start
from tenorbook.functions.rates import ratio
from tenorbook.operators.delinquency import WORST_BUCKET, bucket_name, bucket_number
from tenorbook.operators.shapes import group_by_non_null
from tenorbook.operators.write_offs import with_write_off_month
from tenorbook.policy import AS_OF, BY_COMPANY, BY_FAMILY, WRITE_OFF_STREAK


def _transition_columns() -> list[Column]:
    return [
        bucket_number("prior_streak").alias("origin"),
        bucket_number("consec_missed").alias("reached"),
    ]


def roll_rates(streaks: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Count contracts per month and bucket transition, with each transition's `share` of its source bucket."""
    transitions = streaks.filter(col("prior_streak").isNotNull())
    counts = group_by_non_null(transitions, by, "month", *_transition_columns()).agg(
        count("*").alias("contracts")
    )
    from_bucket_total = F.sum("contracts").over(
        Window.partitionBy(*by, "month", "origin")
    )
    return counts.select(
        *by,
        "month",
        bucket_name("origin").alias("from_bucket"),
        bucket_name("reached").alias("to_bucket"),
        "contracts",
        ratio("contracts", from_bucket_total).alias("share"),
    )


def forecast_buckets(
    streaks: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    as_of: date = AS_OF,
    horizon_months: int = 12,
) -> DataFrame:
    """Forecast each group's bucket distribution from `as_of`, using all transitions observed up to that date.

    A bucket with no observed outgoing transitions is treated as an absorbing state.
    """
    buckets = range(WORST_BUCKET + 1)
    counts = group_by_non_null(
        streaks.filter(col("month") <= as_of), by, *_transition_columns()
    ).agg(
        count("*").alias("moves"),
        count_if(col("month") == month_start(as_of)).alias("latest"),
    )

    def transition_probability(from_bucket: int, to_bucket: int) -> Column:
        from_bucket_total = expr(f"sum(if(origin = {from_bucket}, moves, 0))")
        transition_count = expr(
            f"sum(if(origin = {from_bucket} and reached = {to_bucket}, moves, 0))"
        )
        return coalesce(
            try_divide(transition_count, from_bucket_total),
            lit(float(from_bucket == to_bucket)),
        )

    def current_share(bucket: int) -> Column:
        return ratio(
            total(when(col("reached") == bucket, col("latest"))), F.sum("latest")
        )

    chains = counts.groupBy(*by).agg(
        F.sum("latest").alias("contracts"),
        array(*[current_share(bucket) for bucket in buckets]).alias("mix"),
        array(
            *[
                array(
                    *[
                        transition_probability(from_bucket, to_bucket)
                        for from_bucket in buckets
                    ]
                )
                for to_bucket in buckets
            ]
        ).alias("into"),
    )
    horizons = chains.filter(col("contracts") > 0).withColumn(
        "months_ahead", explode(sequence(lit(1), lit(horizon_months)))
    )
    forecast = aggregate(
        sequence(lit(1), "months_ahead"),
        "mix",
        lambda distribution, _: transform(
            "into",
            lambda probs: array_sum(zip_with(distribution, probs, lambda x, y: x * y)),
        ),
    )
    return horizons.select(
        *by, "months_ahead", posexplode(forecast).alias("streak", "share")
    )


def _absorption_probabilities(streak: Column) -> Column:
    """Return the probability of reaching each outcome first from `streak`: `write_off`, `cure` or schedule `end`."""

    def step_backward(acc: Column, state: Column) -> Column:
        probs = try_element_at("chances", state)
        worsen_prob = coalesce_zero(probs["worsen"])
        return struct(
            (worsen_prob * acc["write_off"]).alias("write_off"),
            (worsen_prob * acc["cure"] + coalesce_zero(probs["cure"])).alias("cure"),
            (worsen_prob * acc["end"] + coalesce(probs["end"], lit(1.0))).alias("end"),
        )

    terminal_probs = struct(
        lit(1.0).alias("write_off"), lit(0.0).alias("cure"), lit(0.0).alias("end")
    )
    return aggregate(
        sequence(lit(WRITE_OFF_STREAK - 1), streak), terminal_probs, step_backward
    )


def write_off_probability(
    streaks: DataFrame, by: Sequence[str] = BY_FAMILY, as_of: date = AS_OF
) -> DataFrame:
    """Compute the probability, per streak length, that a contract is written off before its schedule ends.

    The chain is solved exactly from each group's transitions up to `as_of`. A cure resets the streak to
    0, and a contract can cure any number of times before it is written off or its schedule ends.
    """
    next_streak = lead("consec_missed").over(
        Window.partitionBy("contract_id").orderBy("age")
    )
    transitions = (
        with_write_off_month(streaks)
        .withColumn("following", next_streak)
        .filter(col("write_off_month").isNull() & (col("month") < month_start(as_of)))
    )
    outcomes = {
        "worsen": col("following") > 0,
        "cure": col("following") == 0,
        "end": col("following").isNull(),
    }
    outcome_probs = [
        ratio(count_if(condition), count("*")).alias(name)
        for name, condition in outcomes.items()
    ]
    states = group_by_non_null(transitions, by, "consec_missed").agg(
        struct(count("*").alias("moves"), *outcome_probs).alias("state")
    )
    chains = states.groupBy(*by).agg(
        map_from_entries(collect_list(struct("consec_missed", "state"))).alias(
            "chances"
        )
    )
    with_absorption_probs = chains.select(
        "*", explode("chances").alias("streak", "state")
    ).withColumns(
        {
            "here": _absorption_probabilities(col("streak")),
            "fresh": _absorption_probabilities(lit(0)),
        }
    )
    prob_after_cure = coalesce_zero(
        ratio("fresh.write_off", col("fresh.write_off") + col("fresh.end"))
    )
    probability = col("here.write_off") + col("here.cure") * prob_after_cure
    return with_absorption_probs.select(
        *by, "streak", "state.moves", probability.alias("probability")
    )
