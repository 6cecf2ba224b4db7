"""Expected credit loss (ECL) provisions under the IFRS 9 three-stage model.

A loan is tracked while it has an outstanding balance, even after its tenor ends. Days past due are the billed days
not covered by payments. A month is missed when the payment is below the lesser of the instalment and the balance,
and each consecutive missed month also counts as 30 days. The worse of the two measures determines the stage.

* Stage 1, at most 30 days: 12-month ECL.
* Stage 2, more than 30 days: lifetime ECL.
* Stage 3, more than 120 days (default): the full balance, net of expected recoveries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    rint,
    sequence,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from tenorbook.functions.columns import (
    array_sum,
    clip_upper,
    clamp,
    coalesce_zero,
    total,
)
from tenorbook.functions.money import MICROS_PER_CENT
from tenorbook.functions.rates import discount_factor, ratio
from tenorbook.operators.balances import amount_owed, month_end_positions
from tenorbook.operators.delinquency import missed_streaks
from tenorbook.operators.ledger import filter_financed
from tenorbook.operators.skew import lookup
from tenorbook.operators.write_offs import with_write_off_month
from tenorbook.policy import (
    AS_OF,
    BY_COMPANY,
    DAYS_PER_MONTH,
    DISCOUNT_RATE,
    WRITE_OFF_STREAK,
)
from tenorbook.workspace import materialize

STAGE_1_MONTHS = 12
RECOVERY_MONTHS = 24

# Prior weight, in loan-months, for shrinking group rates towards the portfolio rate. This stabilizes small groups.
BOOK_WEIGHT = 20

_STREAKS = range(WRITE_OFF_STREAK)
_BEGAN = [f"began_{streak}" for streak in _STREAKS]
_MISSED = [f"missed_{streak}" for streak in _STREAKS]
_EXPERIENCE = (*_BEGAN, *_MISSED, "months_in_default", "recoverable", "recovered")


def build_loan_records(
    accounts: DataFrame, by: Sequence[str] = BY_COMPANY, as_of: date = AS_OF
) -> DataFrame:
    """Return each loan's `exposure`, `days_past_due` and streak at `as_of`, with statistics for rate estimation.

    `began_<n>` counts the months that opened at streak n, and `missed_<n>` how many of those were missed.
    `recoverable` and `recovered` sum the opening balances and the payments against them over `months_in_default`.
    """
    positions = month_end_positions(accounts, as_of)
    owed_cents = (amount_owed() * 100).cast("double")
    opening = col("opening_cents")
    prior_paid_cents = (
        col("paid_so_far_micros") - col("paid_micros")
    ) / MICROS_PER_CENT
    balances = positions.withColumn(
        "opening_cents", greatest(rint(owed_cents - prior_paid_cents), lit(0.0))
    )
    streaks = with_write_off_month(
        missed_streaks(balances.withColumn("due_cents", least("due_cents", opening)))
    )

    def has_opening_streak(streak: int) -> Column:
        return (opening > 0) & (col("prior_streak") == streak)

    in_default = (opening > 0) & (col("write_off_month") < col("month"))
    term_cols = ("daily_payment_amount_usd", "contract_tenor_days")
    return streaks.groupBy("contract_id", *by, *term_cols).agg(
        max_by("balance", "age").cast("double").alias("exposure"),
        max_by("days_past_due", "age").alias("days_past_due"),
        max_by("consec_missed", "age").alias("consec_missed"),
        *[
            count_if(has_opening_streak(streak)).alias(_BEGAN[streak])
            for streak in _STREAKS
        ],
        *[
            count_if(has_opening_streak(streak) & col("missed_payment")).alias(
                _MISSED[streak]
            )
            for streak in _STREAKS
        ],
        count_if(in_default).alias("months_in_default"),
        total(when(in_default, opening)).alias("recoverable"),
        total(when(in_default, clamp("paid_cents", 0, opening))).alias("recovered"),
    )


def _estimate_group_rates(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's next-month miss probability per streak, and its monthly `recovery` rate in default."""
    portfolio_totals = records.agg(
        *[total(name).alias(name) for name in _EXPERIENCE]
    ).first()

    def smoothed_rate(numerator: str, denominator: str, weight_col: str) -> Column:
        group_rate = coalesce_zero(ratio(F.sum(numerator), F.sum(denominator)))
        group_weight = F.sum(weight_col)
        prior_rate = (
            portfolio_totals[numerator] / portfolio_totals[denominator]
            if portfolio_totals[denominator]
            else 0.0
        )
        return (group_rate * group_weight + prior_rate * BOOK_WEIGHT) / (
            group_weight + BOOK_WEIGHT
        )

    miss_probs = [
        smoothed_rate(missed, observed, observed)
        for missed, observed in zip(_MISSED, _BEGAN, strict=True)
    ]
    return records.groupBy(*by).agg(
        array(*miss_probs).alias("miss_chances"),
        smoothed_rate("recovered", "recoverable", "months_in_default").alias(
            "recovery"
        ),
    )


def _loss_given_default(annual_rate: float) -> Column:
    """Compute loss given default (LGD), assuming a constant monthly recovery rate on the remaining balance."""
    recovery = col("recovery")
    return aggregate(
        sequence(lit(1), lit(RECOVERY_MONTHS)),
        lit(1.0),
        lambda loss, month: loss
        - recovery
        * F.pow(1 - recovery, month - 1)
        * discount_factor(annual_rate, month),
    )


def _default_curve(horizon_months: int) -> Column:
    """Compute the marginal default probability for each future month, given the loan's current `streak`."""

    def apply_transition(state: Column, _: Column) -> Column:
        roll_probs = zip_with(
            state["shares"],
            "miss_chances",
            lambda state_prob, miss_prob: state_prob * miss_prob,
        )
        cure_prob = sum(
            state["shares"][streak] - roll_probs[streak] for streak in _STREAKS
        )
        return struct(
            concat(
                array(cure_prob), F.slice(roll_probs, 1, WRITE_OFF_STREAK - 1)
            ).alias("shares"),
            array_append(state["curve"], roll_probs[WRITE_OFF_STREAK - 1]).alias(
                "curve"
            ),
        )

    initial_probs = array(
        *[(col("streak") == streak).cast("double") for streak in _STREAKS]
    )
    initial_state = struct(
        initial_probs.alias("shares"), array().cast("array<double>").alias("curve")
    )
    return aggregate(
        sequence(lit(1), lit(horizon_months)), initial_state, apply_transition
    )["curve"]


def _assign_stages(records: DataFrame) -> DataFrame:
    """Add each loan's `months_behind`, `stage`, monthly `instalment` and ECL horizon (`horizon_months`)."""
    dpd = col("days_past_due")
    exposure = col("exposure")
    months_behind = greatest(
        "consec_missed", when(dpd > DAYS_PER_MONTH, ceil(dpd / DAYS_PER_MONTH))
    )
    instalment = col("daily_payment_amount_usd").cast("double") * DAYS_PER_MONTH
    remaining_instalments = ceil(
        least(exposure / instalment, col("contract_tenor_days") / DAYS_PER_MONTH)
    )
    # The missed-payment streak that leads to default can start as late as the final instalment.
    lifetime_months = (remaining_instalments + WRITE_OFF_STREAK - 1).cast("int")
    stage = (
        when((exposure == 0) | (months_behind <= 1), 1)
        .when(months_behind < WRITE_OFF_STREAK, 2)
        .otherwise(3)
    )
    horizon = (
        when((exposure == 0) | (col("stage") == 3), 0)
        .when(col("stage") == 1, clip_upper(lifetime_months, STAGE_1_MONTHS))
        .otherwise(lifetime_months)
    )
    staged = records.withColumns(
        {"months_behind": months_behind, "stage": stage, "instalment": instalment}
    )
    return staged.withColumn("horizon_months", horizon)


def _zero_exposure_contracts(
    contracts: DataFrame, by: Sequence[str], as_of: date
) -> DataFrame:
    """Return financed contracts that do not qualify as loans at `as_of`, with a `reason` and a zero provision."""
    reason = (
        when(col("registration_date").isNull(), "no_registration_date")
        .when(col("registration_date") > as_of, "not_yet_sold")
        .when(coalesce_zero("daily_payment_amount_usd") <= 0, "no_daily_amount")
        .when(coalesce_zero("contract_tenor_days") <= 0, "no_tenor")
    )
    excluded = (
        filter_financed(contracts)
        .select("contract_id", *by, reason.alias("reason"))
        .dropna(subset="reason")
    )
    return excluded.withColumns({"exposure": lit(0.0), "expected_loss": lit(0.0)})


def _expected_exposure(default_probs: Column, annual_rate: float) -> Column:
    """Sum the discounted exposure at default (EAD) over future months, weighted by default probability."""

    def weighted_exposure(prob: Column, index: Column) -> Column:
        repaid = col("instalment") * greatest(index + 1 - WRITE_OFF_STREAK, lit(0))
        return (
            prob
            * greatest(col("exposure") - repaid, lit(0.0))
            * discount_factor(annual_rate, index + 1)
        )

    return array_sum(transform(default_probs, weighted_exposure))


def expected_credit_loss(
    accounts: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    as_of: date = AS_OF,
    annual_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Compute each loan's stage, exposure, default probability, loss given default and discounted `expected_loss`.

    Probabilities and recovery rates are estimated per `by` group, with null treated as its own group. A defaulting
    loan is assumed to pay its instalments until its final missed-payment streak starts. Every financed contract gets
    a row. Those not yet sold, or without a registration date or positive terms, have a `reason` instead of a stage.
    """
    records = materialize(
        _assign_stages(build_loan_records(accounts, by, as_of)), "loan-records"
    )
    max_horizon = records.agg(F.max("horizon_months")).first()[0] or 1
    curves = (
        _estimate_group_rates(records, by)
        .withColumn("streak", explode(lit([*_STREAKS, WRITE_OFF_STREAK])))
        .select(
            to_json(struct(*by, "streak")).alias("curve_key"),
            _default_curve(max_horizon).alias("curve"),
            _loss_given_default(annual_rate).alias("loss_given_default"),
        )
    )
    curve_key = to_json(
        struct(*by, clip_upper("months_behind", WRITE_OFF_STREAK).alias("streak"))
    )
    with_curves = lookup(
        records.withColumn("curve_key", curve_key), curves, "curve_key"
    )

    default_probs = F.slice("curve", 1, "horizon_months")
    in_default = col("stage") == 3
    expected_ead = when(in_default, col("exposure")).otherwise(
        _expected_exposure(default_probs, annual_rate)
    )
    provisions = with_curves.select(
        "contract_id",
        *by,
        "stage",
        "days_past_due",
        "consec_missed",
        "exposure",
        "horizon_months",
        when(in_default, 1.0)
        .otherwise(array_sum(default_probs))
        .alias("default_probability"),
        "loss_given_default",
        (expected_ead * col("loss_given_default")).alias("expected_loss"),
    )
    return provisions.unionByName(
        _zero_exposure_contracts(accounts, by, as_of), allowMissingColumns=True
    )
