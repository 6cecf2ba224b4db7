"""Cohort analysis. A cohort is the contracts in a group with the same `vintage` (registration month)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    bool_and,
    bool_or,
    col,
    collect_list,
    exp,
    expm1,
    lit,
    product,
    sequence,
    signum,
    sort_array,
    struct,
    when,
)

from tenorbook.functions.columns import clip_lower, clip_upper, total
from tenorbook.functions.dates import months_apart
from tenorbook.functions.money import micros_to_usd
from tenorbook.functions.rates import ratio
from tenorbook.operators.collection import (
    aggregate_collections,
    due_and_paid_aggs,
    unrounded_collection_rate,
)
from tenorbook.operators.fitting import fit_effects
from tenorbook.operators.ledger import filter_financed, monthly_totals
from tenorbook.operators.shapes import (
    fill_missing_months,
    group_by_non_null,
    cumulative_window,
)
from tenorbook.policy import AS_OF, BY_COMPANY

# The IRR r is solved by bisection on log(1 + r). The bound covers every rate that 30-digit
# amounts can produce, and the iteration count is enough to reach full double precision.
_LOG_GROWTH_BOUND = 70.0
_BISECTION_ITERATIONS = 62


def vintage_analysis(on_book: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Compute the non-cumulative collection rate per cohort and months on book."""
    return aggregate_collections(on_book, by, "vintage", "months_on_book")


def repayment_curves(vintages: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Compute cumulative totals and repayment rates by months on book from a `vintage_analysis` result."""
    running_window = cumulative_window([*by, "vintage"], "months_on_book")
    curves = vintages.select(
        *by,
        "vintage",
        "months_on_book",
        F.sum("expected_payment").over(running_window).alias("cum_expected_payment"),
        F.sum("total_paid").over(running_window).alias("cum_total_paid"),
    )
    return curves.withColumn(
        "repayment_rate",
        unrounded_collection_rate("cum_expected_payment", "cum_total_paid"),
    )


def cohort_flows(
    contracts: DataFrame,
    payments: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the cash flows of each cohort of financed contracts, per `month` up to `as_of`.

    The vintage month's row has the `contracts` count, the amount `invested` (value less deposit) and any
    earlier payments. `collected` includes all dated payments, even those outside the tenor. Later months
    without payments are omitted.
    """
    financed = filter_financed(contracts).filter(col("vintage") <= as_of)
    sales = financed.select(
        *by,
        "vintage",
        col("vintage").alias("month"),
        lit(1).alias("contracts"),
        (col("contract_value_usd") - col("down_payment_usd")).alias("invested"),
    )
    cohort_payments = monthly_totals(payments).join(
        financed.select("contract_id", *by, "vintage"), "contract_id"
    )
    receipts = cohort_payments.filter(col("month") <= as_of).select(
        *by,
        "vintage",
        clip_lower("month", "vintage").alias("month"),
        micros_to_usd("paid_micros").alias("collected"),
    )
    flows = sales.unionByName(receipts, allowMissingColumns=True)
    return group_by_non_null(flows, by, "vintage", "month").agg(
        *[total(name).alias(name) for name in ("contracts", "invested", "collected")]
    )


def payback(flows: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Compute each cohort's payback period in months and its cash multiple (collected / invested) to date."""
    cohort_keys = (*by, "vintage")
    is_paid_back = (
        F.sum(col("collected") - col("invested")).over(cumulative_window(cohort_keys))
        >= 0
    )
    totals = (
        flows.withColumn("covered", is_paid_back)
        .groupBy(*cohort_keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("contracts", "invested", "collected")
            ],
            F.min(when(col("covered"), months_apart("vintage", "month"))).alias(
                "payback_months"
            ),
        )
    )
    return totals.withColumn(
        "cash_multiple", when(col("invested") > 0, ratio("collected", "invested"))
    )


def _solve_log_irr(flows: Column) -> Column:
    """Solve for log(1 + IRR) by bisection. The `(age, amount)` flows must be one outflow followed by inflows."""

    def net_present_value(log_growth: Column) -> Column:
        return aggregate(
            flows,
            lit(0.0),
            lambda acc, flow: acc + flow["amount"] * exp(-flow["age"] * log_growth),
        )

    def bisection_step(estimate: Column, iteration: Column) -> Column:
        return estimate + signum(
            net_present_value(estimate)
        ) * _LOG_GROWTH_BOUND * F.pow(0.5, iteration)

    return aggregate(
        sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(0.0), bisection_step
    )


def realised_irr(flows: DataFrame, by: Sequence[str] = BY_COMPANY) -> DataFrame:
    """Compute the monthly and annual internal rate of return (IRR) of each cohort's cash flows to date.

    The IRR is null unless the flows are one outflow followed by inflows, which guarantees a unique solution.
    """
    age = months_apart("vintage", "month")
    net_flow = col("collected") - col("invested")
    flow = when(
        net_flow != 0, struct(age.alias("age"), net_flow.cast("double").alias("amount"))
    )
    cohorts = flows.groupBy(*by, "vintage").agg(
        F.sum("invested").alias("invested"),
        F.sum(net_flow).alias("net_cash"),
        (bool_and((age == 0) == (net_flow < 0)) & bool_or(net_flow > 0)).alias(
            "solvable"
        ),
        sort_array(collect_list(flow)).alias("monthly_flows"),
    )
    solved = cohorts.withColumn(
        "log_growth", when(col("solvable"), _solve_log_irr(col("monthly_flows")))
    )
    return solved.select(
        *by,
        "vintage",
        "invested",
        "net_cash",
        expm1("log_growth").alias("monthly_irr"),
        expm1(col("log_growth") * 12).alias("annual_irr"),
    )


def ultimate_collections(
    flows: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    as_of: date = AS_OF,
    horizon: int = 24,
) -> DataFrame:
    """Project each cohort's cumulative collections `horizon` months after its vintage by the chain-ladder method.

    Each month-to-month development factor is estimated from the group's cohorts observed at both
    lags, and defaults to 1 when there is no data to estimate it from.
    """
    cohort_keys = (*by, "vintage")
    triangle = fill_missing_months(
        flows, cohort_keys, add_months("vintage", horizon)
    ).withColumns(
        {
            "age": clip_upper(months_apart("vintage", as_of), horizon),
            "lag": months_apart("vintage", "month"),
            "paid": F.sum("collected").over(cumulative_window(cohort_keys)),
        }
    )
    lag, age = col("lag"), col("age")
    lag_window = Window.partitionBy(*by, "lag")
    current_paid = F.sum(when(lag <= age, col("paid"))).over(lag_window)
    prior_paid = F.sum(when(lag <= age, col("paid") - col("collected"))).over(
        lag_window
    )
    factors = triangle.withColumn(
        "growth", when(prior_paid > 0, ratio(current_paid, prior_paid)).otherwise(1.0)
    )
    estimates = factors.groupBy(*cohort_keys, "age").agg(
        F.max(when(lag == age, col("paid"))).alias("paid_so_far"),
        product(when(lag > age, col("growth")).otherwise(1.0)).alias("development"),
    )
    return estimates.withColumn(
        f"paid_at_{horizon}", col("paid_so_far") * col("development")
    )


def fit_age_period_effects(
    ledger: DataFrame,
    by: Sequence[str] = BY_COMPANY,
    tolerance: float = 1e-4,
    max_sweeps: int = 20_000,
) -> DataFrame:
    """Fit an age-period-cohort model: monthly collections = amount due times vintage, age and month effects.

    The fit matches the paid total of every vintage, age and month to within `tolerance`. Since age is
    month minus vintage, linear trends are not identifiable; interpret only the curvature of the effects.
    The job fails if any group has not converged after `max_sweeps`.
    """
    cells = group_by_non_null(ledger, by, "vintage", "month", "age").agg(
        *due_and_paid_aggs()
    )
    positive_cells = cells.filter(
        (col("expected_payment") > 0) & (col("total_paid") > 0)
    )
    fitted = fit_effects(
        positive_cells,
        by,
        ("vintage", "age", "month"),
        "expected_payment",
        "total_paid",
        tolerance,
        max_sweeps,
    )
    return fitted.withColumn(
        "fitted_paid", col("expected_payment") * col("weight")
    ).drop("weight")
