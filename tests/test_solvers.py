"""Tests comparing solver-based and iterative queries with brute-force results on the edge-case loan book."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from tenorbook.operators.benchmarks import MIX_ATTRIBUTES
from tenorbook.operators.fitting import fit_effects
from tenorbook.plans.catalog import QUERIES
from tenorbook.plans.sql_fragments import AS_OF_MONTH_SQL
from tests.books import contract, make_payment
from tests.comparing import assert_same_table, run_book_sql, sorted_rows


def test_cohort_irr_matches_cash_flow_polynomial_root(spark, awkward_dir):
    cash_flows = run_book_sql(
        f""", members AS (FROM financed WHERE company IS NOT NULL AND vintage <= {AS_OF_MONTH_SQL} AND contract_value_usd NOT NULL)
        SELECT company, vintage, 0::BIGINT AS age, sum(down_payment_usd - contract_value_usd) AS flow FROM members
        GROUP BY ALL
        UNION ALL
        SELECT company, vintage, greatest(date_diff('month', vintage, month), 0), amount
        FROM members JOIN payments USING (contract_id) WHERE month <= {AS_OF_MONTH_SQL}""",
        awkward_dir,
    )
    actual = {
        (row.company, row.vintage): row
        for row in QUERIES["cohort_irr"](spark, awkward_dir).collect()
    }
    cohorts = cash_flows.groupby(["company", "vintage"])
    assert len(actual) == cohorts.ngroups
    assert (
        10 < sum(row.monthly_irr is not None for row in actual.values()) < len(actual)
    )
    for key, cohort in cohorts:
        flows_by_age = cohort.groupby("age").flow.sum()
        flows = flows_by_age.reindex(
            range(flows_by_age.index.max() + 1), fill_value=0
        ).to_numpy(float)
        assert actual[key].net_cash == pytest.approx(flows.sum())
        if flows[0] < 0 and (flows[1:] >= 0).all() and (flows > 0).any():
            growth_factor = max(
                root.real for root in np.roots(flows) if abs(root.imag) < 1e-9
            )
            assert actual[key].monthly_irr == pytest.approx(
                growth_factor - 1, abs=1e-12
            )
            assert actual[key].annual_irr == pytest.approx(growth_factor**12 - 1)
        else:
            assert (actual[key].monthly_irr, actual[key].annual_irr) == (None, None)


def test_write_off_probability_matches_markov_chain_limit(spark, awkward_dir):
    transitions = run_book_sql(
        f"""SELECT this.company, this.product_family, this.streak, coalesce(next.streak, 6) AS reached
        FROM past this LEFT JOIN write_offs USING (contract_id)
        LEFT JOIN past next ON next.contract_id = this.contract_id AND next.age = this.age + 1
        WHERE this.month < coalesce(write_off_month, {AS_OF_MONTH_SQL})""",
        awkward_dir,
    )
    expected = []
    for group, observed in transitions.groupby(["company", "product_family"]):
        counts = np.zeros((7, 7))
        np.add.at(counts, (observed.streak, observed.reached), 1)
        row_totals = counts.sum(axis=1, keepdims=True)
        limit = np.linalg.matrix_power(
            np.where(row_totals > 0, counts / row_totals.clip(1), np.eye(7)), 4096
        )
        for streak in sorted(set(observed.streak)):
            expected.append(
                (
                    *group,
                    streak,
                    row_totals[streak, 0],
                    pytest.approx(limit[streak, 5], abs=1e-12),
                )
            )
    assert sorted_rows(QUERIES["write_off_probability"](spark, awkward_dir)) == expected


def test_write_off_probability_is_zero_when_contracts_stay_active_and_current(
    make_book,
):
    book = make_book(
        [contract(1, "2025-06-01", tenor=900)],
        [make_payment(1, f"2025-0{month}-01", 31) for month in (6, 7)],
    )
    assert sorted_rows(QUERIES["write_off_probability"](book.spark, book.data_dir)) == [
        ("Alpha", "Home", 0, 1, 0)
    ]


def test_raking_matches_iterative_per_contract_reweighting(spark, awkward_dir):
    contracts = run_book_sql("FROM financed", awkward_dir)
    target, peer = (
        list(
            contracts[contracts.company == company][list(MIX_ATTRIBUTES)].itertuples(
                index=False, name=None
            )
        )
        for company in ("Lumavela", "Korrindo")
    )
    weights = [1.0] * len(peer)
    for attr_index in list(range(len(MIX_ATTRIBUTES))) * 30:
        target_totals, current_totals = (
            Counter(values[attr_index] for values in target),
            Counter(),
        )
        for values, weight in zip(peer, weights, strict=True):
            current_totals[values[attr_index]] += weight
        weights = [
            weight
            and weight
            * target_totals[values[attr_index]]
            / current_totals[values[attr_index]]
            for values, weight in zip(peer, weights, strict=True)
        ]
    expected = {
        values: (peer.count(values), pytest.approx(weights[i], rel=1e-9))
        for i, values in enumerate(peer)
    }
    assert {
        row[:4]: row[4:]
        for row in QUERIES["raked_peer_weights"](spark, awkward_dir).collect()
    } == expected


def test_fit_effects_fits_groups_independently_and_raises_on_non_convergence(spark):
    fast_group = [
        ("a", 1, "x", 3, 1),
        ("a", 1, None, 1, 4),
        ("a", 2, "x", 2, 5),
        ("a", 2, None, 2, 1),
    ]
    slow_group = [("b", 1, "x", 1, 100), ("b", 1, "y", 100, 1), ("b", 2, "y", 1, 100)]
    df = spark.createDataFrame(
        fast_group + slow_group,
        "company string, size int, kind string, base int, observed int",
    )
    fit_args = (["company"], ["size", "kind"], "base", "observed", 0.001)
    fitted = fit_effects(df, *fit_args, max_sweeps=1000)
    assert_same_table(
        fitted.where("company = 'a'"),
        fit_effects(df.where("company = 'a'"), *fit_args, max_sweeps=20),
    )
    with pytest.raises(PythonException, match="'b'} did not converge in 20 sweeps"):
        fit_effects(df, *fit_args, max_sweeps=20).collect()


def test_finance_income_matches_daily_discounting(spark, awkward_dir):
    loans = run_book_sql(
        """SELECT contract_id, registration_date, daily::DOUBLE AS daily, tenor,
            (contract_value_usd - down_payment_usd)::DOUBLE AS principal
        FROM financed WHERE registration_date NOT NULL AND daily > 0 AND tenor > 0 AND principal > 0 ORDER BY ALL""",
        awkward_dir,
    )
    actual = (
        QUERIES["finance_income_schedule"](spark, awkward_dir)
        .orderBy("month")
        .toPandas()
        .groupby("contract_id")
    )
    assert list(actual.groups) == list(loans.contract_id)
    for loan, (_, schedule) in zip(loans.itertuples(), actual, strict=True):
        (rate,) = schedule.daily_rate.unique()
        present_values = np.append(
            0, np.cumsum(loan.daily * (1 + rate) ** -np.arange(1.0, loan.tenor + 1))
        )
        days = np.datetime64(loan.registration_date) + np.arange(loan.tenor)
        months, days_due = np.unique(days.astype("datetime64[M]"), return_counts=True)
        carrying_amounts = present_values[loan.tenor - days_due.cumsum()]
        assert present_values[-1] == pytest.approx(loan.principal, rel=1e-7)
        assert list(schedule.month) == months.tolist()
        np.testing.assert_allclose(schedule.instalments, loan.daily * days_due)
        np.testing.assert_allclose(schedule.carrying_amount, carrying_amounts)
        income = loan.daily * days_due + np.diff(
            carrying_amounts, prepend=loan.principal
        )
        np.testing.assert_allclose(
            schedule.finance_income, income, atol=1e-7 * loan.principal
        )


def test_finance_income_is_exactly_zero_for_zero_interest_loan(make_book):
    book = make_book(
        [
            contract(1, "2025-01-31", daily=0.1, tenor=800),
            contract(2, "2025-01-31", daily=40, tenor=1),
        ]
    )
    schedule = QUERIES["finance_income_schedule"](book.spark, book.data_dir)
    assert set(
        sorted_rows(schedule, "contract_id", "daily_rate", "finance_income")
    ) == {(1, 0, 0), (2, -0.5, -40)}


@pytest.mark.parametrize("book", ["awkward_dir", "sample_dir"])
def test_vintage_age_period_effects_reproduce_marginal_totals(request, spark, book):
    data_dir = request.getfixturevalue(book)
    cells = run_book_sql(
        """SELECT company, vintage, month, age, sum(due)::DOUBLE AS expected_payment, sum(paid)::DOUBLE AS total_paid
        FROM past WHERE company IS NOT NULL GROUP BY ALL HAVING sum(due) > 0 AND sum(paid) > 0 ORDER BY ALL""",
        data_dir,
    )
    fit = (
        QUERIES["vintage_age_period_effects"](spark, data_dir)
        .orderBy(*cells.columns)
        .toPandas()
    )
    pd.testing.assert_frame_equal(fit[cells.columns], cells)
    np.testing.assert_allclose(
        fit.fitted_paid, fit.expected_payment * fit.filter(like="_effect").prod(axis=1)
    )
    for dimension in ("vintage", "age", "month"):
        marginals = fit.groupby(["company", dimension])
        assert (marginals[f"{dimension}_effect"].nunique() == 1).all()
        assert (fit[f"{dimension}_effect"] > 0).all()
        np.testing.assert_allclose(
            marginals.fitted_paid.sum(), marginals.total_paid.sum(), rtol=1e-3
        )
