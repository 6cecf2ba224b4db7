"""Test models for accuracy on held-out months, absence of data leakage and reuse of saved models."""

import math
import shutil
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tenorbook import Options
from tenorbook.models import (
    collection_forecast,
    early_warning,
    first_payment_risk,
    segments,
)
from tenorbook.plans.catalog import QUERIES
from tenorbook.plans.sql_fragments import AS_OF_MONTH_SQL, round_to_cents, month_series
from tenorbook.session import run_concurrently
from tests.books import contract, make_payment
from tests.comparing import run_book_sql, sorted_rows

# Expected output of each model query, excluding the prediction column.
GROUND_TRUTH_SQL = {
    "fpd_risk_model": f"""SELECT contract_id, defaulted FROM first_payments
        WHERE fpd_month BETWEEN '2025-01-01' AND {AS_OF_MONTH_SQL}""",
    "write_off_early_warning": """SELECT contract_id, max(streak) >= 5 AS written_off FROM past
        WHERE month >= '2025-01-01' GROUP BY ALL HAVING bool_or(month = '2025-01-01' AND streak < 5)""",
    "contract_collection_forecast": """SELECT contract_id, month, due::DOUBLE AS expected_payment,
        paid::DOUBLE AS total_paid FROM past WHERE vintage < '2025-02-01' AND month >= '2025-02-01' AND due > 0""",
    "payer_segments": """SELECT contract_id, least(greatest(sum(paid) / sum(due), 0), 1.5)::DOUBLE AS paid_share,
        avg(missed::INT) AS missed_share, avg((paid <= 0)::INT) AS silent_share
        FROM past GROUP BY ALL HAVING count(*) >= 6 AND sum(due) > 0""",
}


def run(spark, name: str, data_dir, output: Path | None = None) -> pd.DataFrame:
    result = QUERIES[name](
        spark, str(data_dir), Options(output_dir=output and str(output))
    )
    return result.toArrow().to_pandas().sort_values(result.columns, ignore_index=True)


def run_and_check_facts(
    spark, name: str, data_dir, output: Path | None = None
) -> pd.DataFrame:
    result = run(spark, name, data_dir, output)
    ground_truth = run_book_sql(f"{GROUND_TRUTH_SQL[name]} ORDER BY ALL", data_dir)
    pd.testing.assert_frame_equal(result.iloc[:, :-1], ground_truth)
    assert (result.iloc[:, -1] >= 0).all()
    return result


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.mark.parametrize(
    ("name", "outcome", "least_area", "most_bias"),
    [
        ("fpd_risk_model", "defaulted", 0.63, 0.04),
        ("write_off_early_warning", "written_off", 0.85, 0.03),
    ],
)
def test_risk_scores_meet_auc_and_calibration_thresholds(
    spark, sample_dir, name, outcome, least_area, most_bias
):
    predictions = run_and_check_facts(spark, name, sample_dir)
    assert roc_auc(predictions[outcome], predictions.probability) >= least_area
    assert predictions.probability.mean() == pytest.approx(
        predictions[outcome].mean(), abs=most_bias
    )


def test_forecast_outperforms_full_payment_baseline(spark, sample_dir):
    forecast = run_and_check_facts(spark, "contract_collection_forecast", sample_dir)
    mae = (
        forecast[["forecast_paid", "expected_payment"]]
        .sub(forecast.total_paid, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_paid <= 0.9 * mae.expected_payment
    assert forecast.forecast_paid.sum() == pytest.approx(
        forecast.total_paid.sum(), rel=0.06
    )


@pytest.mark.parametrize(
    ("name", "module", "unseen_from"),
    [
        ("fpd_risk_model", first_payment_risk, "2025-01"),
        ("write_off_early_warning", early_warning, "2025-02"),
        ("contract_collection_forecast", collection_forecast, "2025-02"),
    ],
)
def test_future_payments_do_not_leak_and_saved_model_is_reused(
    spark, awkward_dir, tmp_path, monkeypatch, name, module, unseen_from
):
    shutil.copy(Path(awkward_dir) / "loan_contracts.parquet", tmp_path)
    payments = pq.read_table(Path(awkward_dir) / "loan_payments.parquet")
    pq.write_table(
        payments.filter(pc.field("pay_month") < unseen_from),
        tmp_path / "loan_payments.parquet",
    )
    run_with_all_payments = partial(
        run_and_check_facts, spark, name, awkward_dir, tmp_path / "stored"
    )
    full_result, cutoff_result = run_concurrently(
        spark, [run_with_all_payments, partial(run, spark, name, tmp_path)]
    )
    np.testing.assert_allclose(
        cutoff_result.iloc[:, -1], full_result.iloc[:, -1], atol=1e-7
    )

    monkeypatch.delattr(module, "train")
    pd.testing.assert_frame_equal(
        run(spark, name, awkward_dir, tmp_path / "stored"), full_result
    )


def test_early_warning_does_not_store_future_amounts(spark, awkward_dir):
    stored_columns = pq.read_schema(
        QUERIES["write_off_early_warning"](spark, awkward_dir).inputFiles()[0]
    ).names
    assert "worst_streak_ahead" in stored_columns and not {
        "due_ahead",
        "paid_ahead",
    } & set(stored_columns)


def test_saved_model_trained_past_as_of_date_is_not_reused(
    spark, awkward_dir, tmp_path
):
    def score(**options) -> list[tuple]:
        return sorted_rows(
            QUERIES["fpd_risk_model"](spark, awkward_dir, Options(**options))
        )

    score(output_dir=str(tmp_path))
    earlier_date = date(2023, 12, 31)
    np.testing.assert_allclose(
        score(as_of=earlier_date, output_dir=str(tmp_path)),
        score(as_of=earlier_date),
        atol=1e-7,
    )


def test_predicts_neutral_probability_without_training_history(make_book):
    book = make_book([contract(1, "2025-03-01")])
    assert sorted_rows(QUERIES["fpd_risk_model"](book.spark, book.data_dir)) == [
        (1, True, 0.5)
    ]


@pytest.mark.parametrize("book", ["awkward_dir", "sample_dir"])
def test_segments_have_low_inertia_and_centroids_are_saved(
    request, spark, tmp_path, book
):
    assignments = run_and_check_facts(
        spark, "payer_segments", request.getfixturevalue(book), tmp_path
    )
    features = assignments[list(segments.FEATURES)]
    centroids = features.groupby(assignments.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == assignments.segment).mean() >= 0.97
    assert (
        squared_distances[assignments.index, assignments.segment].mean()
        <= 0.2 * features.var(ddof=0).sum()
    )

    saved_centroids = (
        pq.read_table(tmp_path / "segment_centres")
        .to_pandas()
        .set_index("segment")
        .sort_index()
    )
    np.testing.assert_allclose(saved_centroids[centroids.columns], centroids)
    assert list(saved_centroids.contracts) == list(
        assignments.groupby("segment").size()
    )


def replay_loan_history(loan_months: pd.DataFrame) -> dict:
    """Replay one loan month by month to compute its delinquency, exposure, and roll-rate and recovery statistics."""
    terms = loan_months.iloc[0]
    balance = terms.daily * int(terms.tenor) - terms.prepaid
    streak = None
    has_defaulted = False
    # Rows: 0 to 4 consecutive missed payments, then default. Columns: rate numerator, denominator, months observed.
    rate_stats = np.zeros((6, 3))
    for month in loan_months.itertuples():
        opening_balance = max(round(balance, 2), 0)
        missed = month.paid < min(month.due, opening_balance)
        if opening_balance > 0 and streak is not None and streak < 5:
            rate_stats[streak] += (missed, 1, 1)
        if opening_balance > 0 and has_defaulted:
            rate_stats[5] += (
                float(min(max(month.paid, 0), opening_balance)),
                float(opening_balance),
                1,
            )
        streak = (streak or 0) + 1 if missed else 0
        has_defaulted |= streak >= 5
        balance -= month.unrounded
    remaining_days = max(
        int(terms.tenor) - (date(2025, 8, 1) - terms.registration_date).days, 0
    )
    days_past_due = math.ceil(balance / terms.daily) - remaining_days
    months_delinquent = max(
        streak, math.ceil(days_past_due / 30) if days_past_due > 30 else 0
    )
    return {
        **terms,
        "streak": months_delinquent,
        "exposure": float(max(balance, 0)),
        "experience": rate_stats,
    }


def expected_provision(loan: dict, rates: np.ndarray) -> tuple[int, float, float]:
    """Compute a loan's stage, probability of default and expected loss using powers of the full transition matrix."""
    recovery = rates[5]
    exposure = loan["exposure"]
    instalment = float(loan["daily"]) * 30
    loss_given_default = 1 - sum(
        recovery * (1 - recovery) ** (month - 1) / 1.15 ** (month / 12)
        for month in range(1, 25)
    )
    if exposure == 0:
        return 1, 0, 0
    if loan["streak"] >= 5:
        return 3, 1, exposure * loss_given_default
    transition_matrix = np.diag(rates[:5], k=1)
    transition_matrix[:5, 0] = 1 - rates[:5]
    lifetime = math.ceil(min(exposure / instalment, loan["tenor"] / 30)) + 4
    stage, horizon = (1, min(lifetime, 12)) if loan["streak"] <= 1 else (2, lifetime)
    months_ahead = np.arange(1, horizon + 1)
    default_probs = np.array(
        [
            np.linalg.matrix_power(transition_matrix, month)[loan["streak"], 5]
            for month in months_ahead
        ]
    )
    exposures = (exposure - instalment * (months_ahead - 5).clip(0)).clip(0)
    return (
        stage,
        default_probs.sum(),
        (default_probs * exposures / 1.15 ** (months_ahead / 12)).sum()
        * loss_given_default,
    )


def test_provisions_match_per_loan_reference_calculation(spark, awkward_dir):
    loan_months = run_book_sql(
        f"""SELECT contract_id, month, company, daily, tenor, {round_to_cents("daily * day(last_day(month))")} AS due,
            registration_date, coalesce(amount, 0) AS unrounded, {round_to_cents("unrounded")} AS paid,
            (SELECT coalesce(sum(early.amount), 0) FROM monthly early
             WHERE early.contract_id = loan.contract_id AND early.month < vintage) AS prepaid
        FROM (SELECT *, {month_series("vintage", AS_OF_MONTH_SQL)} AS month FROM loans) loan LEFT JOIN monthly USING (contract_id, month)
        ORDER BY ALL""",
        awkward_dir,
    )
    loans = [
        replay_loan_history(history)
        for _, history in loan_months.groupby("contract_id")
    ]

    def estimate_rates(group: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        numerators, denominators, months_observed = sum(
            loan["experience"] for loan in group
        ).T
        return numerators / denominators.clip(1e-9), months_observed

    book_rates, _ = estimate_rates(loans)
    actual = run(spark, "expected_credit_loss", awkward_dir).query("reason.isna()")
    assert list(actual.contract_id) == [loan["contract_id"] for loan in loans]
    assert set(actual.stage) == {1, 2, 3}
    for loan, row in zip(loans, actual.itertuples(), strict=True):
        company_rates, weight = estimate_rates(
            [other for other in loans if other["company"] == loan["company"]]
        )
        expected = expected_provision(
            loan, (company_rates * weight + book_rates * 20) / (weight + 20)
        )
        assert (row.stage, row.default_probability, row.expected_loss) == pytest.approx(
            expected
        )
        assert row.exposure == pytest.approx(loan["exposure"])


def test_provisions_reflect_prior_arrears_and_cover_all_financed_contracts(make_book):
    loans = [
        contract(n, sale_date, tenor=400)
        for n, sale_date in enumerate(["2025-06-01", "2025-05-31", "2025-03-02"])
    ]
    ineligible_loans = [
        contract(3, None),
        contract(4, "2025-08-01"),
        contract(5, daily=None),
        contract(6, tenor=0),
    ]
    july_payments = [
        make_payment(contract_id, "2025-07-31", 31) for contract_id in range(3)
    ]
    book = make_book(
        [*loans, *ineligible_loans, contract(7, contract_type="CASH")], july_payments
    )
    provisions = QUERIES["expected_credit_loss"](book.spark, book.data_dir)
    assert sorted_rows(
        provisions,
        "contract_id",
        "consec_missed",
        "days_past_due",
        "stage",
        "exposure",
        "reason",
    ) == [
        (0, 0, 30, 1, 369, None),
        (1, 0, 31, 2, 369, None),
        (2, 0, 121, 3, 369, None),
        (3, None, None, None, 0, "no_registration_date"),
        (4, None, None, None, 0, "not_yet_sold"),
        (5, None, None, None, 0, "no_daily_amount"),
        (6, None, None, None, 0, "no_tenor"),
    ]
