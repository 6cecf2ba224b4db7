"""Hand-calculated test cases for queries that are otherwise only checked against their SQL definitions."""

from datetime import date

import pytest

from tenorbook import Options
from tenorbook.plans.catalog import QUERIES
from tenorbook.schemas import SCENARIOS
from tests.books import contract, money, make_payment, update
from tests.comparing import sorted_rows

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in range(1, 5))


@pytest.fixture
def run(make_book):
    def run_query(name: str, *tables, options: Options = Options(), **kwargs):
        book = make_book(*tables, **kwargs)
        return QUERIES[name](book.spark, book.data_dir, options)

    return run_query


def test_total_cash_flow_includes_deposits_cash_sales_and_late_payments(run):
    contracts = [
        contract(1, tenor=20),
        contract(2, contract_type="CASH", down_payment_usd=money(100)),
    ]
    payments = [
        make_payment(1, "2025-01-31", 10),
        make_payment(2, "2025-01-31", 3),
        make_payment(1, "2025-03-31", 7),
    ]
    assert sorted_rows(
        run(
            "total_cash_flow", contracts, [*payments, make_payment(9, "2025-01-31", 50)]
        )
    ) == [
        ("Alpha", JAN, 200, 120, 10, 3, -67, -67),
        ("Alpha", MAR, 0, 0, 0, 7, 7, -60),
    ]


def test_detects_case_unicode_and_whitespace_label_variants(run):
    variants = [
        "\tSol é",
        "SOL É",
        "Sol  é",
        "Sol e\u0301",
        "Sol é\t",
        "Sol é\xa0",
        "Sol\u2003é",
    ]
    companies = ["Sol é", "Sol é", "Sol e", "Solé", *variants]
    result = run(
        "label_spelling_variants",
        [contract(n, company=company) for n, company in enumerate(companies)],
    )
    assert sorted_rows(result) == [
        ("company", variant, 1, "Sol é", 2) for variant in sorted(variants)
    ]


def test_payments_of_at_least_six_instalments_are_outliers(run):
    payments = [make_payment(1, "2025-01-01", amount) for amount in (179.99, 180, -300)]
    assert sorted_rows(
        run("outsized_payments", [contract(1, tenor=200)], payments)
    ) == [
        (1, "Alpha", JAN, -300, -10, True),
        (1, "Alpha", JAN, 180, 6, False),
    ]


def test_reschedule_outcomes_compare_three_months_before_and_after(run):
    contracts = [contract(contract_id, daily=2, tenor=400) for contract_id in (1, 2, 3)]
    updates = [
        update(contract_id, contract_id, "2025-04-10T12:00", daily=1, tenor=800)
        for contract_id in (1, 2)
    ]
    payments = [
        make_payment(1, "2025-02-28", 90),
        make_payment(1, "2025-04-30", 500),
        make_payment(1, "2025-06-30", 46),
    ]
    # Each rescheduled contract owes 2 * 90 days before April and 1 * 92 days after it.
    assert sorted_rows(run("reschedule_outcomes", contracts, payments, updates)) == [
        ("Alpha", 2, 25, 25, 1)
    ]


def test_monthly_actuals_round_after_aggregation(run):
    jan_payments = [
        make_payment(1, "2025-01-05", 0.004),
        make_payment(1, "2025-01-31", 0.021),
        make_payment(1, "2025-01-31", None),
    ]
    other_payments = [
        make_payment(1, "2025-02-28", -0.035),
        make_payment(1, "soon", 9),
        make_payment(2, "2025-01-31", 9),
    ]
    result = run(
        "monthly_actuals",
        [contract(1), contract(1), contract(2, company=None)],
        jan_payments + other_payments,
    )
    assert sorted_rows(result) == [
        (1, "Alpha", JAN, 3, 0.02),
        (1, "Alpha", FEB, 1, -0.04),
    ]


def test_product_collection_rate_excludes_partial_first_month(run):
    contracts = [
        contract(1, tenor=30),
        contract(2, "2025-01-02", tenor=30),
        contract(3, product_family=None),
    ]
    payments = [
        make_payment(1, "2025-01-31", 15.5),
        make_payment(2, "2025-01-31", 31),
        make_payment(2, "2025-02-28", 7),
    ]
    assert sorted_rows(run("product_collection_rate", contracts, payments)) == [
        ("Alpha", JAN, "H1", "Home", 31, 15.5, 50),
        ("Alpha", FEB, "H1", "Home", 28, 7, 25),
    ]


def test_instalment_settlement_is_fifo_and_not_reversed_by_refunds(run):
    payments = [
        make_payment(1, "2025-01-31", 59),
        make_payment(1, "2025-02-28", -59),
        make_payment(1, "2025-04-30", 119.99),
    ]
    assert sorted_rows(run("instalment_settlement", [contract(1)], payments)) == [
        (1, JAN, 31, JAN, 0),
        (1, FEB, 28, JAN, -1),
        (1, MAR, 31, APR, 1),
        (1, APR, 30, None, None),
    ]


def test_balance_is_at_risk_when_over_thirty_days_past_due(run):
    payments = [
        make_payment(1, "2025-01-31", 1),
        make_payment(2, "2025-01-31", 0.5),
        make_payment(3, "2025-01-31", 95),
    ]
    result = run(
        "balance_weighted_par",
        map(contract, (1, 2, 3)),
        payments,
        options=Options(as_of=date(2025, 1, 31)),
    )
    assert sorted_rows(result) == [
        ("Alpha", JAN, 2, 178.5, 89.5, 0, 0, 0, pytest.approx(89.5 / 178.5))
    ]


def test_valuation_discounts_from_scenario_start_month(run):
    scenarios = [
        (1, date(2024, 2, 15), 12, 1.0, 0.5),
        (2, FEB, 2, 0.0, 1.0),
        (3, FEB, 2, None, 1.0),
    ]
    result = run(
        "scenario_valuation",
        [contract(1)],
        scenarios=[dict(zip(SCENARIOS.columns, row)) for row in scenarios],
    )
    assert sorted_rows(result) == [
        (1, "Alpha", 31, pytest.approx(31 * 0.5 / 2)),
        (2, "Alpha", 59, 59),
    ]
