"""Edge-case tests for individual credit rules."""

from datetime import date
from decimal import Decimal

import pytest

from tenorbook import Options
from tenorbook.operators import cash, cleaning
from tenorbook.plans.catalog import QUERIES
from tenorbook.schemas import MissingColumnsError
from tests.books import contract, utc_timestamp, make_payment, update
from tests.comparing import sorted_rows


def run(book, name: str, **options):
    return QUERIES[name](book.spark, book.data_dir, Options(**options))


def test_schedule_bills_every_month_overlapping_tenor(make_book):
    book = make_book(
        [
            contract(1, "2024-02-10", tenor=0),
            contract(2, "2025-01-31", tenor=1),
            contract(3, "2025-01-15", tenor=-5),
            contract(4, "2025-01-15", tenor=-15),
            contract(5, "2025-01-15", tenor=None),
            contract(None),
        ]
    )
    assert sorted_rows(
        run(book, "expected_schedule"), "contract_id", "month", "expected_payment"
    ) == [
        (1, date(2024, 2, 1), 29),
        (2, date(2025, 1, 1), 31),
        (2, date(2025, 2, 1), 28),
        (3, date(2025, 1, 1), 31),
    ]


def test_payments_are_rounded_for_streaks_but_not_for_first_payment_default(make_book):
    book = make_book(
        [
            contract(contract_id, "2025-02-01", daily, tenor=30)
            for contract_id, daily in enumerate([1, 1, 1, None])
        ],
        [
            make_payment(0, "2025-03-31", 30.996),
            make_payment(1, "2025-03-31", -5),
            make_payment(2, "2025-02-28", 500),
        ],
    )
    march_streaks = run(book, "missed_streaks").filter("month = '2025-03-01'")
    assert sorted_rows(march_streaks, "contract_id", "missed_payment") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]
    assert sorted_rows(
        run(book, "fpd_flags"), "contract_id", "fpd_flag", "fpd_zero_flag"
    ) == [
        (0, True, False),
        (1, True, False),
        (2, True, True),
        (3, False, True),
    ]


def test_zero_amount_due_yields_null_collection_rate_and_zero_par_shares(make_book):
    book = make_book(
        [contract(1, daily=0, tenor=0)], [make_payment(1, "2025-01-31", 5)]
    )
    assert sorted_rows(
        run(book, "collection_rate_trend"), "total_paid", "collection_rate"
    ) == [(5, None)]
    assert sorted_rows(run(book, "par_trend"), "total_par", "current_pct") == [(0, 0)]


def test_no_payments_yields_zero_collection_rate_and_empty_par_trend(make_book):
    book = make_book([contract(1, "2025-07-01", tenor=0)])
    assert sorted_rows(run(book, "collection_rate_trend"), "collection_rate") == [(0,)]
    assert run(book, "par_trend").isEmpty()
    assert sorted_rows(
        run(book, "company_scorecard"),
        "repayment_rate",
        "at_risk_pct",
        "write_off_rate",
    ) == [(0, None, None)]


def test_null_company_contract_counts_in_portfolio_value_but_not_collection_rate(
    make_book,
):
    book = make_book([contract(1, "2025-08-01", tenor=0, company=None)])
    assert run(book, "collection_rate_trend").isEmpty()
    assert run(book, "portfolio_value").first().value == pytest.approx(
        31 * 1.15 ** (-1 / 12)
    )


def test_input_may_omit_optional_columns(make_book):
    book = make_book(
        [contract(1)],
        without=["product_family", "baseunit_productname", "contract_value_usd"],
    )
    assert sorted_rows(run(book, "contracts_cleaned"), "contract_value_usd") == [(0,)]
    assert run(book, "product_collection_rate").isEmpty()
    with pytest.raises(
        MissingColumnsError, match="product_family, baseunit_productname"
    ):
        cash.disbursements(book.contracts)


def test_dates_are_coerced_by_column_name_and_type(spark):
    schema = "Sale_DATE string, note string, update_id int, amount decimal(3,1)"
    raw_df = spark.createDataFrame(
        [("2025-01-02", "2025-01-02", 7, Decimal("1.5"))], schema
    )
    assert sorted_rows(cleaning.coerce_dates(raw_df)) == [
        (date(2025, 1, 2), "2025-01-02", 7, Decimal("1.5"))
    ]


def test_terms_history_skips_noop_updates_and_has_gap_after_cancellation(make_book):
    changes = [
        update(1, 1, "2025-02-01T08:00"),
        update(3, 1, "2025-03-01T08:00", tenor=200),
        update(2, 1, "2025-03-01T08:00", tenor=100),
        update(4, 1, "2025-03-01T09:00", cancelled=True),
        update(5, 1, "2025-04-01T08:00", tenor=200),
    ]
    history = (
        run(make_book([contract(1)], updates=changes), "contract_terms_history")
        .toArrow()
        .sort_by("version")
    )
    assert history["contract_tenor_days"].to_pylist() == [90, 200, 200]
    assert history["valid_from"].to_pylist() == [
        None,
        utc_timestamp("2025-03-01T08:00"),
        utc_timestamp("2025-04-01T08:00"),
    ]
    assert history["valid_to"].to_pylist() == [
        utc_timestamp("2025-03-01T08:00"),
        utc_timestamp("2025-03-01T09:00"),
        None,
    ]


def test_options_override_default_dates_rates_and_formats(make_book):
    book = make_book(
        [contract(1, "10/01/2026", tenor=400)], [make_payment(1, "31/01/2026", 10)]
    )
    options = {"as_of": date(2026, 1, 31), "date_formats": ("dd/MM/yyyy",)}
    assert sorted_rows(run(book, "arrears_aging", **options), "billed", "arrears") == [
        (22, 12)
    ]
    assert run(book, "collection_rate_trend", **options).count() == 12
    assert sorted_rows(
        run(book, "fpd_flags", fpd_cutoff_day=10, **options), "fpd_month"
    ) == [(date(2026, 2, 1),)]
    assert sorted_rows(
        run(book, "portfolio_value", discount_rate=0.0, projection_months=2, **options)
    ) == [("Estimated Portfolio Value (2-month discounted cash flow)", 28 + 31)]


def test_as_of_date_must_be_month_end():
    with pytest.raises(ValueError, match="last day of a month"):
        Options(as_of=date(2025, 7, 30))
