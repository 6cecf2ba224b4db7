"""End-to-end tests of every core analysis on a seven-contract CSV loan book, using hand-calculated expected values."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.operators import (
    benchmarks,
    cash,
    cleaning,
    cohorts,
    collection,
    delinquency,
    first_payment,
    ledger,
    valuation,
    write_offs,
)
from tenorbook.sources.csv_files import read_contracts, read_payments
from tenorbook.workspace import materialize
from tests.comparing import sorted_rows

# Synthetic test data, with an intentional duplicate ID and unparseable dates.
CONTRACTS_CSV = """\
contractid,registration_date,company,contract_type,product_family,baseunit_productname,\
down_payment_usd,daily_payment_amount_usd,contract_tenor_days
1,2025-01-01,ALPHA,FINANCED,HOME,H1,20,1.00,180
2,2025-01-31,ALPHA,FINANCED,HOME,H1,,0.50,240
2,2025-02-10,BETA,FINANCED,PHONE,P1,40,9.00,30
3,2025-03-05,BETA,FINANCED,PHONE,P1,40,2.00,90
4,2025-03-06,BETA,FINANCED,PHONE,P1,40,2.00,30
5,2025-03-10,BETA,CASH,LAMP,L1,150,0,0
6,not-a-date,ALPHA,FINANCED,HOME,H1,20,1.00,90
7,2025-10-15,BETA,FINANCED,PHONE,P1,40,1.00,60
"""

PAYMENTS_CSV = """\
contract_id,pay_month,total_paid
1,2025-01-31,31
1,2025-02-28,10
1,2025-02-28,18
1,2025-03-31,15
1,2025-05-31,31
1,2025-06-30,30
1,2025-07-31,46
2,2025-02-28,14
3,2025-04-30,30
3,2025-05-31,
3,not-a-date,5
4,2025-03-31,130
6,2025-02-28,7
99,2025-07-31,9
"""


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("example")
    (input_dir / "contracts.csv").write_text(CONTRACTS_CSV)
    (input_dir / "payments.csv").write_text(PAYMENTS_CSV)
    raw_df = read_contracts(spark, str(input_dir / "contracts.csv"))
    contracts = materialize(
        cleaning.with_contract_calendar(cleaning.clean_contracts(raw_df, "line_id")),
        "contracts",
    )
    payments = materialize(
        cleaning.clean_payments(read_payments(spark, str(input_dir / "payments.csv"))),
        "payments",
    )
    accounts = materialize(
        ledger.join_payment_history(contracts, ledger.build_payment_history(payments)),
        "accounts",
    )
    ledger_df = ledger.build_account_ledger(accounts)
    return SimpleNamespace(
        contracts=contracts,
        payments=payments,
        accounts=accounts,
        ledger=ledger_df,
        on_book=ledger.filter_on_book(ledger_df),
        streaks=delinquency.missed_streaks(ledger_df),
    )


def values_by_key(df, key_col: str, value_col: str, order_col: str = "month") -> dict:
    """Return a mapping from each key to its `value_col` values, sorted by `order_col`."""
    grouped_values = {}
    for key, _, value in sorted_rows(
        cast_decimals_to_double(df), key_col, order_col, value_col
    ):
        grouped_values.setdefault(key, []).append(value)
    return grouped_values


def test_lifetime_payments_include_undated_payments_and_down_payment(book):
    totals = sorted_rows(
        cleaning.with_lifetime_payments(book.contracts, book.payments),
        "contract_id",
        "total_paid",
        "cumulative_paid",
    )
    assert [row[1:] for row in totals] == [
        (181, 201),
        (14, 14),
        (35, 75),
        (130, 170),
        (0, 150),
        (7, 27),
        (0, 40),
    ]


def test_unmatched_payment_is_kept_with_null_company(book):
    enriched = sorted_rows(
        cleaning.enrich_payments(book.payments, book.contracts),
        "company",
        "contract_id",
        "month",
    )
    assert len(enriched) == 14
    assert enriched[0] == (None, "99", date(2025, 7, 1))


def test_schedule_ledger_and_on_book_row_counts(book):
    tables = (ledger.expected_schedule(book.contracts), book.ledger, book.on_book)
    assert [table.count() for table in tables] == [25, 24, 20]


def test_missed_streaks_reset_on_fully_paid_month_and_ignore_prepayment(book):
    assert values_by_key(book.streaks, "contract_id", "consec_missed") == {
        "1": [0, 0, 1, 2, 0, 0],
        "2": [1, 0, 1, 2, 3, 4, 5, 6, 7],
        "3": [1, 2, 3, 4],
        "4": [0, 1],
        "7": [1, 2, 3],
    }


def test_months_on_book_can_have_duplicates_and_gaps(book):
    assert values_by_key(book.on_book, "contract_id", "months_on_book") == {
        "1": [0, 1, 1, 3, 4, 5],
        "2": [0, 0, 2, 3, 4, 5, 6, 7],
        "3": [0, 1, 2],
        "4": [0],
        "7": [0, 1],
    }


def test_collection_and_repayment_rates(book):
    trend = collection.repayment_rate(collection.collection_rate(book.ledger))
    assert values_by_key(trend, "company", "collection_rate") == {
        "ALPHA": [66.67, 100, 32.26, 0, 66.67, 66.67, 0, 0, 0],
        "BETA": [104.84, 25, 0, 0, 0, 0, 0],
    }
    assert values_by_key(trend, "company", "repayment_rate") == {
        "ALPHA": [66.67, 82.49, 65.19, 48.89, 52.54, 54.88, 51.92, 49.26, 46.93],
        "BETA": [104.84, 65.57, 52.29, 43.72, 40.3, 37.47, 34.93],
    }


def test_collection_rate_supports_custom_or_empty_grouping_columns(book):
    march_df = book.ledger.filter(col("month") == date(2025, 3, 1))
    by_family = collection.collection_rate(march_df, by=["product_family"])
    assert values_by_key(by_family, "product_family", "collection_rate") == {
        "HOME": [32.26],
        "PHONE": [104.84],
    }
    assert sorted_rows(
        cast_decimals_to_double(collection.collection_rate(march_df, by=[])),
        "collection_rate",
    ) == [(85.04,)]


def test_portfolio_at_risk_ends_at_latest_payment_month(book):
    trend = delinquency.par_trend(delinquency.par_buckets(book.streaks), book.payments)
    amounts = sorted_rows(
        trend, "company", "month", "current", "par30", "par60", "par90", "par120"
    )
    assert [row[2:] for row in amounts] == [
        (31, 15.5, 0, 0, 0),
        (42, 0, 0, 0, 0),
        (0, 46.5, 0, 0, 0),
        (0, 0, 45, 0, 0),
        (31, 0, 0, 15.5, 0),
        (30, 0, 0, 0, 15),
        (0, 0, 0, 0, 15.5),
        (62, 62, 0, 0, 0),
        (0, 60, 60, 0, 0),
        (0, 0, 0, 62, 0),
        (0, 0, 0, 0, 60),
    ]


def test_write_off_rate(book):
    rates = values_by_key(
        write_offs.write_off_rate(book.streaks, book.payments),
        "company",
        "write_off_rate",
    )
    assert rates == {"ALPHA": [0, 0, 0, 0, 0, 0, 100], "BETA": [0, 0, 0, 0]}


def test_company_benchmark(book):
    trend = collection.collection_rate(book.ledger)
    benchmark_df = benchmarks.company_benchmark(
        trend, ["collection_rate"], "ALPHA", "BETA"
    )
    assert values_by_key(benchmark_df, "metric", "difference")["collection_rate"][
        :4
    ] == [None, None, -72.58, -25]


def test_vintage_analysis(book):
    vintages = cast_decimals_to_double(cohorts.vintage_analysis(book.on_book))
    rates = [
        row[-1]
        for row in sorted_rows(
            vintages, "company", "vintage", "months_on_book", "collection_rate"
        )
    ]
    assert rates == [74.38, 72.88, 0, 0, 67.39, 65.93, 0, 0, 25, 0, 0, 0, 0]


def test_first_payment_default(book):
    trend = first_payment.fpd_rate_trend(first_payment.fpd_flags(book.accounts))
    assert sorted_rows(
        trend,
        "company",
        "reg_month",
        "fpd_month",
        "contracts",
        "fpd_count",
        "fpd_zero_count",
    ) == [
        ("ALPHA", date(2025, 1, 1), date(2025, 2, 1), 1, 0, 0),
        ("ALPHA", date(2025, 1, 1), date(2025, 3, 1), 1, 1, 1),
        ("BETA", date(2025, 3, 1), date(2025, 4, 1), 1, 1, 0),
        ("BETA", date(2025, 10, 1), date(2025, 12, 1), 1, 1, 1),
    ]


def test_cash_flow_has_no_outflow_without_contract_value(book):
    cash_flows = cash.cash_flow(
        cash.disbursements(book.contracts), cash.inflows(book.on_book)
    )
    assert values_by_key(
        cash_flows, "baseunit_productname", "cumulative_net_cash_flow"
    ) == {
        "H1": [31, 73, 88, 88, 119, 149, 149, 149, 149],
        "L1": [0],
        "P1": [0, 30, 30, 30, 30, 30, 30],
    }
    assert collection.product_performance(book.on_book).count() == 14


@pytest.mark.parametrize(
    ("settings", "value"),
    [
        ({}, 88.53),
        ({"calendar_start": date(2025, 8, 1)}, 87.86),
        ({"annual_rate": 0.0}, 91.5),
    ],
)
def test_portfolio_value(book, settings, value):
    monthly = valuation.monthly_projection(
        valuation.cashflow_projection(book.contracts)
    )
    assert [(month.month, amount) for month, amount in sorted_rows(monthly)] == [
        (8, 15.5),
        (9, 15),
        (11, 30),
        (12, 31),
    ]
    valuation_df = valuation.portfolio_value(
        valuation.discounted_cashflow(monthly, **settings)
    )
    assert valuation_df.first().value == pytest.approx(value, abs=0.005)
