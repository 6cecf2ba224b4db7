"""Test reading Parquet inputs whose files have different schemas."""

import pytest
from pyspark.errors import StreamingQueryException

from tenorbook import LoanBook, Options
from tenorbook.operators.cleaning import clean_payments
from tenorbook.plans.catalog import QUERIES
from tenorbook.schemas import (
    CONTRACT_UPDATES,
    CONTRACTS,
    PAYMENTS,
    SCENARIOS,
    MissingColumnsError,
)
from tenorbook.sources.tables import read_table
from tenorbook.streaming.totals import LiveMonthlyActuals
from tests.books import contract, make_payment, update, write_table
from tests.comparing import sorted_rows


@pytest.fixture
def book_dir(tmp_path):
    directory = tmp_path / "book"
    write_table(
        directory / "loan_contracts.parquet" / "b.parquet",
        CONTRACTS,
        [contract(1, line_no=1, country="Kenya")],
    )
    write_table(
        directory / "loan_payments.parquet" / "b.parquet",
        PAYMENTS,
        [make_payment(1, "2025-01-31", None)],
    )
    return directory


def write_payments_without_amounts(book_dir, file_name: str) -> None:
    write_table(
        book_dir / "loan_payments.parquet" / file_name,
        PAYMENTS,
        [make_payment(1, None, 1)],
        without=["total_paid"],
    )


@pytest.mark.parametrize("name", ["credit_reports_run", "stream_collection_rate"])
@pytest.mark.parametrize("file_name", ["a.parquet", "c.parquet"])
def test_missing_required_column_fails_before_any_write(
    spark, book_dir, tmp_path, name, file_name
):
    write_payments_without_amounts(book_dir, file_name)
    with pytest.raises(
        MissingColumnsError, match=f"/{file_name} lacks required columns: total_paid"
    ):
        QUERIES[name](spark, str(book_dir), Options(output_dir=str(tmp_path / "out")))
    assert not (tmp_path / "out").exists()


def test_late_arriving_file_missing_required_column_fails_micro_batch(
    spark, book_dir, tmp_path
):
    book = LoanBook(spark, str(book_dir))
    stream = clean_payments(book.stream(PAYMENTS))
    write_payments_without_amounts(book_dir, "late.parquet")
    with pytest.raises(
        StreamingQueryException, match="late.parquet lacks required columns: total_paid"
    ):
        LiveMonthlyActuals(spark, str(tmp_path / "out"), book.contracts).catch_up(
            stream
        )
    assert not list(tmp_path.glob("out/*/changes/*/_SUCCESS"))


@pytest.mark.parametrize("layout", [CONTRACT_UPDATES, SCENARIOS])
def test_distinguishes_missing_from_null_columns_for_all_types(spark, tmp_path, layout):
    write_table(tmp_path / "nulls.parquet", layout, [{}])
    write_table(
        tmp_path / "values.parquet",
        layout,
        [update(1, 1, "2025-01-01", cancelled=True)],
    )
    assert read_table(spark, str(tmp_path), layout).count() == 2
    write_table(
        tmp_path / "bare.parquet", layout, [{}], without=list(layout.required[1:])
    )
    with pytest.raises(
        MissingColumnsError,
        match=f"bare.parquet lacks .*: {', '.join(layout.required[1:])}$",
    ):
        read_table(spark, str(tmp_path), layout)


def test_missing_optional_column_does_not_affect_rows_from_other_files(spark, book_dir):
    missing_columns = ["contract_value_usd", "country"]
    write_table(
        book_dir / "loan_contracts.parquet" / "a.parquet",
        CONTRACTS,
        [contract(2, line_no=2)],
        missing_columns,
    )
    cleaned_df = QUERIES["contracts_cleaned"](spark, str(book_dir))
    assert sorted_rows(cleaned_df, "contract_id", *missing_columns) == [
        (1, 100, "Kenya"),
        (2, 0, None),
    ]
