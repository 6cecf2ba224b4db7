"""Tests for report publishing, CSV ingestion, and the CLI."""

import csv
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tenorbook import LoanBook, Options, cli
from tenorbook.jobs.reports import REPORTS, build_reports
from tenorbook.plans.catalog import QUERIES, sql_definition
from tenorbook.plans.sql_fragments import parse_iso_date, to_utc
from tenorbook.schemas import CONTRACT_CSV, PAYMENT_CSV, MissingColumnsError
from tenorbook.sources.csv_files import CsvDelivery, read_lines, read_payments
from tenorbook.sources.sinks import write_dataset
from tests.books import contract, make_line_rows, make_payment
from tests.comparing import assert_same_table, sorted_rows, run_sql


def publish(book, output_dir: Path, query_name: str = "credit_reports_run"):
    return QUERIES[query_name](
        book.spark, book.data_dir, Options(output_dir=str(output_dir))
    )


def test_run_overwrites_each_report_with_complete_sorted_output(
    spark, make_book, awkward_dir, tmp_path
):
    publish(
        make_book(
            [contract(-7, tenor=400, company="Gone")],
            [make_payment(-7, "2025-01-31", 1)],
        ),
        tmp_path,
    )
    (tmp_path / "notes.txt").write_text("not a report")
    QUERIES["credit_reports_run"](spark, awkward_dir, Options(output_dir=str(tmp_path)))

    assert {path.name for path in tmp_path.iterdir()} == {*REPORTS, "notes.txt"}
    for name, report in REPORTS.items():
        stored = pq.read_table(tmp_path / name)
        assert_same_table(stored, run_sql(sql_definition(name), awkward_dir))
        if report.order:
            keys = stored.select(report.order)
            assert keys.equals(
                keys.sort_by([(key, "ascending") for key in report.order])
            )


def test_nothing_is_published_if_required_column_is_missing(make_book, tmp_path):
    with pytest.raises(MissingColumnsError, match="contract_tenor_days"):
        publish(make_book([contract(1)], without=["contract_tenor_days"]), tmp_path)
    assert not list(tmp_path.iterdir())


def test_nothing_is_published_if_input_is_corrupt(make_book, tmp_path):
    book = make_book([contract(1)], [make_payment(1, "2025-01-31", 1)])
    with open(Path(book.data_dir) / "loan_payments.parquet", "r+b") as parquet_file:
        # Corrupt the first data page but leave the footer readable.
        parquet_file.seek(4)
        parquet_file.write(b"\xff" * 40)
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        publish(book, tmp_path)
    assert not list(tmp_path.iterdir())


def test_csv_output_round_trips_exactly(spark, tmp_path):
    texts = [
        None,
        "",
        " outer ",
        "a,b",
        'TV 24"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "Zé ☀",
        "#1",
        "NA",
    ]
    df = spark.createDataFrame(
        [(text, 0.1 + i * 1e9) for i, text in enumerate(texts)], "text string, x double"
    )
    assert sorted_rows(write_dataset(df, str(tmp_path), "texts", "csv")) == sorted_rows(
        df
    )


def test_csv_numbers_avoid_scientific_notation(spark, tmp_path):
    df = spark.createDataFrame(
        [(1.2e7,), (-4e-4,), (123456789.01,), (2.5,)], "amount double"
    ).coalesce(1)
    write_dataset(df, str(tmp_path), "amounts", "csv")
    (part_file,) = (tmp_path / "amounts").glob("*.csv")
    assert part_file.read_text().split() == [
        "amount",
        "12000000.0",
        "-0.0004",
        "123456789.01",
        "2.5",
    ]


def test_only_payments_cleaned_rescans_source_files(spark, awkward_dir):
    book = LoanBook(spark, awkward_dir)
    reports = build_reports(book.contracts, book.payments)
    rescans = {
        (name, Path(path).name)
        for name in reports
        for path in reports[name].inputFiles()
        if awkward_dir in path
    }
    assert rescans == {("payments_cleaned", "loan_payments.parquet")}


def test_run_changes_match_diff_of_sql_definition_results(spark, awkward_dir, tmp_path):
    previous_dir = shutil.copytree(awkward_dir, tmp_path / "earlier-book")
    for table, condition in (
        (
            "loan_contracts",
            f"coalesce({parse_iso_date('registration_date')} < DATE '2025-07-01', true)",
        ),
        ("loan_payments", f"{to_utc('received_at')} < TIMESTAMP '2025-07-01'"),
    ):
        pq.write_table(
            run_sql(f"FROM {table} WHERE {condition}", awkward_dir),
            previous_dir / f"{table}.parquet",
        )

    def count_rows(name: str, data_dir, columns=None) -> Counter:
        table = run_sql(sql_definition(name), data_dir)
        rows = (
            row.values()
            for row in table.select(columns or table.column_names).to_pylist()
        )
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    expected = []
    for name, report in sorted(REPORTS.items()):
        old, new = (
            count_rows(name, data_dir, report.key)
            for data_dir in (previous_dir, awkward_dir)
        )
        unchanged = (
            count_rows(name, previous_dir) & count_rows(name, awkward_dir)
        ).total()
        expected.append(
            (
                name,
                (new - old).total(),
                (old - new).total(),
                (old & new).total() - unchanged,
                unchanged,
            )
        )
    assert (
        sorted_rows(
            QUERIES["report_run_changes"](
                spark, awkward_dir, Options(output_dir=str(tmp_path))
            )
        )
        == expected
    )
    (change,) = pq.read_table(tmp_path / "changes" / "portfolio_value").to_pylist()
    assert change["new"]["value"] > change["old"]["value"]


def test_quoted_newlines_are_preserved_across_file_splits(spark, tmp_path):
    notes = ["plain", "two\nlines", 'a "quote"\r\n\n, and more', "\n", "long\n" * 5000]
    records = [
        (f"{notes[i % 499 % 4 if i % 499 else 4]}{i}", "2025-01-31", 1)
        for i in range(2000)
    ]
    with open(tmp_path / "payments.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows([PAYMENT_CSV.required, *records])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    delivery = CsvDelivery(
        read_lines(session, str(tmp_path), multiline=True), PAYMENT_CSV
    )
    assert [
        row.contract_id for row in delivery.records().orderBy("line_id").collect()
    ] == [row[0] for row in records]


def test_unknown_columns_with_special_or_conflicting_names_are_exported(
    make_book, tmp_path
):
    header = "contract_id,pay_month,total_paid"
    files = {
        "a.csv": [
            f"{header},Company,company,a.`b,Due Date,",
            "K,2025-01-31,1, x ,NA,y,2025-02-01,z",
        ],
        "b.csv": [f"{header},month", "K,2025-01-31,1,soon"],
    }
    result = publish(
        make_book(payment_lines=make_line_rows(files)), tmp_path, "csv_extra_columns"
    )
    assert [
        (name, text, day and str(day))
        for name, text, day in sorted_rows(result, *result.columns[3:])
    ] == [
        ("Company", " x ", None),
        ("Due Date", None, "2025-02-01"),
        ("a.`b", "y", None),
        ("company", None, None),
        ("month", None, None),
    ]
    stored_columns = pq.read_table(tmp_path / "payments_cleaned").column_names
    assert stored_columns[-5:] == [
        "Company_",
        "Due Date",
        "a.`b",
        "company__",
        "month_",
    ]


def test_rejected_files_and_malformed_lines_are_quarantined_with_reason(
    make_book, tmp_path
):
    # Synthetic test data with intentionally malformed lines.
    files = {
        "good.csv": [
            "total_paid,contract_id,pay_month",
            "1.5,A,2025-01-31",
            "",
            '2,"B',
            "3,C",
            '"7,25",D,NA',
        ],
        "refused.csv": ["contract_id", "E"],
    }
    records = publish(
        make_book(payment_lines=make_line_rows(files)), tmp_path, "read_payments_csv"
    )
    assert sorted_rows(records, "contract_id", "total_paid") == [
        ("A", 1.5),
        ("D", None),
    ]
    quarantined = pq.read_table(tmp_path / "quarantine" / "payments").to_pylist()
    assert {line["line_text"]: line["reason"] for line in quarantined} == {
        '2,"B': "bad_quoting",
        "3,C": "wrong_field_count",
        "contract_id": "missing_columns: pay_month,total_paid",
        "E": "missing_columns: pay_month,total_paid",
    }


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    for name, contract_ids in (("a.csv", range(3000)), ("b.csv", range(3000, 5000))):
        body = "".join(
            f"{contract_id},2025-01-31,1\r\n" for contract_id in contract_ids
        )
        (tmp_path / name).write_text(
            f"contract_id,pay_month,total_paid\r\n{body}", encoding="utf-8-sig"
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    records = read_payments(session, str(tmp_path)).orderBy("line_id")
    assert [int(row.contract_id) for row in records.collect()] == list(range(5000))


def test_validation_writes_valid_and_invalid_rows_separately(make_book, tmp_path):
    valid_contract = contract(1, registration_month="2025-01-31")
    publish(
        make_book([valid_contract, {**valid_contract, "company": None}]),
        tmp_path,
        "contract_validation",
    )
    assert pq.read_table(tmp_path / "passed")["company"].to_pylist() == ["Alpha"]
    (invalid_row,) = pq.read_table(tmp_path / "quarantine").to_pylist()
    assert (invalid_row["baseunit_productname"], invalid_row["broken_rules"]) == (
        "H1",
        ["repeated_id", "null_company"],
    )


def test_date_coercion_writes_contracts_and_payments(make_book, tmp_path):
    publish(
        make_book([contract(1, "02/01/2025")], [make_payment(1, "31.01.2025", 1)]),
        tmp_path,
        "coerce_dates",
    )
    assert (
        str(pq.read_table(tmp_path / "loan_contracts")["registration_date"][0])
        == "2025-01-02"
    )
    assert (
        str(pq.read_table(tmp_path / "loan_payments")["pay_month"][0]) == "2025-01-31"
    )


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_lists_all_queries_one_per_line(self, capsys):
        cli.main(["list"])
        assert [
            line.split()[0] for line in capsys.readouterr().out.splitlines()
        ] == list(QUERIES)

    def test_publishes_reports_from_csv_files(self, tmp_path):
        contracts = tmp_path / "contracts.csv"
        payments = tmp_path / "payments.csv"
        output = tmp_path / "out"
        contracts.write_text(
            ",".join(CONTRACT_CSV.required) + "\nK1,01/04/2025,Alpha,FINANCED,20,1,10\n"
        )
        payments.write_text("contract_id,pay_month,total_paid\nK1,30/04/2025,15\n")
        format_args = [
            "--input-format",
            "csv",
            "--format",
            "csv",
            "--date-formats",
            "dd/MM/yyyy",
        ]
        cli.main(["reports", str(contracts), str(payments), str(output), *format_args])
        (part_file,) = (output / "repayment_rate_trend").glob("*.csv")
        assert list(csv.reader(part_file.read_text().splitlines())) == [
            ["company", "month", "repayment_rate"],
            ["Alpha", "2025-04-01", "50.0"],
        ]

    def test_preserves_unknown_columns_and_newlines_when_enabled(self, tmp_path):
        contracts = tmp_path / "contracts.csv"
        payments = tmp_path / "payments.csv"
        output = tmp_path / "out"
        contracts.write_text(
            ",".join(CONTRACT_CSV.required)
            + ',note\nK1,2025-04-01,Alpha,FINANCED,20,1,10,"a\nb"\n'
        )
        payments.write_text(
            "contract_id,pay_month,total_paid,Value.Date\nK1,2025-04-30,15,2025-05-02\n"
        )
        options = ["--input-format", "csv", "--multiline", "--keep-unknown-columns"]
        cli.main(["reports", str(contracts), str(payments), str(output), *options])
        assert pq.read_table(output / "contracts_cleaned")["note"].to_pylist() == [
            "a\nb"
        ]
        (payment,) = pq.read_table(output / "payments_cleaned").to_pylist()
        assert (payment["company"], str(payment["Value.Date"])) == (
            "Alpha",
            "2025-05-02",
        )

    def test_writes_query_result_using_given_options(self, make_book, tmp_path):
        book = make_book([contract(1, tenor=40)])
        options = ["--as-of", "2025-01-31", "--discount-rate", "0"]
        cli.main(
            [
                "query",
                "portfolio_value",
                book.data_dir,
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        assert pq.read_table(tmp_path / "portfolio_value")["value"].to_pylist() == [28]

    def test_reports_missing_column_name(self, make_book, capsys):
        with pytest.raises(SystemExit, match="1"):
            cli.main(
                ["query", "portfolio_value", make_book(without=["company"]).data_dir]
            )
        assert "lacks required columns: company" in capsys.readouterr().err
