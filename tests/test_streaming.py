"""Tests for the streaming jobs with out-of-order input files and a mid-batch failure."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenorbook import Options
from tenorbook.operators.cleaning import clean_payments
from tenorbook.plans.catalog import QUERIES, sql_definition
from tenorbook.schemas import CONTRACTS, PAYMENTS
from tenorbook.sources.store import BatchLog
from tenorbook.sources.tables import stream_table
from tenorbook.streaming.credit import LiveDelinquency
from tests.books import contract, make_payment, write_book, write_table
from tests.comparing import assert_same_table, sorted_rows, run_sql

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
NUM_DELIVERIES = 3


def deliver(source: Path, target_dir: Path, part: int) -> None:
    """Write one random split of the source table to the target directory as a new Parquet file."""
    table = pq.read_table(source)
    row_indices = np.random.default_rng(0).permutation(table.num_rows)[
        part::NUM_DELIVERIES
    ]
    (target_dir / source.name).mkdir(exist_ok=True)
    pq.write_table(
        table.take(row_indices), target_dir / source.name / f"part-{part}.parquet"
    )


@pytest.fixture(scope="module")
def final_tables(spark, awkward_dir, tmp_path_factory):
    """Return a future of each job's result after three deliveries, with a crash after the second's first write."""
    original_write = BatchLog.write
    failing_dirs = set()

    def write_then_crash(log, df, batch_id):
        original_write(log, df, batch_id)
        if any(log.path.startswith(output_dir) for output_dir in set(failing_dirs)):
            raise RuntimeError("simulated crash")

    def run_job(name: str, input_dir: Path, options: Options):
        streamed_tables = ["loan_payments.parquet"]
        if name == "stream_fpd_watch":
            streamed_tables.append("loan_contracts.parquet")
        else:
            shutil.copy(Path(awkward_dir) / "loan_contracts.parquet", input_dir)
        for part in range(NUM_DELIVERIES):
            for table in streamed_tables:
                deliver(Path(awkward_dir) / table, input_dir, part)
            if part == 1:
                failing_dirs.add(options.output_dir)
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    QUERIES[name](spark, str(input_dir), options)
                failing_dirs.remove(options.output_dir)
            result = QUERIES[name](spark, str(input_dir), options)
        return result.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(BatchLog, "write", write_then_crash)
        dirs = {
            name: (tmp_path_factory.mktemp("feed"), tmp_path_factory.mktemp(name))
            for name in STREAMING_QUERIES
        }
        return {
            name: pool.submit(
                run_job, name, input_dir, Options(output_dir=str(output_dir))
            )
            for name, (input_dir, output_dir) in dirs.items()
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_resumed_job_matches_batch_result(final_tables, awkward_dir, name):
    assert_same_table(
        final_tables[name].result(), run_sql(sql_definition(name), awkward_dir)
    )


def test_running_job_updates_missed_streaks_on_payments_and_reversals(
    spark, make_book, tmp_path
):
    job = LiveDelinquency(
        spark, str(tmp_path / "job"), make_book([contract(1, "2025-06-01")]).contracts
    )
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    query = job.start(
        clean_payments(stream_table(spark, str(input_dir), PAYMENTS)),
        every="100 milliseconds",
    )
    streaks = []
    try:
        for file_index, amount in enumerate([30, -1]):
            # Spark ignores file names with a leading underscore, so it never reads a partially written file.
            write_table(
                input_dir / "_arriving",
                PAYMENTS,
                [make_payment(1, "2025-06-30", amount)],
            )
            (input_dir / "_arriving").rename(input_dir / f"{file_index}.parquet")
            while (
                sum(progress.numInputRows > 0 for progress in query.recentProgress)
                <= file_index
            ):
                query.processAllAvailable()
            streaks += sorted_rows(job.read(), "consec_missed")
    finally:
        query.stop()
    assert streaks == [(1,), (2,)]


def test_job_raises_when_tables_exist_without_checkpoint(spark, awkward_dir, tmp_path):
    (tmp_path / "accounts").mkdir()
    with pytest.raises(RuntimeError, match="no checkpoint"):
        QUERIES["stream_delinquency_state"](
            spark, awkward_dir, Options(output_dir=str(tmp_path))
        )


@pytest.mark.parametrize(
    "name", ["stream_collection_rate", "stream_delinquency_state", "stream_fpd_watch"]
)
def test_job_resumed_with_different_reporting_date_matches_fresh_run(
    spark, awkward_dir, tmp_path, name
):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    shutil.copy(Path(awkward_dir) / "loan_contracts.parquet", input_dir)
    # Advance a month with no new files, cross the year end with new files, then return to a date with a stale report.
    reporting_dates = [
        date(2024, 11, 30),
        date(2024, 12, 31),
        date(2025, 1, 31),
        date(2024, 12, 31),
    ]
    for step, as_of in enumerate(reporting_dates):
        if step % 2 == 0:
            deliver(Path(awkward_dir) / "loan_payments.parquet", input_dir, step)
        resumed_df = QUERIES[name](
            spark,
            str(input_dir),
            Options(as_of=as_of, output_dir=str(tmp_path / "job")),
        )
        if step:
            assert_same_table(
                resumed_df, QUERIES[name](spark, str(input_dir), Options(as_of=as_of))
            )


@pytest.mark.parametrize("name", ["stream_collection_rate", "stream_delinquency_state"])
def test_job_resumed_with_updated_contracts_includes_earlier_payments(
    spark, tmp_path, name
):
    old_contracts = [contract(1), contract(2)]
    new_contracts = [contract(1, daily=0.5), contract(3, company="Beta")]
    deliveries = [
        (
            old_contracts,
            [
                make_payment(1, "2025-01-31", 20),
                make_payment(2, "2025-01-31", 31),
                make_payment(3, "2025-01-31", 30),
            ],
        ),
        (
            new_contracts,
            [
                make_payment(3, "2025-01-31", 1),
                make_payment(2, "2025-02-28", 28),
                make_payment(None, "2025-02-28", 9),
            ],
        ),
    ]
    input_dir = tmp_path / "feed"
    options = Options(output_dir=str(tmp_path / "job"))
    for file_index, (contracts, payments) in enumerate(deliveries):
        numbered_contracts = [
            {**row, "line_no": line_no} for line_no, row in enumerate(contracts)
        ]
        write_table(input_dir / "loan_contracts.parquet", CONTRACTS, numbered_contracts)
        write_table(
            input_dir / "loan_payments.parquet" / f"{file_index}.parquet",
            PAYMENTS,
            payments,
        )
        resumed_df = QUERIES[name](spark, str(input_dir), options)
    batch_dir = write_book(
        tmp_path / "whole",
        new_contracts,
        [row for _, payments in deliveries for row in payments],
    )
    assert_same_table(resumed_df, run_sql(sql_definition(name), batch_dir))
