"""Tests for incremental table upserts and recovery after an interrupted job."""

from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tenorbook import Options
from tenorbook.jobs.contract_master import ContractMaster
from tenorbook.plans.catalog import QUERIES
from tenorbook.schemas import CONTRACTS, PAYMENTS
from tenorbook.sources.store import KeyedTable
from tenorbook.workspace import materialize, get_shared_folder
from tests.books import contract, make_payment, update, write_table
from tests.comparing import physical_plan, sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key int, value string"
    ).coalesce(1)


def test_read_returns_latest_value_per_key_across_snapshots(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    for batch_id in range(5):
        table.upsert(
            pairs((batch_id % 3, f"v{batch_id}"), (None, f"v{batch_id}")), batch_id
        )

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert sorted_rows(reopened.read()) == [
        (None, "v4"),
        (0, "v3"),
        (1, "v4"),
        (2, "v2"),
    ]
    assert sorted_rows(reopened.read(before=2)) == [(None, "v1"), (0, "v0"), (1, "v1")]
    assert sorted_rows(reopened.read(matching=pairs((2, "")).select("key"))) == [
        (2, "v2")
    ]
    assert (
        max(
            Counter(
                path.split("/")[-2] for path in reopened.read().inputFiles()
            ).values()
        )
        == 2
    )


def test_single_key_read_and_compaction_touch_only_one_bucket(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3, buckets=20)
    table.upsert(spark.range(20_000).selectExpr("int(id) AS key", "'old' AS value"), 0)
    for batch_id in (1, 2):
        table.upsert(pairs((7, f"v{batch_id}")), batch_id)

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    result = reopened.read(matching=pairs((7, "")).select("key"))
    assert sorted_rows(result) == [(7, "v2")]
    assert spark.read.parquet(*result.inputFiles()).count() < 1200
    assert len(list(tmp_path.glob("snapshots/*/bucket=*"))) == 1
    assert reopened.read().count() == 20_000


def test_upsert_skips_replayed_batch_and_overwrites_partial_batch(
    spark, pairs, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs((1, "first")), 0)
    table.upsert(pairs((1, "again")), 0)
    uncommitted_dir = tmp_path / "changes" / "batch=1" / "bucket=0"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(pairs((9, "half")).toArrow(), uncommitted_dir / "part-0.parquet")
    assert sorted_rows(table.read()) == [(1, "first")]

    table.upsert(pairs((2, "whole")), 1)
    assert sorted_rows(table.read()) == [(1, "first"), (2, "whole")]


def test_read_deduplicates_versions_without_map_side_aggregation(
    spark, pairs, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id in range(2):
        table.upsert(pairs((1, f"v{batch_id}")), batch_id)
    _, before_shuffle = physical_plan(table.read()).split("Exchange")
    assert "Aggregate" not in before_shuffle


def test_read_prefilters_table_when_keys_exceed_broadcast_limit(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr("tenorbook.sources.store.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tenorbook.operators.skew._SIEVE_WORDS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.range(1000).selectExpr("int(id) AS key", "'old' AS value"), 0)
    table.upsert(pairs((0, "new"), (1, "new"), (None, "new")), 1)
    result = table.read(matching=spark.range(0, 1000, 10).toDF("key"))
    assert "bit_or" in physical_plan(result)
    assert sorted_rows(result) == [
        (0, "new"),
        *((key, "old") for key in range(10, 1000, 10)),
    ]


def test_stale_updates_do_not_overwrite_newer_values_or_restore_cancelled_contracts(
    spark, make_book, tmp_path
):
    book = make_book(
        [contract(1), contract(2), contract(3)],
        updates=[
            update(10, 1, "2025-03-01T00:00", tenor=300),
            update(11, 2, "2025-03-01T00:00", cancelled=True),
            update(20, 1, "2025-02-01T00:00", tenor=200),
            update(21, 2, "2025-02-01T00:00", tenor=200),
            update(22, 4, "2025-02-01T00:00", tenor=None),
        ],
    )
    newer_updates = book.updates.filter("update_id < 20")
    older_updates = book.updates.filter("update_id >= 20")
    for batch in (newer_updates, older_updates, older_updates):
        master = ContractMaster(spark, str(tmp_path))
        master.load(book.contracts)
        master.merge(batch)
    assert sorted_rows(
        master.read(), "contract_id", "contract_tenor_days", "last_update_id"
    ) == [
        (1, 300, 10),
        (3, 90, None),
        (4, None, 22),
    ]


class TestStoredLedger:
    @pytest.fixture(autouse=True)
    def book(self, spark, tmp_path):
        self.spark, self.data, self.output = (
            spark,
            tmp_path / "book",
            tmp_path / "ledger",
        )
        contracts = [contract(1, tenor=60, line_no=1), contract(2, tenor=0, line_no=2)]
        write_table(self.data / "loan_contracts.parquet", CONTRACTS, contracts)
        payments = [
            make_payment(1, "2025-01-31", 30.992, "2025-05-31T23:59"),
            make_payment(1, "2025-01-31", 0.004, "2025-06-01"),
        ]
        self.deliver("first", *payments)

    def deliver(self, name: str, *payments: dict) -> None:
        write_table(
            self.data / "loan_payments.parquet" / f"{name}.parquet", PAYMENTS, payments
        )

    def refresh(self):
        return QUERIES["ledger_incremental_refresh"](
            self.spark, str(self.data), Options(output_dir=str(self.output))
        )

    def assert_refresh_equals_rebuild(self) -> None:
        columns = ("contract_id", "month", "total_paid")
        assert sorted_rows(self.refresh(), *columns) == sorted_rows(
            QUERIES["financed_ledger"](self.spark, str(self.data)), *columns
        )

    def test_refresh_restates_streaks_once_and_writes_only_changed_contracts(self):
        self.refresh()
        rows = sorted_rows(
            self.refresh(),
            "contract_id",
            "month",
            "total_paid",
            "consec_missed",
            "restated",
        )
        assert [row[2:] for row in rows] == [
            (31, 0, True),
            (0, 1, True),
            (0, 2, True),
            (0, 1, False),
        ]
        _, refresh_batch_dir = sorted((self.output / "changes").iterdir())
        assert set(pq.read_table(refresh_batch_dir)["contract_id"].to_pylist()) == {1}

    def test_late_file_with_older_and_equal_timestamps_is_merged_exactly_once_after_crash(
        self, monkeypatch
    ):
        self.refresh()
        timestamps = ("2025-01-01", "2025-06-01", "2025-07-01")
        self.deliver(
            "second",
            *(
                make_payment(1, "2025-02-28", 2**i, ts)
                for i, ts in enumerate(timestamps)
            ),
        )
        original_upsert = KeyedTable.upsert
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                KeyedTable, "upsert", lambda *args: (original_upsert(*args), 1 / 0)
            )
            self.refresh()
        self.deliver("third", make_payment(2, "2025-01-31", 5, "2024-12-01"))
        self.assert_refresh_equals_rebuild()

    def test_redelivered_file_replaces_previous_contents(self):
        self.refresh()
        self.deliver("first", make_payment(2, "2025-01-31", 5, "2025-01-01"))
        self.assert_refresh_equals_rebuild()
        self.assert_refresh_equals_rebuild()

    def test_inserted_updated_and_deleted_contracts_are_restated_with_prior_payments(
        self,
    ):
        self.deliver("early", make_payment(3, "2025-01-31", 31, "2025-01-01"))
        self.refresh()
        contracts = [
            contract(1, daily=0.5, tenor=31, line_no=1),
            contract(3, tenor=0, line_no=3),
        ]
        write_table(self.data / "loan_contracts.parquet", CONTRACTS, contracts)
        self.refresh()
        self.deliver(
            "late",
            make_payment(1, "2025-02-28", 1),
            make_payment(1, "2025-03-31", 2),
            make_payment(2, "2025-01-31", 4),
        )
        assert sorted_rows(
            self.refresh(),
            "contract_id",
            "expected_payment",
            "total_paid",
            "consec_missed",
            "restated",
        ) == [
            (1, 14, 1, 1, True),
            (1, 15.5, 31, 0, True),
            (3, 31, 31, 0, True),
        ]


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    (file_path,) = materialize(pairs((1, "a")), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=spark_context
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
