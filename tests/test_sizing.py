"""Tests that task count, not task size, scales with input. A tiny INPUT_BYTES_PER_TASK simulates a large loan book."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tenorbook import LoanBook, Options
from tenorbook.operators import sizing, skew
from tenorbook.operators.amendments import (
    build_change_log,
    amended_ledger,
    repartition_updates,
)
from tenorbook.operators.cleaning import clean_contracts
from tenorbook.operators.skew import preaggregate_hot_keys
from tenorbook.plans.catalog import QUERIES, sql_definition
from tests.comparing import assert_same_table, physical_plan, run_sql

TASKS = 7

# Pre-aggregating hot and null keys yields few rows, so it uses the session's shuffle partition count.
HOT_PAYMENT_TASKS = 4

LEDGER_SORTING_QUERIES = [
    "instalment_settlement",
    "balance_weighted_par",
    "missed_streaks",
    "loan_tape",
    "company_scorecard",
    "reschedule_outcomes",
    "delinquency_episodes",
]


@pytest.fixture
def large_dir(awkward_dir, monkeypatch) -> str:
    size_bytes = (Path(awkward_dir) / "loan_payments.parquet").stat().st_size
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_TASK", size_bytes // TASKS + 1)
    return awkward_dir


@pytest.fixture
def unpaid_dir(awkward_dir, tmp_path, monkeypatch) -> str:
    """Return a data directory with very few payments and a contracts table that counts as large."""
    data_dir = shutil.copytree(awkward_dir, tmp_path / "unpaid")
    pq.write_table(
        pq.read_table(data_dir / "loan_payments.parquet").slice(0, 50),
        data_dir / "loan_payments.parquet",
    )
    monkeypatch.setattr(
        sizing,
        "INPUT_BYTES_PER_TASK",
        (data_dir / "loan_contracts.parquet").stat().st_size // TASKS + 1,
    )
    return str(data_dir)


def fixed_task_counts(plan: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"\(contract_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def contract_shuffle_task_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle on contract ID, whether set explicitly or chosen by Spark."""
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(contract_?id#.*, (\d+)\), [A-Z_]+", plan
        )
    ]


def test_task_count_estimate_is_none_for_small_or_unknown_size_inputs(
    spark, awkward_dir
):
    assert (
        sizing.estimate_task_count(
            spark.read.parquet(f"{awkward_dir}/loan_payments.parquet")
        )
        is None
    )
    assert (
        sizing.estimate_task_count(spark.createDataFrame([(1,)], "contract_id long"))
        is None
    )


def test_only_hot_and_null_keys_are_preaggregated(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS contract_id"
    facts = spark.range(30_000).selectExpr(key_expr, "id % 2 AS month", "id AS paid")
    preaggregated = preaggregate_hot_keys(
        facts, "contract_id", ["paid"], hot_rows=2_000
    )
    assert preaggregated.count() == 10_000 + 2 + 2
    assert_same_table(
        *(
            df.groupBy("contract_id", "month").sum("paid")
            for df in (preaggregated, facts)
        )
    )


@pytest.mark.parametrize("name", LEDGER_SORTING_QUERIES)
def test_ledger_sort_partitions_scale_with_payments_size(spark, large_dir, name):
    result = QUERIES[name](spark, large_dir)
    assert fixed_task_counts(physical_plan(result)) == [TASKS]
    assert_same_table(result, run_sql(sql_definition(name), large_dir))


def test_loan_record_partitions_scale_with_payments_size(spark, large_dir):
    provisions = QUERIES["expected_credit_loss"](spark, large_dir)
    assert sum("loan-records" in path for path in provisions.inputFiles()) == TASKS


def test_report_aggregation_and_sort_partitions_scale_with_input_size(
    spark, large_dir, monkeypatch, tmp_path
):
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or get_writer(df)),
    )
    result = QUERIES["credit_reports_run"](
        spark, large_dir, Options(output_dir=str(tmp_path))
    )
    assert fixed_task_counts(plans[0]) == [TASKS]
    assert max(fixed_task_counts(plans[1]), default=0) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_table(result, run_sql(sql_definition("credit_reports_run"), large_dir))
    assert len(list(tmp_path.glob("payments_cleaned/*.parquet"))) >= TASKS
    keys = pq.read_table(
        tmp_path / "payments_cleaned", columns=["contract_id", "pay_month"]
    )
    assert keys.equals(keys.sort_by([(key, "ascending") for key in keys.column_names]))


def test_expected_credit_loss_contract_shuffles_scale_with_input_size(
    spark, large_dir, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or get_writer(df)),
    )
    provisions = QUERIES["expected_credit_loss"](spark, large_dir)
    assert sorted(contract_shuffle_task_counts(plans[0])) == [
        HOT_PAYMENT_TASKS,
        TASKS,
        TASKS,
    ]
    assert contract_shuffle_task_counts(physical_plan(provisions)) == [TASKS]
    monkeypatch.undo()
    assert_same_table(provisions, QUERIES["expected_credit_loss"](spark, large_dir))


@pytest.mark.parametrize(
    ("key", "whole_rows"), [("contractid", False), ("contract_id", True)]
)
def test_hot_contract_keys_are_deduplicated_before_repartitioning(
    spark, monkeypatch, key, whole_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2_000)
    shuffled = []
    monkeypatch.setattr(
        skew,
        "spread",
        lambda df, by, tasks: shuffled.append(df) or sizing.spread(df, by, tasks=tasks),
    )
    key_expr = f"CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id DIV 6 END AS {key}"
    raw_df = spark.range(30_000).selectExpr(
        "-id AS line_no", key_expr, "nullif(id % 7, 2) AS down_payment_usd"
    )
    assert_same_table(
        clean_contracts(raw_df, whole_rows=whole_rows, tasks=TASKS),
        clean_contracts(raw_df),
    )
    assert [df.count() for df in shuffled] == [10_000 + 1]


def test_month_end_balance_partitions_scale_with_contracts_size(spark, unpaid_dir):
    result = QUERIES["balance_weighted_par"](spark, unpaid_dir)
    contract_tasks, history_tasks, *_ = contract_shuffle_task_counts(
        physical_plan(result)
    )
    assert (contract_tasks, history_tasks) == (TASKS, TASKS)
    assert_same_table(
        result, run_sql(sql_definition("balance_weighted_par"), unpaid_dir)
    )


@pytest.mark.parametrize(
    "name", ["missed_streaks", "loan_tape", "delinquency_episodes"]
)
def test_contracts_are_copartitioned_with_ledger_in_one_shuffle(spark, large_dir, name):
    plan = physical_plan(QUERIES[name](spark, large_dir))
    assert contract_shuffle_task_counts(plan) == [TASKS, TASKS, HOT_PAYMENT_TASKS]


def test_scorecard_valuation_partitions_scale_with_contracts_size(spark, unpaid_dir):
    result = QUERIES["company_scorecard"](spark, unpaid_dir)
    ledger_tasks, *_, valuation_tasks = contract_shuffle_task_counts(
        physical_plan(result)
    )
    assert (ledger_tasks, valuation_tasks) == (TASKS, TASKS)
    assert_same_table(result, run_sql(sql_definition("company_scorecard"), unpaid_dir))


@pytest.mark.parametrize("name", ["reschedule_outcomes", "rescheduled_collection_rate"])
def test_contract_updates_are_copartitioned_with_ledger(spark, large_dir, name):
    result = QUERIES[name](spark, large_dir)
    assert contract_shuffle_task_counts(physical_plan(result)) == [
        TASKS,
        TASKS,
        TASKS,
        HOT_PAYMENT_TASKS,
    ]
    assert_same_table(result, run_sql(sql_definition(name), large_dir))


def test_hot_contract_updates_reduce_to_one_per_month_without_changing_billing(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2_000)
    book = LoanBook(spark, awkward_dir)
    skewed = (
        book.updates.crossJoin(spark.range(200))
        .drop("id")
        .withColumn("contractid", col("contractid") * 0)
    )
    reduced = repartition_updates(skewed, TASKS)
    months_sql = "SELECT DISTINCT strftime(make_timestamp(epoch_us(changed_at)), '%Y-%m') FROM contract_updates"
    assert (
        reduced.count()
        == run_sql(f"{months_sql} WHERE contractid IS NOT NULL", awkward_dir).num_rows
    )
    ledgers = (
        amended_ledger(build_change_log(book.contracts, updates), book.history)
        for updates in (reduced, skewed)
    )
    assert_same_table(
        *(
            ledger.select("contract_id", "company", "month", "due_cents")
            for ledger in ledgers
        )
    )
