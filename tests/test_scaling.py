"""What the plans read and shuffle, and how they spread a key that holds a third of all rows."""

import re

import pytest
from pyspark.sql.functions import desc, expr

from tenorbook import LoanBook
from tenorbook.operators.skew import lookup, salted_join, top_n_per_group
from tenorbook.plans.catalog import QUERIES
from tenorbook.sources.sinks import sort_nulls_last
from tenorbook.streaming.job import ContractCompanyLookup
from tests.comparing import assert_same_table, physical_plan, sorted_rows

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast joins and adaptive execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def skewed(large):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END")
    return large.range(0, NUM_ROWS, numPartitions=32).select(key.alias("contract_id"))


@pytest.fixture(scope="module")
def owners(large):
    return large.range(0, NUM_ROWS, 2).selectExpr(
        "id AS contract_id", "id % 7 AS company"
    )


def largest_partition_share(df) -> float:
    return (
        max(
            df.rdd.mapPartitions(
                lambda partition: [sum(1 for _ in partition)]
            ).collect()
        )
        / NUM_ROWS
    )


@pytest.mark.parametrize(
    ("how", "key_type"), [("left", "long"), ("inner", "long"), ("left", "string")]
)
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    skewed, owners, how, key_type
):
    skewed, owners = (
        df.withColumn("contract_id", df.contract_id.cast(key_type))
        for df in (skewed, owners)
    )
    joined = salted_join(skewed, owners, "contract_id", how, hot_rows=2_000)
    assert_same_table(joined, skewed.join(owners, "contract_id", how))
    assert largest_partition_share(joined) < 0.15


@pytest.mark.parametrize(
    ("max_bytes", "is_broadcast"), [(10_000_000, True), (10_000, False)]
)
def test_lookup_broadcasts_only_below_size_threshold(
    skewed, owners, max_bytes, is_broadcast
):
    joined = lookup(skewed, owners, "contract_id", max_bytes)
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
    assert_same_table(joined, skewed.join(owners, "contract_id", "left"))


def test_small_batch_filters_stored_company_lookup_before_shuffle(large, awkward_dir):
    lookup_df = ContractCompanyLookup(LoanBook(large, awkward_dir).contracts).of(
        large.range(7, 8).toDF("contract_id"), batch=1
    )
    plan, (input_file,) = physical_plan(lookup_df), lookup_df.inputFiles()
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert awkward_dir not in input_file and sorted_rows(lookup_df, "contract_id") == [
        (7,)
    ]


def test_sort_distributes_duplicate_keys_across_partitions(skewed):
    assert largest_partition_share(sort_nulls_last(skewed, ["contract_id"])) < 0.15


def test_top_n_per_group_returns_exact_ranking(large):
    scores = large.range(NUM_ROWS).selectExpr(
        "id AS contract_id", "nullif(id % 2, 1) AS team", "id DIV 4 AS score"
    )
    top_scores = top_n_per_group(
        scores, ["team"], [desc("score"), "contract_id"], 2, rank="place"
    )
    assert sorted_rows(top_scores, "team", "place", "contract_id") == [
        (None, 1, NUM_ROWS - 3),
        (None, 2, NUM_ROWS - 1),
        (0, 1, NUM_ROWS - 4),
        (0, 2, NUM_ROWS - 2),
    ]


def test_per_contract_aggregation_does_not_shuffle_exploded_ledger(large, awkward_dir):
    for result in (
        LoanBook(large, awkward_dir).streaks(),
        QUERIES["loan_tape"](large, awkward_dir),
    ):
        after_explode, before_explode = physical_plan(result).split("Generate explode")
        assert "Exchange" not in after_explode
        assert before_explode.count("Exchange") == 3


def test_scans_prune_unused_columns(large, awkward_dir):
    plan = physical_plan(QUERIES["collection_rate_trend"](large, awkward_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert [re.sub(r"#\w+", "", scan) for scan in scans] == [
        "line_no,contractid,registration_date,company,contract_type,daily_payment_amount_usd,contract_tenor_days",
        "contract_id,pay_month,total_paid",
    ]


@pytest.mark.parametrize(
    "name", ["read_contracts_csv", "collection_restatement", "loan_tape"]
)
def test_codegen_methods_stay_below_jit_size_limit(large, awkward_dir, capsys, name):
    QUERIES[name](large, awkward_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_second_payment_history_adds_no_partial_aggregate_columns(
    large, awkward_dir, capsys
):
    QUERIES["collection_restatement"](large, awkward_dir).explain("formatted")
    assert capsys.readouterr().out.count("partial_sum(if ((month_of_year") == 12
