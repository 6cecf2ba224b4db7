"""Tests for diffing two runs of a report that is too large for map-side aggregation."""

import pytest

from tenorbook.jobs.run_changes import diff_rows
from tenorbook.operators import sizing
from tests.comparing import physical_plan


@pytest.mark.parametrize("key", [(), ("month", "contract_id")])
def test_large_diff_shuffles_once_without_map_side_aggregation(spark, monkeypatch, key):
    old_df = spark.range(60).selectExpr(
        "nullif(id DIV 3, 2) AS contract_id", "id % 3 AS month", "1D AS paid"
    )
    new_df = spark.range(3, 70).selectExpr(
        "nullif(id DIV 3, 2) AS contract_id", "id % 3 AS month", "id % 2D AS paid"
    )
    expected = diff_rows(old_df, new_df, key).collect()

    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_TASK", 200)
    changes = diff_rows(old_df, new_df, key, order=("contract_id", "month"))
    _, before_shuffle = physical_plan(changes).split("Exchange")
    assert "Aggregate" not in before_shuffle
    assert sorted(changes.collect(), key=str) == sorted(expected, key=str)
