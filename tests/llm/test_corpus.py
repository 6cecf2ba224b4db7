"""Tests for materializing intermediate results and joining annotations back to the documents."""

import pytest
from pyspark.sql.functions import lit

from tenorbook.llm.corpus import row_key, prefilter_by_keys, store, join_annotations
from tests.comparing import physical_plan, sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_kept,
    make_documents_df,
    sort_rows,
    edge_case_rows,
)

ROWS = edge_case_rows("found")


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(spark, ROWS)


@pytest.fixture(scope="module")
def findings(documents):
    annotations = documents.filter("text = 'found'").select(
        row_key().alias("row_key"), lit(1).alias("score")
    )
    return store(annotations.distinct(), "findings")


@pytest.mark.parametrize("rare", [True, False])
def test_annotations_are_joined_on_id_and_text(documents, findings, rare):
    joined_df = join_annotations(documents, findings, rare=rare)
    assert joined_df.columns == [*documents.drop("score").columns, "score"]
    assert sort_rows(
        joined_df.select("doc_id", "text", "score").collect()
    ) == sort_rows(
        (doc_id, text, 1 if text == "found" else None) for doc_id, text in ROWS
    )
    assert_extra_columns_kept(joined_df, "score")


def test_selecting_only_annotations_does_not_shuffle_or_sort_text(documents, findings):
    plan_lines = physical_plan(
        join_annotations(documents, findings, rare=False).select("doc_id", "score")
    ).splitlines()
    exchanges_and_sorts = [
        line for line in plan_lines if "Exchange" in line or "Sort" in line
    ]
    assert exchanges_and_sorts and not any(
        "text#" in line for line in exchanges_and_sorts
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidate_keys = {
        key
        for (key,) in sorted_rows(
            prefilter_by_keys(spark.range(100_000), spark.range(0, 100_000, 100))
        )
    }
    assert candidate_keys >= set(range(0, 100_000, 100)) and len(candidate_keys) < 1_100
