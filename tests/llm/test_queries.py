"""Tests for the built-in queries on the sample corpus, using reference SQL or held-out accuracy."""

import zlib

import pytest

from tenorbook.llm import queries
from tenorbook.llm.corpus import read_table
from tests.comparing import assert_same_table, sorted_rows, run_sql
from tests.llm.corpora import make_documents_df


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "nearest_embeddings",
        "repeated_passages",
        "near_duplicate_components",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), sample_dir)
    assert_same_table(getattr(queries, name)(spark, sample_dir), expected)


def test_language_accuracy_on_held_out_rows(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    predictions = predictions_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [row.lang == row.lang_pred for row in predictions if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_toxicity_false_positive_rate_and_recall_on_held_out_rows(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.65


def test_packs_all_documents_with_minimal_padding(spark, sample_dir):
    pieces = queries.packed_sequences(spark, sample_dir).toPandas()
    assert pieces.doc_id.nunique() == read_table(spark, sample_dir, "documents").count()
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 4096


def test_shards_contain_all_documents_and_are_balanced_by_size(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    texts = sorted_rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    sizes = [size for _, size in sorted_rows(sharded_df.groupBy("shard").sum("size"))]
    assert len(sizes) == 8 and max(sizes) < 1.001 * min(sizes)


def test_span_reports_count_base_spans_and_list_all_spans(spark, tmp_path):
    # The email address, IP address and credentials are synthetic.
    text = "192.0.2.1 jo@example.org jo[at]example.org token=abcdef db://jo:madeup@host"
    make_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digests = spark.sql(
        "SELECT sha2('email:10:24,ip:0:9', 256), sha2('assign:43:55', 256), sha2('', 256)"
    ).first()
    assert sorted_rows(queries.personal_data_spans(spark, str(tmp_path))) == [
        (1, 1, 1, 0, 0, digests[0], "email:10:24,email:25:42,ip:0:9"),
        (2, 0, 0, 0, 0, digests[2], ""),
    ]
    assert sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 0, digests[1], "assign:43:55,url_login:58:71"),
        (2, 0, 0, 0, digests[2], ""),
    ]
