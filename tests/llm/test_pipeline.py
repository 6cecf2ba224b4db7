"""End-to-end pipeline tests on a synthetic corpus. Each stage runs on the previous stage's output."""

import pytest

import corpus_pipeline
from tenorbook.llm.corpus import read_table, store
from tenorbook.llm.packing import pack_pieces, tokenize_pieces
from tests.llm.corpora import (
    assert_extra_columns_kept,
    apply_random_edits,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
)

BENCHMARK_TEXT = random_text(-9, 20)
CLEAN_ROWS = [
    *((n, random_text(n + 10, 80)) for n in range(300)),
    *set(edge_case_rows("odd")) - {(None, "odd")},
]
TOXIC_ROWS = [(n, f"{random_text(n, 80)} grokk") for n in range(1000, 1060)]
DUPLICATE_ROWS = [
    (2000, CLEAN_ROWS[0][1]),
    (2001, apply_random_edits(CLEAN_ROWS[1][1], 0, 1)),
    (9004, "odd"),
    (None, "odd"),
]
CONTAMINATED_ROWS = [(3000, f"{random_text(3000, 50)} {BENCHMARK_TEXT}")]
PERSONAL = (4000, "write to jo [at] example.org")
MASKED = (4000, "write to <EMAIL>")


def write_corpus(spark, data_dir, rows) -> str:
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in rows[::2]]
    make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    return write_corpus(
        spark,
        tmp_path,
        [*CLEAN_ROWS, *TOXIC_ROWS, *DUPLICATE_ROWS, *CONTAMINATED_ROWS, PERSONAL],
    )


def test_each_stage_produces_expected_rows(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    input_dtypes = docs.dtypes
    extra_rows_by_stage = [
        [*DUPLICATE_ROWS, *CONTAMINATED_ROWS, PERSONAL],
        [*CONTAMINATED_ROWS, PERSONAL],
        [PERSONAL],
        [MASKED],
    ]
    for (name, stage), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        docs = store(stage(spark, docs, corpus_dir), name)
        assert sort_rows(docs.select("doc_id", "text").collect()) == sort_rows(
            [*CLEAN_ROWS, *extra_rows]
        ), name
        assert docs.dtypes == input_dtypes
    assert_extra_columns_kept(docs)
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    expected = pack_pieces(
        tokenize_pieces(make_documents_df(spark, [*CLEAN_ROWS, MASKED]))
    )
    assert sort_rows(packed.select(expected.columns).collect()) == sort_rows(
        expected.collect()
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
