"""Tests for the inverted index and contamination detection against a brute-force sliding-window search."""

import re

import pytest

from tenorbook.llm import corpus
from tenorbook.llm.decontamination import drop_contaminated, flag_contamination
from tenorbook.llm.phrase_index import PhraseIndex
from tests.comparing import physical_plan
from tests.llm.corpora import (
    assert_extra_columns_kept,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
)

BENCHMARK_TEXT = random_text(1, 25)
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (9, BENCHMARK_TEXT[:90]),
    (None, "no id here"),
    (2, "ÉTÉ Chaud"),
    (3, "la " * 12),
    (4, None),
    (5, "?!"),
    *((100 + n, random_text(n, 14, vocabulary=2)) for n in range(10)),
]
ROWS = [
    *edge_case_rows(BENCHMARK_TEXT.upper().replace(" ", "_,\n")),
    (1, " ".join(BENCHMARK_TEXT.split()[:9])),
    (2, " ".join(BENCHMARK_TEXT.split()[3:13] + ["gap"] + BENCHMARK_TEXT.split()[14:])),
    (3, "ÉtÉ chaud, but not été chaud; No ID here"),
    (4, "la " * 9 + "x " + "la " * 30),
    *((100 + n, random_text(50 + n, 200, vocabulary=2)) for n in range(20)),
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text: str | None) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        terms = tokenize(item_text)
        ngram_size = min(len(terms), 10)
        ngrams = {
            tuple(terms[i : i + ngram_size]) for i in range(len(terms) - ngram_size + 1)
        }
        for i in range(len(words) if terms else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, text string"
    ).selectExpr("*", "1 AS terms", "2 AS words")


@pytest.mark.parametrize("broadcasts", [True, False])
def test_contamination_matches_brute_force(spark, benchmark, monkeypatch, broadcasts):
    if not broadcasts:
        monkeypatch.setattr(corpus, "fits_broadcast", lambda *_: False)
    flagged_df = flag_contamination(make_documents_df(spark, ROWS), benchmark)
    actual = flagged_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS
    )
    assert_extra_columns_kept(flagged_df, "n_words", "n_hit")
    assert not re.search("Python|Pandas|Arrow", physical_plan(flagged_df))


def test_only_contaminated_rows_are_dropped(spark, benchmark):
    documents = make_documents_df(spark, ROWS)
    clean_rows = [
        row
        for row in documents.collect()
        if not brute_force_contamination(row.text)[-1]
    ]
    assert sort_rows(drop_contaminated(documents, benchmark).collect()) == sort_rows(
        clean_rows
    )


def test_saved_index_is_reused_without_rebuilding(
    spark, benchmark, tmp_path, monkeypatch
):
    documents = make_documents_df(spark, ROWS)
    path = str(tmp_path / "index")
    PhraseIndex.build(documents).postings.write.parquet(path)
    monkeypatch.delattr(PhraseIndex, "build")
    flagged_df = flag_contamination(
        documents, benchmark, index=PhraseIndex(spark.read.parquet(path))
    )
    actual = flagged_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS
    )


def test_proximity_search_allows_gaps_up_to_slop(spark):
    texts = [
        "red fox jumps high",
        "red old fox jumps high",
        "red very very old fox jumps high",
        "fox jumps high",
    ]
    index = PhraseIndex.build(make_documents_df(spark, enumerate(texts)))
    phrases = spark.createDataFrame(
        [(7, texts[0].split())], "phrase_id long, terms array<string>"
    )
    actual = [
        sorted(row.row_key[0] for row in index.search(phrases, slop).collect())
        for slop in (0, 1, 3)
    ]
    assert actual == [["0"], ["0", "1"], ["0", "1", "2"]]


def test_handles_empty_input(spark, benchmark):
    assert flag_contamination(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        not flag_contamination(
            make_documents_df(spark, [(1, BENCHMARK_TEXT)]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )
