"""Compare seed-and-extend substring deduplication with a brute-force sliding-window implementation."""

import pytest

from tenorbook.llm.corpus import row_key
from tenorbook.llm.substring_dedup import find_repeats, remove_repeats
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_kept,
    apply_random_edits,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
)

PASSAGE = random_text(1, 60)


def brute_force_dedup(documents, width: int) -> list[tuple]:
    seen_windows = set()
    results_by_key = {}
    results = []
    keyed_rows = documents.select("doc_id", row_key(), "text").collect()
    for doc_id, key, text in sorted(
        keyed_rows, key=lambda row: (row[0] is None, row[0] or 0, row[1])
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen_windows:
                removed_positions.update(range(start, start + width))
            seen_windows.add(window)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            results_by_key.setdefault(
                key, (doc_id, len(words), len(removed_positions), remaining_words)
            )
        )
    return sort_rows(results)


def collect_dedup_results(df) -> list[tuple]:
    return sort_rows(
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in df.collect()
    )


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    words = PASSAGE.split()
    texts = [
        PASSAGE,
        " ".join(words[:19]),
        "\n".join(words[40:]),
        PASSAGE.upper(),
        "a " * 70,
        f"{random_text(2, 21)} " * 3,
    ]
    documents = make_documents_df(
        spark, [*enumerate(texts), *edge_case_rows(f"{random_text(3, 25)} {PASSAGE}")]
    )
    deduplicated_df = remove_repeats(documents)
    assert collect_dedup_results(deduplicated_df) == brute_force_dedup(documents, 20)
    assert_extra_columns_kept(deduplicated_df, "n_words", "n_removed")
    assert deduplicated_df.filter("doc_id = 9001").first().text is None


@pytest.mark.parametrize(
    ("width", "anchor", "group_rows"), [(9, 3, 2000), (9, 4, 60), (5, 5, 60)]
)
def test_matches_brute_force_with_small_vocabulary(spark, width, anchor, group_rows):
    documents = make_documents_df(
        spark, [(n, random_text(n, 150, vocabulary=3)) for n in range(40)]
    )
    assert collect_dedup_results(
        remove_repeats(documents, width, anchor, group_rows)
    ) == brute_force_dedup(documents, width)


def test_matches_brute_force_when_skewed_groups_are_split(spark):
    texts = [
        f"{random_text(n, 15, vocabulary=2)} {apply_random_edits(PASSAGE, n % 40, 2)} {random_text(-n, 15)}"
        for n in range(300)
    ]
    documents = make_documents_df(spark, enumerate(texts))
    assert collect_dedup_results(
        remove_repeats(documents, group_rows=40)
    ) == brute_force_dedup(documents, 20)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    documents = make_documents_df(
        spark, [(1, f"{PASSAGE} end"), (2, f"one\n\ntwo {PASSAGE}\tthree  four")]
    )
    assert sorted_rows(
        find_repeats(documents), "doc_id", "start", "end", "source_id"
    ) == [(2, 2, 62, 1)]
    assert sorted_rows(remove_repeats(documents), "doc_id", "text") == [
        (1, f"{PASSAGE} end"),
        (2, "one\n\ntwo three  four"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
