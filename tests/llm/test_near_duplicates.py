"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from tenorbook.llm.components import connected_components
from tenorbook.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_kept,
    apply_random_edits,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
)

# Low thresholds so that a few hundred texts trigger the splitting and tiling used for large groups.
SMALL_TASK_OPTIONS = {"task_weight": 20_000, "frequent_shingle_rows": 50}


def make_synthetic_texts() -> list[str]:
    """Generate near-duplicates of varying similarity.

    Also includes a chain of overlapping texts, a shared passage, a pair at the threshold and short texts.
    """
    chain = random_text(3, 200).split()
    words = random_text(4, 14).split()
    texts = [
        *(apply_random_edits(random_text(1, 150), n, n % 5) for n in range(160)),
        *(apply_random_edits(random_text(2, 100), n, 1 + n % 2) for n in range(120)),
        *(" ".join(chain[start : start + 60]) for start in range(0, 140, 5)),
        *(
            f"{random_text(5, 60)} {random_text(100 + n, 1 + n % 25)}"
            for n in range(80)
        ),
        *(" ".join(words[:count]) for count in (14, 12, 10)),
        *["a b", "A\tB", "a b c", "É b", "é b", "a " * 9, "a " * 5, "a " * 4, "", " "],
    ]
    random.Random(0).shuffle(texts)
    return texts


def shingles(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_links(texts: list[str], threshold_pct: int) -> list[tuple]:
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    pair_counts = (
        (left, right, len(a & b), len(a | b))
        for (left, a), (right, b) in pairs
        if a and b
    )
    return [
        (left, right, overlap / union)
        for left, right, overlap, union in pair_counts
        if 100 * overlap >= threshold_pct * union
    ]


def brute_force_components(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    for left, right, *_ in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("sizes", [{}, SMALL_TASK_OPTIONS])
def test_clusters_match_brute_force(spark, sizes):
    texts = make_synthetic_texts()
    labels = brute_force_components(len(texts), brute_force_links(texts, 80))
    clusters = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), JoinSettings(**sizes)
    )
    assert sorted_rows(
        clusters, "doc_id", "n_shingles", "component_id", "component_size", "is_first"
    ) == [
        (n, len(shingles(text)), labels[n], labels.count(labels[n]), labels[n] == n)
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("percent", "sizes"), [(80, SMALL_TASK_OPTIONS), (90, {}), (50, {})]
)
def test_finds_all_similar_pairs_of_distinct_texts(spark, percent, sizes):
    texts = make_synthetic_texts()
    canonical_ids = [texts.index(text) for text in texts]
    pairs, members = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), JoinSettings(percent / 100, **sizes)
    )
    assert sorted_rows(members) == list(enumerate(canonical_ids))
    assert sorted_rows(pairs) == [
        edge
        for edge in brute_force_links(texts, percent)
        if {*edge[:2]} <= {*canonical_ids}
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:250]),
        (nodes[1], nodes[0]),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert sorted_rows(components) == [
        (node, root)
        for node, root in enumerate(brute_force_components(300, edges))
        if node != root
    ]


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = random_text(0, 100)
    rows = edge_case_rows(text)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            spark,
            [
                *rows,
                (9006, rows[-1][1] + " more"),
                (9007, apply_random_edits(text, 0, 1)),
            ],
        )
    )
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        set(rows) - {(None, text)}
    )
    assert_extra_columns_kept(deduplicated_df)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
