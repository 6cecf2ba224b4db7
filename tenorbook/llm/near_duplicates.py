"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering based on it.

Each document is represented by its set of distinct `width`-word shingles, with words split on ASCII whitespace and A-Z
lowercased. A document with fewer than `width` words has one shingle containing all of them. Two documents match if
their Jaccard similarity is at least `threshold`, compared using integer arithmetic. A text that is null or has no words
has an empty set and matches nothing, not even its exact duplicates. Identical texts are deduplicated before the join,
and shingles are compared by 64-bit hash.

Rows are keyed by id and text, so different texts with the same id, or a null id, are matched independently.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tenorbook.llm.batches import pack_binary_array, split_batches
from tenorbook.llm.components import connected_components
from tenorbook.llm.corpus import (
    skew_safe_join,
    row_key,
    prefilter_by_keys,
    store,
    sanitized_text,
)
from tenorbook.llm.metric_join import TASK_WEIGHT, similarity_join_blocks
from tenorbook.llm.shingle_blocks import (
    FREQUENT_SHINGLE_ROWS,
    assign_candidate_blocks,
    profile_rows,
    shingle_sets,
)


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, plus two tuning parameters that affect partitioning but never the results."""

    threshold: float = 0.8
    width: int = 5
    task_weight: int = TASK_WEIGHT
    frequent_shingle_rows: int = FREQUENT_SHINGLE_ROWS

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )


DEFAULT_SETTINGS = JoinSettings()


def _first_row() -> Column:
    """Return an aggregate that selects the `doc_id` and `row_key` of the row with the smallest id, nulls last."""
    return F.min(struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))


def _run_similarity_join(
    documents: DataFrame, settings: JoinSettings, classes_only: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row profiles, the distinct texts with their `node` ids, and the similarity edges between nodes."""
    threshold = Fraction(settings.threshold).limit_denominator(10_000)
    profiles = profile_rows(documents, settings.width)
    grouped_by_text = profiles.filter(col("n_shingles") > 0).groupBy(
        "digest", "holder", "n_shingles"
    )
    texts = grouped_by_text.agg(count("*").alias("copies"), _first_row().alias("first"))
    texts = texts.select(
        "*",
        "first.doc_id",
        "first.row_key",
        monotonically_increasing_id().alias("node"),
    )
    texts = store(texts.drop("first"), "distinct-texts")
    block_members = assign_candidate_blocks(
        documents,
        profiles,
        texts,
        settings.width,
        threshold,
        settings.frequent_shingle_rows,
    )

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = shingle_sets(batch["text"], settings.width)
            with_sizes = batch.drop_columns("text").append_column(
                "size", pa.array(sizes)
            )
            yield with_sizes.append_column(
                "shingles", pack_binary_array(shingles, sizes)
            )

    prefiltered = prefilter_by_keys(
        documents.select(row_key().alias("row_key"), "text"),
        block_members.select("row_key"),
    )
    candidates = prefiltered.dropDuplicates(["row_key"]).join(
        block_members.hint("merge"), "row_key"
    )
    shingled = candidates.select(
        "node", "commonness", "blocks", sanitized_text().alias("text")
    ).mapInArrow(
        compute_shingles,
        "node long, commonness double, blocks array<long>, size long, shingles binary",
    )
    return (
        profiles,
        texts,
        similarity_join_blocks(
            store(shingled, "shingle-sets"),
            threshold,
            classes_only,
            settings.task_weight,
        ),
    )


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    The first DataFrame has one row per pair, with `left_id`, `right_id` and `jaccard`. Each text is identified by the
    smallest id among its exact duplicates. The second maps every `doc_id` to that `text_id`. A cluster of n near
    duplicates produces up to n^2/2 pairs, so prefer `cluster_near_duplicates` when only the clusters are needed.
    """
    profiles, texts, edges = _run_similarity_join(
        documents, settings, classes_only=False
    )
    edges = edges.select(
        least("left", "right"), greatest("left", "right"), "jaccard"
    ).toDF(*edges.columns)
    edges = store(edges.filter(col("left") != col("right")).distinct(), "links")
    for side in ("left", "right"):
        edges = skew_safe_join(
            edges,
            texts.select(col("node").alias(side), col("doc_id").alias(f"{side}_id")),
            side,
        )
    sorted_ids = sort_array(array("left_id", "right_id"))
    with_text_ids = skew_safe_join(
        profiles, texts.select("digest", col("doc_id").alias("text_id")), "digest"
    )
    return (
        edges.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        with_text_ids.select("doc_id", coalesce("text_id", "doc_id").alias("text_id")),
    )


def cluster_near_duplicates(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each row to a near-duplicate cluster: its connected component in the similarity graph.

    Returns `doc_id`, `row_key`, `n_shingles`, `component_id`, `component_size` and `is_first`. `component_id` is the
    smallest `doc_id` in the component and is null only if all its ids are null. `is_first` flags the row with that id.
    Other input columns are ignored, and empty input produces an empty result.
    """
    profiles, texts, edges = _run_similarity_join(
        documents, settings, classes_only=True
    )
    with_roots = skew_safe_join(texts, connected_components(edges), "node").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = with_roots.groupBy("root").agg(
        _first_row().alias("first"), F.sum("copies").alias("rows")
    )
    clusters = store(clusters.filter(col("rows") > 1), "classes")
    text_clusters = store(
        skew_safe_join(with_roots, clusters, "root", "inner").select(
            "digest", "first", "rows"
        ),
        "classes-by-text",
    )
    return skew_safe_join(profiles.drop("repeated"), text_clusters, "digest").select(
        "doc_id",
        "row_key",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("rows", lit(1)).alias("component_size"),
        (coalesce("first.row_key", "row_key") == col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the first row of each cluster, with its columns unchanged. Also deduplicates rows on id and text."""
    duplicate_keys = store(
        cluster_near_duplicates(documents, settings)
        .filter(~col("is_first"))
        .select("row_key"),
        "duplicates",
    )
    distinct_rows = documents.select(
        row_key().alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    return distinct_rows.join(duplicate_keys, "row_key", "left_anti").select("row.*")
