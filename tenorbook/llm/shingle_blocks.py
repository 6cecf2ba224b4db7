"""Build shingle sets and candidate blocks of documents for the metric similarity join.

Unrelated texts are all at Jaccard distance 1 from each other, so pivots cannot partition them. Prefix filtering
separates them first, with no false negatives: two similar sets must share one of the rarest shingles of each
(Chaudhuri et al., 2006). Shingles with the same minimum text hash (`holder`) map to the same block, so a document is
assigned to a few blocks rather than one per shingle.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    sha2,
    substring,
    xxhash64,
)

from tenorbook.llm.arrays import (
    counts_to_run_ids,
    lookup_sorted,
    concat_ranges,
    find_runs,
    unique_within_runs,
    counts_to_offsets,
    window_hashes,
)
from tenorbook.llm.batches import (
    to_list_array,
    pack_binary_array,
    split_batches,
    unpack_binary_array,
)
from tenorbook.llm.corpus import skew_safe_join, row_key, store, sanitized_text
from tenorbook.llm.words import Words

# Shingles with at least this document frequency are counted separately, up to MAX_FREQUENT_SHINGLES of them.
FREQUENT_SHINGLE_ROWS = 1000
MAX_FREQUENT_SHINGLES = 2**18

_SHINGLES_PER_BUCKET = 2**21
_MIN_BUCKETS = 16
_MIN_REPEATS_PER_CHUNK = 3
_FREQUENT_LEVEL = 64


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text.

    A shingle is `width` consecutive words, split on ASCII whitespace with A-Z lowercased. A text with fewer words
    forms a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[concat_ranges(counts_to_offsets(lengths), words.counts)] = words.hashes()
    counts = np.maximum(lengths - width + 1, 0)
    return unique_within_runs(
        window_hashes(padded, width)[concat_ranges(counts_to_offsets(lengths), counts)],
        counts,
    )


def profile_rows(documents: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, text `digest`, 64-bit text hash (`holder`) and `n_shingles`.

    Shingles that recur within a batch are listed with their counts in `repeated`, on one row that contains them.
    """

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch = batch.sort_by("holder")
            shingles, counts = shingle_sets(batch["text"], width)
            distinct, doc_freqs = np.unique(shingles, return_counts=True)
            distinct = distinct[doc_freqs >= _MIN_REPEATS_PER_CHUNK]
            doc_freqs = doc_freqs[doc_freqs >= _MIN_REPEATS_PER_CHUNK]
            first_row = np.full(len(distinct) + 1, len(batch))
            np.minimum.at(
                first_row, lookup_sorted(distinct, shingles), counts_to_run_ids(counts)
            )
            order = np.argsort(first_row[:-1])
            entries = pa.record_batch(
                {"shingle": distinct[order].view(np.int64), "rows": doc_freqs[order]}
            )
            repeated = to_list_array(
                entries.to_struct_array(),
                np.bincount(first_row[:-1], minlength=len(batch)),
            )
            profiles = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(counts)
            )
            yield profiles.append_column("repeated", repeated)

    texts = documents.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        substring(sha2(sanitized_text(), 256), 1, 32).alias("digest"),
        xxhash64(sanitized_text()).alias("holder"),
        sanitized_text().alias("text"),
    )
    schema = "doc_id long, row_key string, digest string, holder long, n_shingles long"
    return store(
        texts.mapInArrow(
            profile_batches,
            f"{schema}, repeated array<struct<shingle long, rows long>>",
        ),
        "profiles",
    )


def _find_frequent_shingles(
    profiles: DataFrame, min_doc_freq: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted shingles that are frequent enough to skew a bucket, with their levels and blocks."""
    shingle_counts = profiles.select("holder", inline("repeated")).groupBy("shingle")
    shingle_counts = shingle_counts.agg(
        F.sum("rows").alias("rows"), F.min("holder").alias("block")
    ).filter(col("rows") >= min_doc_freq)
    table = (
        shingle_counts.orderBy(desc("rows"), "shingle")
        .limit(MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    shingles, doc_freqs, blocks = (column.to_numpy() for column in table.columns)
    order = np.argsort(shingles.view(np.uint64))
    return (
        shingles.view(np.uint64)[order],
        _FREQUENT_LEVEL + np.log2(doc_freqs[order]).astype(np.int64),
        blocks[order],
    )


def _count_shared_shingles(
    documents: DataFrame, profiles: DataFrame, width: int, frequency_cutoff: int
) -> DataFrame:
    """Count shared `shingles` by text hash (`holder`), `level` (log2 of document frequency) and `block`.

    All shingles are hash-partitioned into buckets for counting. They are shuffled as packed arrays of their low 32
    hash bits. Collisions within a bucket count as one shingle, which only overestimates frequency. Frequent shingles
    are already counted, so they go to negative bucket ids based on the text hash, salted by document id.
    """
    frequent_bc = documents.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(profiles, frequency_cutoff)
    )
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, math.ceil(total_shingles / _SHINGLES_PER_BUCKET))

    def partition_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_shingles = frequent_bc.value[0]
        for batch in split_batches(batches):
            shingles, counts = shingle_sets(batch["text"], width)
            text_hash = np.repeat(batch["holder"].to_numpy(), counts)
            frequent_idx = lookup_sorted(frequent_shingles, shingles)
            salted_bucket = -1 - np.repeat(
                (batch["holder"].to_numpy() + batch["spread"].to_numpy()) % n_buckets,
                counts,
            )
            bucket = np.where(
                frequent_idx < len(frequent_shingles),
                salted_bucket,
                (shingles >> np.uint64(32)).view(np.int64) % n_buckets,
            )
            token = np.where(
                frequent_idx < len(frequent_shingles),
                frequent_idx.astype(np.uint32),
                shingles.astype(np.uint32),
            )
            order = np.argsort(
                bucket.astype(np.min_scalar_type(-n_buckets)), kind="stable"
            )
            starts, sizes = find_runs(bucket[order])
            packed_tokens = pack_binary_array(token[order], sizes)
            packed_hashes = pack_binary_array(text_hash[order], sizes)
            yield pa.record_batch(
                {
                    "bucket": bucket[order[starts]],
                    "tokens": packed_tokens,
                    "holders": packed_hashes,
                }
            )

    def count_bucket_shingles(rows: pa.Table) -> pa.Table:
        token = unpack_binary_array(rows["tokens"], np.uint32)[0]
        text_hash = unpack_binary_array(rows["holders"], np.int64)[0]
        if rows["bucket"][0].as_py() < 0:
            level, block = (values[token] for values in frequent_bc.value[1:])
        else:
            order = np.argsort(token)
            text_hash, (starts, sizes) = text_hash[order], find_runs(token[order])
            min_text_hash = np.minimum.reduceat(text_hash, starts)
            # A shingle found only in exact duplicates of one text cannot produce a candidate pair.
            is_shared = min_text_hash < np.maximum.reduceat(text_hash, starts)
            text_hash = text_hash[concat_ranges(starts[is_shared], sizes[is_shared])]
            sizes = sizes[is_shared]
            level = np.repeat(np.log2(sizes).astype(np.int64), sizes)
            block = np.repeat(min_text_hash[is_shared], sizes)
        order = np.lexsort((block, level, text_hash))
        starts, sizes = find_runs(text_hash[order], level[order], block[order])
        first_idx = order[starts]
        return pa.table(
            {
                "holder": text_hash[first_idx],
                "level": level[first_idx],
                "block": block[first_idx],
                "shingles": sizes,
            }
        )

    texts = documents.select(
        xxhash64(sanitized_text()).alias("holder"),
        xxhash64("doc_id").alias("spread"),
        sanitized_text().alias("text"),
    )
    bucketed = texts.mapInArrow(
        partition_shingles, "bucket long, tokens binary, holders binary"
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        count_bucket_shingles, "holder long, level long, block long, shingles long"
    )
    return partial_counts.groupBy("holder", "level", "block").agg(
        F.sum("shingles").alias("shingles")
    )


def assign_candidate_blocks(
    documents: DataFrame,
    profiles: DataFrame,
    distinct_texts: DataFrame,
    width: int,
    threshold: Fraction,
    frequency_cutoff: int = FREQUENT_SHINGLE_ROWS,
) -> DataFrame:
    """Return `row_key`, `node`, `commonness` and `blocks` for the `distinct_texts` that may have a near-duplicate.

    Shingles are ordered by level and block. In both sets of a similar pair, the rest of the intersection follows the
    first shared shingle. A text is therefore assigned to a block only if enough of its shingles sort at or after it.
    """
    suffix_window = Window.partitionBy("holder").orderBy(desc("level"), desc("block"))
    shared_counts = _count_shared_shingles(
        documents, profiles, width, frequency_cutoff
    ).withColumns(
        {
            "onwards": F.sum("shingles").over(suffix_window),
            "levels": F.sum(col("shingles") * col("level")).over(
                Window.partitionBy("holder")
            ),
        }
    )
    # Divide by `copies` because every exact duplicate contributes to the counts for its text hash.
    overlap = expr("onwards div copies")
    size = col("n_shingles")
    prefix_entries = shared_counts.join(distinct_texts, "holder").filter(
        overlap * threshold.denominator >= size * threshold.numerator
    )
    members = prefix_entries.groupBy(
        "holder", "block", "row_key", "node", "n_shingles"
    ).agg(
        F.max(overlap).alias("overlap"),
        F.max(col("levels") / (col("copies") * size)).alias("commonness"),
    )
    members = store(members, "block-members")

    block_stats = members.groupBy("block").agg(
        F.min(size).alias("smallest"), count("*").alias("members")
    )
    non_singletons = skew_safe_join(
        members,
        store(block_stats.filter(col("members") > 1), "blocks"),
        "block",
        "inner",
    )
    min_union_size = size + col("smallest") - col("overlap")
    candidates = non_singletons.filter(
        col("overlap") * threshold.denominator >= min_union_size * threshold.numerator
    )
    blocks_by_text = candidates.groupBy("row_key", "node").agg(
        F.max("commonness").alias("commonness"), collect_list("block").alias("blocks")
    )
    return store(blocks_by_text, "linkable-texts")
