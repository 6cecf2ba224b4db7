"""Substring deduplication: remove passages that occur earlier in the corpus, using seed-and-extend matching.

Winnowing selects the n-gram with the minimum hash in each window of `min_words` words as its anchor (Schleimer et
al., 2003). Identical windows select the same anchor, so every repeat is seeded by a duplicate anchor. Each occurrence
of a seed is aligned with the earliest one and extended word by word in both directions, and overlapping matches are
merged into maximal repeats.

A passage may duplicate a later occurrence of its seed rather than the earliest. Occurrences whose extension stopped
at the same word are therefore regrouped under a new, longer seed and extended against the earliest in that group. This
finds every duplicate window without an all-pairs comparison. Words are compared by 64-bit hash.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tenorbook.llm.arrays import (
    mix64,
    counts_to_run_ids,
    lookup_sorted,
    concat_ranges,
    find_runs,
    window_hashes,
)
from tenorbook.llm.batches import (
    flatten_list_array,
    map_rows,
    split_batches,
    align_batches_to_groups,
)
from tenorbook.llm.corpus import (
    skew_safe_join,
    row_key,
    store,
    unique_column_name,
    sanitized_text,
    join_annotations,
)
from tenorbook.llm.words import Words

MIN_WORDS = 20
ANCHOR_WORDS = 8
GROUP_ROWS = 2000

# Hash partitioning can send several salt buckets to one task, so keep each well below the unsalted group size limit.
_PIECES_PER_GROUP = 8

# One occurrence of a seed. `context` is the text of the windows that selected the anchor at word `position`, with
# `before` words preceding the anchor. Windows are indexed by start offset; `first` to `last` are still unmatched.
_OCCURRENCE_SCHEMA = "seed long, doc_id long, row_key string, position long, before long, first long, last long, context binary"
_MATCH_SCHEMA = "start long, end long, source_id long"


@dataclass(frozen=True)
class _Winnowing:
    """Executor-side winnowing and seed extension, for windows of `min_words` and anchors of `anchor_words` words."""

    min_words: int
    anchor_words: int

    @property
    def flank(self) -> int:
        """Maximum number of words on either side of the anchor within a window."""
        return self.min_words - self.anchor_words

    def pick(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash, text index and start word, and the start words of its first and last windows."""
        hashes = window_hashes(words.hashes(), self.anchor_words)
        # Pack the position into the low 32 bits, so the minimum also gives the argmin and the leftmost wins ties.
        minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width <= self.flank:
            step = min(width, self.flank + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        windows = concat_ranges(
            words.firsts, np.maximum(words.counts - self.min_words + 1, 0)
        )
        window_anchors = minima[windows].astype(np.uint32)
        starts, lengths = find_runs(window_anchors)
        anchors = window_anchors[starts].astype(np.int64)
        text_idx = np.searchsorted(words.firsts, anchors, side="right") - 1
        return (
            hashes[anchors].view(np.int64),
            text_idx,
            anchors,
            windows[starts],
            windows[starts + lengths - 1],
        )

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield all anchors. Duplicates found within the task are flagged `shared`, and only one keeps its hash as key.

        The rest get salted keys to avoid skew: even the most frequent anchor receives only a few rows from each task.
        """
        seen_duplicates = np.empty(0, np.int64)
        for batch in split_batches(batches):
            words = Words(batch["text"])
            hashes, text_idx, anchors, _, _ = self.pick(words)
            route = batch["route"].to_numpy()[text_idx]
            position = anchors - words.firsts[text_idx]
            distinct, first_idx, inverse, counts = np.unique_all(hashes)
            is_new = lookup_sorted(seen_duplicates, distinct) == len(seen_duplicates)
            seen_duplicates = np.sort(
                np.append(seen_duplicates, distinct[is_new & (counts > 1)])
            )
            keys = mix64(route + position).view(np.int64)
            keys[first_idx[is_new]] = distinct[is_new]
            is_shared = (~is_new | (counts > 1))[inverse]
            yield pa.record_batch(
                {
                    "anchor": keys,
                    "route": route,
                    "position": position,
                    "shared": is_shared,
                }
            )

    def occurrences(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the anchors at each text's `positions`, with their contexts."""
        for batch in split_batches(batches):
            words = Words(batch["text"])
            positions, counts = flatten_list_array(batch["positions"])
            candidates = self.pick(words)
            is_seed = np.isin(
                candidates[2], positions + np.repeat(words.firsts, counts)
            )
            hashes, text_idx, anchors, first_windows, last_windows = (
                values[is_seed] for values in candidates
            )
            spans = zip(
                words.starts[first_windows].tolist(),
                words.ends[last_windows + self.min_words - 1].tolist(),
            )
            yield pa.record_batch(
                {
                    "seed": hashes,
                    "doc_id": batch["doc_id"].take(text_idx),
                    "row_key": batch["row_key"].take(text_idx),
                    "position": anchors - words.firsts[text_idx],
                    "before": anchors - first_windows,
                    "first": self.flank - (anchors - first_windows),
                    "last": self.flank - (anchors - last_windows),
                    "context": pa.array(
                        [words.data[start:end] for start, end in spans], pa.binary()
                    ),
                }
            )

    def extend(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend occurrences into `match` or `pending` rows. Input must be sorted by seed, piece and corpus order."""
        for batch in align_batches_to_groups(batches, ["seed", "piece"]):
            for matches, pending in self._extend_groups(batch):
                yield pa.record_batch(
                    {"match": matches, "pending": pa.nulls(len(matches), pending.type)}
                )
                yield pa.record_batch(
                    {"match": pa.nulls(len(pending), matches.type), "pending": pending}
                )

    def _aligned(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a zero-padded matrix of each context's word hashes, with the anchor starting at column `flank`."""
        words = Words(batch["context"])
        matrix = np.zeros((len(batch), self.flank + self.min_words + 1), np.uint64)
        matrix[
            counts_to_run_ids(words.counts),
            concat_ranges(self.flank - batch["before"].to_numpy(), words.counts),
        ] = words.hashes()
        return matrix

    def _extend_groups(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Extend unsalted groups iteratively with longer seeds. Salted groups yield their longer seeds as pending."""
        matrix = self._aligned(batch)
        is_salted = batch["pieces"].to_numpy() > 1
        position = batch["position"].to_numpy()
        doc_idx = batch["row_key"].dictionary_encode().indices.to_numpy()
        seed, first, last = (
            batch[name].to_numpy() for name in ("seed", "first", "last")
        )
        row, groups = np.arange(len(batch)), find_runs(seed, batch["piece"].to_numpy())
        while len(row):
            earliest = np.repeat(row[groups[0]], groups[1])
            is_later = (doc_idx[row] != doc_idx[earliest]) | (
                position[row] != position[earliest]
            )
            row, earliest, seed, first, last = (
                values[is_later] for values in (row, earliest, seed, first, last)
            )

            is_equal = (matrix[row] == matrix[earliest]) & (matrix[row] != 0)
            left = self.flank - np.logical_and.accumulate(
                is_equal[:, : self.flank][:, ::-1], axis=1
            ).sum(axis=1)
            right = self.flank + is_equal[:, self.flank :].argmin(axis=1)
            is_match = right - left >= self.min_words
            offset = position[row[is_match]] - self.flank
            matches = {
                **{
                    name: batch[name].take(row[is_match])
                    for name in ("doc_id", "row_key")
                },
                "start": offset + left[is_match],
                "end": offset + right[is_match],
                "source_id": batch["doc_id"].take(earliest[is_match]),
            }

            # Every unmatched window contains the mismatched word on the left or, failing that, the one on the right.
            row, mismatch_idx = np.tile(row, 2), np.append(left - 1, right)
            seed = mix64(
                mix64(np.tile(seed, 2) + mismatch_idx) + matrix[row, mismatch_idx]
            ).view(np.int64)
            first = np.append(
                first, np.maximum(first, np.maximum(left, right - self.min_words + 1))
            )
            last = np.append(np.minimum(last, left - 1), last)
            is_pending = (first <= last) & is_salted[row]
            pending = {
                "seed": seed[is_pending],
                **{
                    name: batch[name].take(row[is_pending])
                    for name in ("doc_id", "row_key", "position", "before")
                },
                "first": first[is_pending],
                "last": last[is_pending],
                "context": batch["context"].take(row[is_pending]),
            }
            yield pa.record_batch(matches).to_struct_array(), pa.record_batch(
                pending
            ).to_struct_array()

            remaining = np.flatnonzero((first <= last) & ~is_salted[row])
            remaining = remaining[np.lexsort((row[remaining], seed[remaining]))]
            row, seed, first, last = (
                values[remaining] for values in (row, seed, first, last)
            )
            groups = find_runs(seed)


def _find_seed_occurrences(documents: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return all occurrences of duplicate anchors. Contexts are extracted only for these."""
    texts = documents.select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        xxhash64(row_key()).alias("route"),
        sanitized_text().alias("text"),
    )
    # Sort for determinism, so a retried task salts the same anchors as the first attempt.
    sorted_texts = texts.select("route", "text").sortWithinPartitions("route")
    anchors = sorted_texts.mapInArrow(
        winnowing.anchors, "anchor long, route long, position long, shared boolean"
    )
    is_seed = col("shared") | (count("*").over(Window.partitionBy("anchor")) > 1)
    seeds = anchors.withColumn("is_seed", is_seed).filter("is_seed")
    positions = store(
        seeds.groupBy("route").agg(collect_set("position").alias("positions")),
        "seed-positions",
    )
    texts_with_seeds = texts.join(positions.hint("merge"), "route")
    return store(
        texts_with_seeds.mapInArrow(winnowing.occurrences, _OCCURRENCE_SCHEMA), "seeds"
    )


def _extend_seeds(
    occurrences: DataFrame, winnowing: _Winnowing, group_rows: int
) -> DataFrame:
    """Group occurrences by seed and extend them.

    Seeds with more than `group_rows` occurrences are salted, with the earliest occurrence replicated to every bucket.
    """
    corpus_order = [col("doc_id").isNull(), "doc_id", "row_key", "position"]
    seed_counts = occurrences.groupBy("seed").agg(
        count("*").alias("rows"), F.min("doc_id").alias("least_id")
    )
    num_salts = ceil(col("rows") * _PIECES_PER_GROUP / group_rows).alias("pieces")
    hot_seeds = store(
        seed_counts.filter(col("rows") > group_rows).select(
            "seed", "least_id", num_salts
        ),
        "frequent-seeds",
    )
    joined = skew_safe_join(occurrences, hot_seeds, "seed")
    candidates = joined.filter(
        col("pieces").isNotNull() & col("doc_id").eqNullSafe(col("least_id"))
    )
    earliest = (
        candidates.drop("least_id")
        .groupBy("seed")
        .agg(min_by(struct("*"), struct(*corpus_order)).alias("row"))
    )
    with_num_salts = joined.drop("least_id").fillna(1, "pieces")
    all_salts = explode(sequence(lit(0), col("pieces") - 1))
    salt = pmod(xxhash64("row_key", "position"), "pieces")
    salted = with_num_salts.withColumn("piece", salt).unionByName(
        earliest.select("row.*").withColumn("piece", all_salts)
    )
    ordered = salted.repartition("seed", "piece").sortWithinPartitions(
        "seed", "piece", *corpus_order
    )
    schema = f"match struct<doc_id long, row_key string, {_MATCH_SCHEMA}>, pending struct<{_OCCURRENCE_SCHEMA}>"
    return store(ordered.mapInArrow(winnowing.extend, schema), "extended-seeds")


def find_repeats(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Find the maximal spans covered by windows of `min_words` words that also occur earlier in the corpus.

    Returns `doc_id`, `row_key`, the word offsets `start` and `end` (exclusive), and `source_id`, an earlier document
    containing part of the span. Words are split on ASCII whitespace and compared verbatim. "Earlier" means in a
    document with a smaller id, or at a lower offset in the same one. Null ids sort last, different texts sharing an id
    are ordered by hash, and rows with the same id and text count as one document.
    """
    winnowing = _Winnowing(min_words, min(anchor_words, min_words))
    pending = _find_seed_occurrences(documents, winnowing)
    match_dfs = []
    # The loop terminates because each pass lengthens the pending seeds, and no seed can be longer than a window.
    while not match_dfs or not pending.isEmpty():
        extended = _extend_seeds(pending, winnowing, group_rows)
        match_dfs.append(extended.select("match.*").filter(col("start").isNotNull()))
        pending = extended.select("pending.*").filter(col("seed").isNotNull())

    doc_window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = functools.reduce(DataFrame.unionByName, match_dfs).withColumn(
        "apart", col("start") >= prev_max_end
    )
    span_id = count_if("apart").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span_groups = matches.withColumn("chain", span_id).groupBy(
        "doc_id", "row_key", "chain"
    )
    span_aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
    )
    return span_groups.agg(*span_aggs).drop("chain")


def _remove_spans(words: Words, text_idx: int, spans: list[dict]) -> bytes:
    """Return the text with the given word spans and their trailing whitespace removed."""
    first_word = words.firsts[text_idx]
    parts = []
    cursor = words.text_starts[text_idx]
    for span in spans:
        parts.append(words.data[cursor : words.starts[first_word + span["start"]]])
        cursor = (
            words.starts[first_word + span["end"]]
            if span["end"] < words.counts[text_idx]
            else words.text_ends[text_idx]
        )
    return b"".join([*parts, words.data[cursor : words.text_ends[text_idx]]])


def remove_repeats(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, and add `n_words` (before removal) and `n_removed`.

    All rows are returned, and whitespace in the remaining text is preserved. Null texts stay null and have zero words.
    Other columns pass through, but existing `n_words` and `n_removed` columns are replaced.
    """
    spans_col = unique_column_name(documents, "repeats")
    repeats = find_repeats(documents, min_words, anchor_words, group_rows)
    doc_spans = repeats.groupBy("row_key").agg(
        array_sort(collect_list(struct("start", "end"))).alias(spans_col)
    )
    annotated = join_annotations(
        documents.drop("n_words", "n_removed"), store(doc_spans, "repeats"), rare=False
    )
    annotated = annotated.withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )
    schema = (
        StructType([*annotated.drop(spans_col).schema])
        .add("n_words", "long")
        .add("n_removed", "long")
    )

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(batch["text"].fill_null(""))
            texts = batch["text"].cast(pa.binary()).to_pylist()
            n_removed = np.zeros(len(batch), np.int64)
            for row, spans in enumerate(batch[spans_col].to_pylist()):
                if spans:
                    texts[row] = _remove_spans(words, row, spans)
                    n_removed[row] = sum(span["end"] - span["start"] for span in spans)
            deduped = batch.set_column(
                batch.schema.get_field_index("text"),
                "text",
                pa.array(texts, pa.string()),
            )
            yield pa.record_batch(
                [*deduped.drop_columns(spans_col).columns, words.counts, n_removed],
                names=schema.names,
            )

    return map_rows(annotated, deduplicate_batches, schema)
