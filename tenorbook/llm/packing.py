"""Pack documents into training sequences using bounded-space online best-fit bin packing.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into lanes, and each lane is
packed as a stream with a fixed number of open sequences, so task memory is independent of partition size
(Csirik and Johnson, "Bounded space on-line bin packing: best is better than first", 2001).
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from tenorbook.llm.arrays import (
    counts_to_run_ids,
    lookup_sorted,
    concat_ranges,
    find_runs,
)
from tenorbook.llm.batches import to_list_array, pack_binary_array, split_batches
from tenorbook.llm.corpus import store, sanitized_text
from tenorbook.llm.words import Words

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
OPEN_BINS = 256
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_WAVES_PER_LANE = 64
_TOKENIZE_BATCH_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 2**21
_WORDS_PER_CALL = 1024


class _Encoder:
    """Encodes texts as token ids. If the tokenizer discards whitespace, each word's ids are cached by 64-bit hash."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget_words()
        probe = " one\ttwo,  3\r\n\v\ffour "
        self._by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        if self._by_word:
            # Words never contain a newline, so it can serve as a separator token after each word.
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            token_ids = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(token_ids), np.array([len(ids) for ids in token_ids])
        if len(self._hashes) > _MAX_CACHED_WORDS:
            self._forget_words()
        words = Words(texts)
        cache_indices = self._learn(words)
        tokens = self._word_ids.take(cache_indices)
        return tokens.values.to_numpy(), np.diff(
            tokens.offsets.to_numpy()[np.append(words.firsts, len(tokens))]
        )

    def _forget_words(self) -> None:
        # Sorted hashes of the cached words, and each word's index into `_word_ids`.
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _learn(self, words: Words) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        hashes = words.hashes()
        order = np.argsort(hashes)
        run_starts, run_lengths = find_runs(hashes[order])
        unique_indices = order[run_starts]
        cache_misses = unique_indices[
            lookup_sorted(self._hashes, hashes[unique_indices]) == len(self._hashes)
        ]
        spans = zip(
            words.starts[cache_misses].tolist(), words.ends[cache_misses].tolist()
        )
        encoded = self._encode_words(
            [words.data[start:end].decode() for start, end in spans]
        )
        insert_positions = np.searchsorted(self._hashes, hashes[cache_misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[cache_misses])
        self._entries = np.insert(
            self._entries,
            insert_positions,
            len(self._word_ids) + np.arange(len(cache_misses)),
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        cache_indices = np.empty(len(hashes), np.int32)
        cache_indices[order] = np.repeat(
            self._entries[np.searchsorted(self._hashes, hashes[unique_indices])],
            run_lengths,
        )
        return cache_indices

    def _encode_words(self, words: list[str]) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            token_ids = np.array(
                self._ids("\n".join(words[start : start + _WORDS_PER_CALL]) + "\n"),
                np.uint32,
            )
            is_separator = token_ids == token_ids[-1]
            yield to_list_array(
                token_ids[~is_separator],
                np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and split the tokens into pieces of at most `sequence_length`.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). The tokenizer file defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR` and is read on the driver. A null
    or empty text produces one piece containing only `eos_token_id`. Rows with null or duplicate ids are tokenized
    like any other, and other columns are ignored.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _Encoder(worker_state.value["definition"])
        for batch in split_batches(batches, _TOKENIZE_BATCH_BYTES):
            token_ids, token_counts = worker_state.value["encoder"].encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_token_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // sequence_length)
            row_indices = counts_to_run_ids(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * sequence_length,
                sequence_length,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * sequence_length,
                    "length": lengths,
                    "ids": pack_binary_array(
                        token_ids.astype("<u4", copy=False), lengths
                    ),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class BestFitPacker:
    """Online best-fit bin packer that keeps at most `open_bins` bins open.

    A bitset tracks free space: bit n is set if some open bin has exactly n free slots. The best fit for an item is the
    lowest set bit at or above its length. When the limit is exceeded, the fullest bin (the lowest set bit) is closed.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._may_open = open_bins
        self._next_bin = 0
        self._free_spaces = 0
        self._bins_by_free_space: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset within it."""
        if self._free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id = self._next_bin
            free_space = self._capacity
            self._next_bin += 1
        if free_space > length:
            self._bins_by_free_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._may_open -= 1
            if self._may_open < 0:
                self._take_tightest(0)
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        candidate_bits = self._free_spaces >> length
        free_space = length + (candidate_bits & -candidate_bits).bit_length() - 1
        bins = self._bins_by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._may_open += 1
        return bins.pop(), free_space


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Assign each piece from `tokenize_pieces` a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Each lane (partition) is processed in waves (hash buckets) of about `open_bins` sequences. Each wave is sorted by
    descending length, so short pieces arrive while the bins they can fill are still open. Ties are broken by `doc_id`
    and `piece`, making the result independent of input partitioning. Duplicate pieces are each packed. Existing
    `sequence_id` and `offset` columns are replaced and all others are preserved. Empty input produces an empty result.
    """
    stored_pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    total_tokens, max_length = stored_pieces.agg(
        F.sum("length"), F.max("length")
    ).first()
    if (max_length or 0) > sequence_length:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit into a sequence of {sequence_length}."
        )
    n_buckets = max(1, math.ceil((total_tokens or 0) / (sequence_length * open_bins)))
    n_partitions = math.ceil(
        n_buckets / min(math.isqrt(n_buckets), _MAX_WAVES_PER_LANE)
    )
    bucket = pmod(xxhash64("doc_id", "piece", "length"), lit(n_buckets))
    sorted_pieces = (
        stored_pieces.select(
            (bucket % n_partitions).alias("lane"),
            bucket.alias("wave"),
            struct("*").alias("row"),
        )
        .repartitionById(n_partitions, col("lane").cast("int"))
        .sortWithinPartitions(
            "lane", "wave", desc("row.length"), "row.doc_id", "row.piece"
        )
    )
    output_schema = (
        StructType([*stored_pieces.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition_id, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            lengths = batch["row"].field("length").to_pylist()
            for index, (partition_id, length) in enumerate(
                zip(batch["lane"].to_pylist(), lengths)
            ):
                if partition_id != current_partition_id:
                    current_partition_id = partition_id
                    packer = BestFitPacker(sequence_length, open_bins)
                bin_id, offset = packer.place(length)
                assignments[:, index] = bin_id * n_partitions + partition_id, offset
            yield pa.record_batch(
                [*batch["row"].flatten(), *assignments], names=output_schema.names
            )

    return sorted_pieces.mapInArrow(pack_partition, output_schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, `length`, and the `doc_ids` and `offsets` of its pieces in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    return grouped.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
