"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same hash functions and are interleaved,
with one bit per language in each slot, so a single lookup returns a bitmask of all languages that contain an n-gram.
A text is assigned to the language with the most hits after correcting for expected false positives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
)

from tenorbook.llm.arrays import counts_to_run_ids, window_hashes
from tenorbook.llm.batches import split_batches, with_text_columns
from tenorbook.llm.corpus import store, sanitized_text

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_NGRAM_SIZE = 4
_NUM_HASHES = 3
_BITS_PER_HASH = 64 // _NUM_HASHES
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the lowercase character n-grams of each word, including word boundaries.

    Return the hashes, the text index of each hash, and a mask of the texts that contain letters.
    """
    padding = " " * _NGRAM_SIZE
    code_points = np.frombuffer(
        (padding + padding.join(texts.to_pylist()) + padding).encode("utf-32-le"), "<u4"
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lowercase_table[alphabet] = [
        ord(chr(code).lower()[0]) if chr(code).isalpha() else 0 for code in alphabet
    ]
    letters = lowercase_table[code_points]
    is_letter = letters > 0
    text_ids = counts_to_run_ids(pc.utf8_length(texts).to_numpy() + _NGRAM_SIZE)
    in_word = np.logical_and.reduce(
        [
            is_letter[offset : offset + len(text_ids)]
            for offset in range(1, _NGRAM_SIZE - 1)
        ]
    )
    # Assign each n-gram to the text that contains its second character.
    starts = np.flatnonzero(in_word)
    has_letters = (
        np.bincount(text_ids[is_letter[: len(text_ids)]], minlength=len(texts)) > 0
    )
    return (
        window_hashes(letters, _NGRAM_SIZE)[starts],
        text_ids[starts + 1],
        has_letters,
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, most frequent first. Bit b of `masks[s, slot]` belongs to language 8 * s + b."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(
        self, ngram_hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        slot_mask = np.uint64(self.masks.shape[1] - 1)
        slots = [
            (ngram_hashes >> np.uint64(i * _BITS_PER_HASH) & slot_mask).view(np.int64)
            for i in range(_NUM_HASHES)
        ]
        hits = []
        for filter_group in self.masks:
            masks = np.bitwise_and.reduce([filter_group[slot] for slot in slots])
            hits.append(
                np.bincount(text_ids * 256 + masks, minlength=num_texts * 256).reshape(
                    num_texts, 256
                )
                @ _BITS_OF_BYTE
            )
        hit_rates = (
            np.hstack(hits)[:, : len(self.languages)]
            / np.maximum(np.bincount(text_ids, minlength=num_texts), 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                ngram_hashes, counts = np.unique(
                    _hash_ngrams(chunk["text"])[0], return_counts=True
                )
                columns = [
                    pa.repeat(language, len(ngram_hashes)),
                    ngram_hashes.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])


def train_language_filters(
    documents: DataFrame,
    min_rate: float = 1e-5,
    max_rate_ratio: float = 4.0,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Build per-language Bloom filters of `2 ** slot_bits` slots from the n-grams of texts with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate`, unless it is more than
    `max_rate_ratio` times as frequent in another language. This caps each filter at 1 / `min_rate` n-grams regardless
    of corpus size and excludes quotations from other languages. Languages with no word of at least two letters are
    skipped.
    """
    if not 0 < slot_bits <= _BITS_PER_HASH:
        raise ValueError(
            f"slot_bits must be from 1 to {_BITS_PER_HASH}, not {slot_bits}"
        )
    labelled = documents.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna(subset="lang")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    counts = store(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts"
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    languages = totals.limit(MAX_LANGUAGES + 1).toArrow()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    masks = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    if len(languages):
        indexed_languages = languages.append_column(
            "number", pa.array(range(len(languages)), pa.int32())
        )
        rates = counts.join(
            broadcast(documents.sparkSession.createDataFrame(indexed_languages)), "lang"
        )
        rates = rates.withColumn("rate", col("n") / col("total")).filter(
            col("rate") >= min_rate
        )
        is_typical = col("rate") * max_rate_ratio >= F.max("rate").over(
            Window.partitionBy("gram")
        )
        slots = [
            pmod(shiftrightunsigned("gram", i * _BITS_PER_HASH), lit(2**slot_bits))
            for i in range(_NUM_HASHES)
        ]
        bits = (
            rates.withColumn("typical", is_typical)
            .filter("typical")
            .withColumn("slot", explode(array(*slots)))
        )
        slot_masks = bits.groupBy(shiftright("number", 3), "slot").agg(
            expr("bit_or(shiftleft(1, number % 8))")
        )
        group, slot, mask = (
            column.to_numpy() for column in slot_masks.toArrow().columns
        )
        masks[group, slot] = mask
    fill_ratios = np.array(
        [
            np.mean(masks[lang_id // 8] >> lang_id % 8 & 1)
            for lang_id in range(len(languages))
        ]
    )
    return LanguageFilters(
        languages["lang"].to_pylist(), masks, fill_ratios**_NUM_HASHES
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and its `score`, the fraction (0 to 1) of the text's n-grams found in the predicted language.

    The prediction uses the full text and no other column. Ties go to the more frequent language. Null texts and texts
    without letters get `und` with score 0, as do all texts if `filters` has no languages. Existing `lang_pred` and
    `score` columns are replaced, and all other columns are preserved.
    """
    labels = pa.array([*filters.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> list[pa.Array]:
        ngram_hashes, text_ids, has_letters = _hash_ngrams(texts)
        scores = (
            filters.shares(ngram_hashes, text_ids, len(texts))
            if filters.languages
            else np.zeros((len(texts), 1))
        )
        return [
            labels.take(np.where(has_letters, scores.argmax(axis=1), len(labels) - 1)),
            pa.array(scores.max(axis=1)),
        ]

    return with_text_columns(documents, predict, "lang_pred string, score double")
