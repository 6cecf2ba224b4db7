"""Positional inverted index of a corpus, with phrase and proximity search. Runs no Python code on executors."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    translate,
    when,
)

from tenorbook.llm.corpus import (
    skew_safe_join,
    row_key,
    prefilter_by_keys,
    store,
    sanitized_text,
)

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed individually because Java's
# regex engine uses a lookup table for single characters but tests ranges sequentially.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_MATCH_KEY = ["phrase_id", "row_key", "start"]


def text_words() -> Column:
    """Extract the words of the `text` column, preserving case. Null text produces an empty array."""
    return regexp_extract_all(sanitized_text(), lit(_WORD), 0)


def as_term(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing A-Z. All other characters are unchanged."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Materialized postings, each with a `term`, a document's `row_key`, and a 0-based word `position`."""

    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PhraseIndex":
        """Index the full text of each document. A `vocabulary` of `term`s limits search to phrases of those terms."""
        words = documents.select(row_key().alias("row_key"), "text").select(
            "row_key", posexplode(text_words()).alias("position", "word")
        )
        postings = words.select(
            as_term(col("word")).alias("term"), "row_key", "position"
        )
        if vocabulary is not None:
            postings = prefilter_by_keys(postings, vocabulary.select("term"))
        return cls(store(postings, "postings"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return every match of `phrases` (`phrase_id`, `terms`) as `phrase_id`, `row_key` and `start`.

        Candidate start positions are the postings of a phrase's rarest term, minus that term's offset in the phrase.
        They are intersected with the offset-adjusted postings of the second rarest term, and the few remaining
        candidates with those of all other terms. Each term may be up to `slop` words from its expected position
        relative to the rarest term. Duplicate rows produce duplicate matches.
        """
        phrase_terms = self._slots_by_rarity(phrases)
        rarest_terms = phrase_terms.filter(col("rarity") == 1)
        anchor_postings = skew_safe_join(self.postings, rarest_terms, "term", "inner")
        candidates = anchor_postings.select(
            "phrase_id", "row_key", (col("position") - col("offset")).alias("start")
        )
        for rarity_filter in (col("rarity") == 2, col("rarity") > 2):
            candidates = self._intersect(
                store(candidates, "phrase-starts"),
                phrase_terms.filter(rarity_filter),
                slop,
            )
        return store(candidates, "phrase-matches")

    def _slots_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase and `offset`, with its `term` and `rarity` rank in the phrase (1 is rarest)."""
        phrase_terms = phrases.select(
            "phrase_id", posexplode("terms").alias("offset", "term")
        )
        term_counts = store(
            prefilter_by_keys(self.postings, phrase_terms.select("term"))
            .groupBy("term")
            .count(),
            "term-counts",
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked = skew_safe_join(phrase_terms, term_counts, "term").withColumn(
            "rarity", row_number().over(rarity_window)
        )
        return store(ranked.drop("count"), "phrase-slots")

    def _intersect(
        self, candidates: DataFrame, phrase_terms: DataFrame, slop: int
    ) -> DataFrame:
        """Keep the candidates that have a matching posting for each of their phrase's terms in `phrase_terms`."""
        expected = skew_safe_join(
            candidates, phrase_terms, "phrase_id", "inner"
        ).withColumn("position", col("start") + col("offset"))
        postings = prefilter_by_keys(
            prefilter_by_keys(self.postings, candidates.select("row_key")),
            phrase_terms.select("term"),
        )
        if slop:
            slop_positions = sequence(col("position") - slop, col("position") + slop)
            postings = postings.withColumn("position", explode(slop_positions))
        unmatched = expected.join(
            postings, ["row_key", "position", "term"], "left_anti"
        )
        return candidates.join(unmatched.select(_MATCH_KEY), _MATCH_KEY, "left_anti")
