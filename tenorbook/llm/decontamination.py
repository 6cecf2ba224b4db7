"""Benchmark decontamination of a training corpus using a positional inverted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    transform,
)

from tenorbook.llm.corpus import skew_safe_join, store, join_annotations
from tenorbook.llm.phrase_index import PhraseIndex, as_term, text_words

WINDOW_WORDS = 10


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the benchmark's distinct word n-grams as `phrase_id`, `terms` and the `item_ids` that contain them.

    An item shorter than `ngram_size` words yields a single phrase, and an item without words yields none.
    """
    items = benchmark.select(
        "item_id", transform(text_words(), as_term).alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = items.select(
        "item_id",
        explode(transform(starts, lambda start: F.slice("words", start, ngram_size))),
    )
    distinct_ngrams = ngrams.groupBy(col("col").alias("terms")).agg(
        collect_set("item_id").alias("item_ids")
    )
    return store(
        distinct_ngrams.withColumn("phrase_id", monotonically_increasing_id()),
        "benchmark-windows",
    )


def _find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    slop: int,
    index: PhraseIndex | None,
) -> DataFrame:
    """Return `n_hit` and `item_ids` per `row_key` for documents that contain a benchmark n-gram."""
    ngrams = extract_benchmark_ngrams(benchmark, ngram_size)
    index = index or PhraseIndex.build(
        documents, ngrams.select(explode("terms").alias("term"))
    )
    ngram_metadata = ngrams.select(
        "phrase_id", size("terms").alias("length"), "item_ids"
    )
    matches = skew_safe_join(
        index.search(ngrams, slop), ngram_metadata, "phrase_id", "inner"
    )

    end = col("start") + col("length")
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        end - greatest("start", F.max(end).over(preceding_window)), lit(0)
    )
    item_ids = array_sort(array_distinct(flatten(collect_set("item_ids"))))
    per_document = matches.withColumn("newly_hit", new_hit_count).groupBy("row_key")
    return store(
        per_document.agg(F.sum("newly_hit").alias("n_hit"), item_ids.alias("item_ids")),
        "benchmark-hits",
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `contaminated` to every row, replacing columns with the same names.

    A word is a hit if it is part of a match of `ngram_size` consecutive words from a benchmark item (`item_id`,
    `text`), ignoring ASCII case. Words may be up to `slop` positions from where they are expected, in which case the
    expected positions count as hits. Null and empty texts have no words. Each row is evaluated on its own text, even
    if its id is null or duplicated. Duplicate items count once. Items with a null id produce hits but are not listed
    in `item_ids`. An empty benchmark matches nothing.

    A full `index` of the documents can be reused across benchmarks. If omitted, only this benchmark's terms are indexed.
    """
    hits = _find_benchmark_matches(documents, benchmark, ngram_size, slop, index)
    empty_item_ids = array().cast(hits.schema["item_ids"].dataType)
    annotated = join_annotations(
        documents.withColumn("n_words", size(text_words()).cast("long")), hits
    )
    return annotated.withColumns(
        {
            "n_hit": least(coalesce("n_hit", lit(0)), "n_words"),
            "item_ids": coalesce("item_ids", empty_item_ids),
            "contaminated": col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the schema unchanged."""
    return join_annotations(
        documents,
        _find_benchmark_matches(documents, benchmark, ngram_size, slop, index).select(
            "row_key"
        ),
        "left_anti",
    )
