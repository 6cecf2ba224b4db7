"""Predefined queries over a corpus directory, with reference DuckDB SQL for those that can be expressed in SQL.

The directory contains the Parquet table `documents`. Some queries also need `benchmark`, `labels` or `embeddings`.
Results contain digests instead of texts, ids and spans, so that runs are cheap to compare.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tenorbook.llm import (
    decontamination,
    language,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
)
from tenorbook.llm.corpus import held_out, read_table, sanitized_text
from tenorbook.workspace import unique_folder_path

NEIGHBOURS = 5
QUERY_EVERY = 50
SHARDS = 8


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def _span_report(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return each document's `base_spans` counts by kind, their digest, and all of its spans as a string."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(col("base")), 256).alias("base_sha256")
    report = spans_df.withColumn("base", base_spans)
    return report.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document piece."""
    pieces = packing.tokenize_pieces(_read_texts(spark, data_dir))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(w), 10) AS n,
        unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
    FROM words WHERE is_item AND len(w) > 0
), runs AS (
    SELECT id AS doc_id, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM words, (SELECT DISTINCT n FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
          FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM words LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the benchmark items matched in each document."""
    flagged = decontamination.flag_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. The counts and digest exclude obfuscated spans."""
    unobfuscated = F.filter("spans", lambda span: ~span["disguised"])
    return _span_report(
        personal_data.find_personal_data(_read_texts(spark, data_dir)),
        unobfuscated,
        personal_data.PII_TYPES,
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, ranked by inner product after quantisation."""
    vectors = nearest.quantize(read_table(spark, data_dir, "embeddings"))
    return nearest.top_inner_products(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), numbered AS (
    SELECT doc_id, len(w) AS n_words, unnest(w) AS word, unnest(range(len(w))) AS position FROM words
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM numbered
), judged AS (
    SELECT *, position + 20 <= n_words
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS removed FROM judged
), kept AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY position) FILTER (NOT removed) AS text
    FROM marked GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and count words removed per document."""
    normalized_text = trim(
        regexp_replace(sanitized_text(), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = substring_dedup.remove_repeats(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after resharding into eight size-balanced shards with duplicates colocated."""
    old_layout = sharding.one_shard_per_file(
        spark, posixpath.join(data_dir, "documents.parquet")
    )
    new_layout = sharding.reshard(
        spark,
        old_layout,
        [1] * SHARDS,
        unique_folder_path(spark, "shards"),
        copies_together=True,
    )
    return sharding.read_shards(spark, new_layout).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted on the training split (two thirds of the corpus)."""
    filters = language.train_language_filters(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )
    predictions = language.identify_languages(_read_texts(spark, data_dir), filters)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document. The counts and digest cover only the three generic rules."""
    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    generic_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _span_report(
        secret_scan.scan_secrets(_read_texts(spark, data_dir)), generic_spans, kinds
    )


def toxicity_model(documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the training split (two thirds) of `documents` and the labels in `data_dir`."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(
        documents.filter(~held_out()), labels.filter(~held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    documents = _read_texts(spark, data_dir)
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, data_dir))
    is_rejected = (col("score") >= toxicity.REJECT_FROM).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", is_rejected.alias("predicted")
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2)) IF len(w) > 0]) AS s
    FROM words
), shingles AS (
    SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, target FROM reach JOIN links ON other = source
)
SELECT doc_id, len(any_value(s)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    clusters = near_duplicates.cluster_near_duplicates(_read_texts(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id")
