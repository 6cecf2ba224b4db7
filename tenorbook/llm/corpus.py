"""Shared helpers for corpus operators: table reads, row keys, materialization and joins."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)

from tenorbook.operators.skew import fits_broadcast, salted_join
from tenorbook.workspace import materialize

MAX_BROADCAST_BYTES = 8 * 2**20

_SIEVE_WORDS = 2**18
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> Column:
    """Build a key from the id and a hash of the text, which identifies a document even if its id is null or duplicated."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(coalesce("text", lit(""))))
    )


def held_out() -> Column:
    """Return whether a row is in the holdout set, the third of ids excluded from training. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared directory and have Spark clean up its upstream shuffle files.

    Downstream steps recover from the materialized table, so only one step's shuffle files are on disk at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is within `MAX_BROADCAST_BYTES`."""
    return broadcast(df) if fits_broadcast(df, MAX_BROADCAST_BYTES) else df


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a materialized table, using a broadcast join if it is small and salting otherwise."""
    if fits_broadcast(lookup, MAX_BROADCAST_BYTES):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows with no match in `keys` during the scan. An exact join must follow to remove false positives.

    The keys are hashed into a bitmap, so at most `_SIEVE_WORDS` rows are broadcast regardless of the number of keys.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    candidates = rows.join(broadcast(bitmap), word_index == col("word"))
    return candidates.filter(col("bits").bitwiseAND(bit_mask) != 0).select(rows.columns)


def join_annotations(
    documents: DataFrame, annotations: DataFrame, how: str = "left", rare: bool = True
) -> DataFrame:
    """Join a materialized table with one row per `row_key` to the documents, replacing columns with the same names.

    If `rare` is set, the annotations are broadcast when small enough, which avoids shuffling the texts. The join key
    is computed up front, so each text is hashed once and is not shuffled unless the caller uses it downstream.
    """
    join_key = unique_column_name(documents, "row_key")
    keyed = documents.withColumn(join_key, row_key()).drop(
        *annotations.drop("row_key").columns
    )
    annotations = broadcast_if_small(annotations) if rare else annotations.hint("merge")
    return keyed.join(
        annotations.withColumnRenamed("row_key", join_key), join_key, how
    ).drop(join_key)
