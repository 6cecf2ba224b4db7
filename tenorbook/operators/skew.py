"""Skew-resistant joins and rankings for data in which one key has a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tenorbook.functions.columns import clip_upper, total
from tenorbook.operators.sizing import spread, estimate_task_count
from tenorbook.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_ROWS = 200_000

_SAMPLE_FRACTION = 0.005
_MAX_HOT_KEYS = 1000
_PIECES_PER_HOT_SIZE = 8
_MAX_SALTS = 100_000
_RANKING_SLICES = 512
_SIEVE_WORDS = 2**20


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the rows fit in `max_bytes`. Size is measured as JSON, which tends to overestimate."""
    return df.agg(total(octet_length(to_json(struct("*"))))).first()[0] <= max_bytes


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match `keys`, using a left semi join on all columns of `keys`."""
    return df.join(keys, keys.columns, "left_semi")


def bitmap_prefilter(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose `key` is in `keys`, plus some false positives, without shuffling `df`.

    Only a bitmap of key hashes is broadcast, regardless of the number of keys. It has 67 million bits, so ten
    million keys give a false positive rate of about 1 in 7.
    """
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType))
    word_index = pmod(shiftright(key_hash, 6), _SIEVE_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(broadcast(bitmap), word_index == col("_word"))
    return joined.filter(col("_bits").bitwiseAND(bit_mask) != 0).drop("_word", "_bits")


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join to a dimension table that has one row per key and is usually, but not always, small.

    The table is materialized once and broadcast if it fits in `max_bytes`. Otherwise `salted_join` is used.
    """
    materialized = materialize(dimension, "lookup")
    if not fits_broadcast(materialized, max_bytes):
        return salted_join(facts, materialized, key)
    return facts.join(broadcast(materialized), key, "left").select(
        *facts.columns, *materialized.drop(key).columns
    )


def _estimate_key_counts(facts: DataFrame, key: str) -> DataFrame:
    sample = facts.select(key).sample(_SAMPLE_FRACTION, seed=0)
    return sample.groupBy(key).agg((count("*") / _SAMPLE_FRACTION).alias("count"))


def _salt_counts_by_key(key_counts: DataFrame, key: str, hot_rows: int) -> dict:
    """Return the number of salt buckets for each key with more than `hot_rows` rows.

    Several buckets can hash to the same partition, so each is sized well below that threshold. At most
    1,000 keys are returned; any other key has less than 0.1% of the rows.
    """
    skew_ratio = col("count") / hot_rows
    hot_key_counts = key_counts.dropna().filter(skew_ratio > 1).orderBy(desc("count"))
    return dict(
        hot_key_counts.select(
            key, clip_upper(ceil(skew_ratio * _PIECES_PER_HOT_SIZE), _MAX_SALTS)
        ).take(_MAX_HOT_KEYS)
    )


def _find_hot_keys(facts: DataFrame, key: str, hot_rows: int) -> list:
    return list(_salt_counts_by_key(_estimate_key_counts(facts, key), key, hot_rows))


def repartition_by_key(
    facts: DataFrame,
    key: str,
    tasks: int,
    reduce_hot_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop null keys and repartition by `key` into `tasks` partitions, so a downstream aggregation needs no shuffle.

    Rows with hot keys first go through `reduce_hot_rows`, which may drop only rows the aggregation would discard.
    Hot keys are estimated from a sample; they affect where rows are compared, never the result.
    """
    non_null_facts = facts.filter(col(key).isNotNull())
    if hot_keys := _find_hot_keys(non_null_facts, key, HOT_KEY_ROWS):
        is_hot = col(key).isin(hot_keys)
        non_null_facts = non_null_facts.filter(~is_hot).unionByName(
            reduce_hot_rows(non_null_facts.filter(is_hot))
        )
    return spread(non_null_facts, key, tasks=tasks)


def preaggregate_hot_keys(
    facts: DataFrame, key: str, sum_columns: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Sum `sum_columns` for hot and null keys, grouping by all other columns, before partitioning by `key`.

    Other rows pass through unchanged, so a task holds aggregation state for only a few keys. Hot keys are
    estimated from a sample; they affect where values are summed, never the totals.
    """
    is_hot = col(key).isNull() | col(key).isin(_find_hot_keys(facts, key, hot_rows))
    hot_groups = facts.filter(is_hot).groupBy(facts.drop(*sum_columns).columns)
    return facts.filter(~is_hot).unionByName(
        hot_groups.agg(*[F.sum(name).alias(name) for name in sum_columns])
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    hot_rows: int = HOT_KEY_ROWS,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join to a dimension table with few rows per key, for facts that cannot be pre-aggregated.

    Rows with hot or null keys are salted across many partitions, and the few matching dimension rows are
    replicated once per salt. Hot keys come from `key_counts` (the `count` of facts per key) if given, or
    otherwise from a sample; they affect where rows are joined, never the result.
    """
    counts = _estimate_key_counts(facts, key) if key_counts is None else key_counts
    salt_map_args = [
        lit(value)
        for entry in _salt_counts_by_key(counts, key, hot_rows).items()
        for value in entry
    ]
    num_salts = (
        when(
            col(key).isin(salt_map_args[::2]), create_map(*salt_map_args)[col(key)]
        ).otherwise(1)
        if salt_map_args
        else lit(1)
    )
    # Salting by partition id distributes even identical rows and is stable across task retries.
    partition_id = spark_partition_id()
    salted = facts.withColumn(
        "_salt",
        when(col(key).isNull(), partition_id).otherwise(partition_id % num_salts),
    )
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    if tasks := estimate_task_count(facts):
        salted, replicated = (
            spread(side, key, "_salt", tasks=tasks) for side in (salted, replicated)
        )
    return salted.join(replicated, [key, "_salt"], how).select(
        *facts.columns, *dimension.drop(key).columns
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int, rank: str
) -> DataFrame:
    """Return the top `n` contracts per group, numbered from 1 in column `rank`. `order` must be a total ordering.

    Each group is ranked within hash buckets first, so the final ranking task sees only each bucket's top `n` rows.
    """

    def take_top_n(candidates: DataFrame, *partition_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= n)

    return take_top_n(
        take_top_n(df, *by, pmod(F.hash("contract_id"), _RANKING_SLICES)), *by
    )
