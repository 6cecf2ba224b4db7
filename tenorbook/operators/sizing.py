"""Shuffle partition sizing based on input size.

Spark sizes a task by the bytes it receives. That underestimates tasks that explode each contract into months and
sort them, so those stages use one task per fixed amount of stored input instead.
"""

import math

from pyspark.sql import Column, DataFrame

# Roughly the Parquet size of the payments for 30,000 contracts.
INPUT_BYTES_PER_TASK = 4 * 2**20

_CLEARLY_LARGER = 1.5


def input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the tables that `df` reads from plan statistics, without running a job."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)


def estimate_task_count(df: DataFrame, *joined_dfs: DataFrame) -> int | None:
    """Estimate the task count from the input size of `df`, or return None if Spark already uses at least that many.

    The `joined_dfs` share this task count. One of them determines it only if it is significantly larger than `df`,
    because a different partition count makes the join reshuffle `df`.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df_bytes = input_bytes(df)
    max_joined_bytes = max(map(input_bytes, joined_dfs), default=0)
    required_tasks = math.ceil(
        (
            max_joined_bytes
            if max_joined_bytes > df_bytes * _CLEARLY_LARGER
            else df_bytes
        )
        / INPUT_BYTES_PER_TASK
    )
    if required_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return None
    # A join would shuffle the rows again if they had fewer partitions than configured.
    return max(required_tasks, shuffle_partitions)


def spread(df: DataFrame, *keys: Column | str, tasks: int | None = None) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, defaulting to `estimate_task_count`."""
    tasks = tasks or estimate_task_count(df)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
