"""Spark session setup and concurrent execution of actions."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # An amount that overflows must fail the job rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    # Contracts are exploded into monthly rows after the shuffle, so even small partitions are expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the default encoding, this one keeps the statistics needed for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("tenorbook").config(
        map={**SPARK_CONFIG, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
