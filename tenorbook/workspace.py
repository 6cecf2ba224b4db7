"""Working data in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written there outlives any executor. It is not removed afterwards, because the lazy results
handed to the caller still read from it; give the folder a retention period.
"""

import functools
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tenorbook-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions may fall back to a temporary folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.conf.get("spark.master").partition("[")[0] not in (
        "local",
        "local-cluster",
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_process_temp_folder().name


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return posixpath.join(
        get_shared_folder(spark), "tenorbook", f"{label}-{uuid.uuid4().hex}"
    )


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob, on any file system that Spark can read."""
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
        glob_path
    )
    return [status.getPath().toString() for status in statuses or []]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back.

    This truncates the lineage and gives the optimizer the table's actual size, so a join broadcasts
    the table only if it really is small.
    """
    path = unique_folder_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
