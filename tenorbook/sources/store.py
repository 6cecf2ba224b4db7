"""Parquet tables with idempotent, numbered batch writes, for restartable jobs.

Each batch has its own folder and is committed only once Spark writes its success marker. Writing a
committed batch again is a no-op, and a partially written batch is ignored until it is rewritten.
A table supports only one writer at a time.
"""

import functools
import posixpath
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_set,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tenorbook.functions.columns import coalesce_zero, total
from tenorbook.operators.sizing import spread, estimate_task_count
from tenorbook.operators.skew import MAX_BROADCAST_BYTES, bitmap_prefilter
from tenorbook.workspace import find_paths

SNAPSHOT_INTERVAL = 16
MIN_BUCKETS = 16

_SUCCESS_MARKER = "_SUCCESS"
_BUCKET_COLUMN = "bucket"


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of the rows, which must be distinct. Used to detect changed inputs."""
    return df.agg(
        F.hex(coalesce_zero(bit_xor(xxhash64(to_json(struct("*"))))))
    ).first()[0]


class BatchLog:
    """An append-only table stored at `path/batch=<number>`, further partitioned by `bucket` if that column exists."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._buckets: dict[int, list[int]] = {}

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = find_paths(
            self.spark, posixpath.join(self.path, "batch=*", _SUCCESS_MARKER)
        )
        batch_ids = sorted(
            int(posixpath.dirname(marker).rpartition("=")[2]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def buckets(self, batch: int) -> list[int]:
        """Return the non-empty buckets of a committed batch."""
        if batch not in self._buckets:
            folders = find_paths(
                self.spark, posixpath.join(self._folder(batch), f"{_BUCKET_COLUMN}=*")
            )
            self._buckets[batch] = [
                int(folder.rpartition("=")[2]) for folder in folders
            ]
        return self._buckets[batch]

    def write(self, df: DataFrame, batch: int) -> None:
        """Write a batch unless it is already committed."""
        if not find_paths(
            self.spark, posixpath.join(self._folder(batch), _SUCCESS_MARKER)
        ):
            # Some clusters disable the success marker, but it is required here to commit the batch.
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                self._folder(batch),
                "overwrite",
                _BUCKET_COLUMN if _BUCKET_COLUMN in df.columns else None,
            )
        self._schema = self._schema or df.schema

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, with a `batch` column."""
        folders = [
            self._folder(batch)
            for batch in (self.batches() if batches is None else batches)
        ]
        if not folders:
            raise FileNotFoundError(f"Nothing has been stored at {self.path} yet.")
        self._schema = self._schema or self.spark.read.parquet(folders[0]).schema
        return self._read(folders, self._schema)

    def read_buckets(
        self, partitions: Sequence[tuple[int, int]], schema: StructType
    ) -> DataFrame:
        """Read the given (batch, bucket) partitions, with a `batch` column."""
        bucket_counts = Counter(batch for batch, _ in partitions)
        full_batches = {
            batch
            for batch in bucket_counts
            if bucket_counts[batch] == len(self.buckets(batch))
        }
        bucket_paths = [
            f"{self._folder(batch)}/{_BUCKET_COLUMN}={bucket}"
            for batch, bucket in partitions
            if batch not in full_batches
        ]
        return self._read(
            [*map(self._folder, full_batches), *bucket_paths], schema
        ).drop(_BUCKET_COLUMN)

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema.fields)).add("batch", "long")
        )
        return reader.option("basePath", self.path).parquet(*folders)

    def _folder(self, batch: int) -> str:
        return posixpath.join(self.path, f"batch={batch}")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    An upsert writes only the changed rows; a read takes each key's row from the latest batch. Rows are bucketed by
    the first key column and sorted by key, so a lookup scans only the buckets of the requested keys.
    After `snapshot_every` changes, a bucket is compacted into a snapshot that supersedes its older files.

    The first upsert fixes the number of `buckets`. The default is the largest of the shuffle partition count, the
    estimated task count for the input, and `MIN_BUCKETS`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        buckets: int | None = None,
    ):
        self.key = list(key)
        self._snapshot_every = snapshot_every
        self._buckets_if_new = buckets
        self._fewest_buckets = max(
            MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._layout = BatchLog(spark, posixpath.join(path, "layout"))
        self._changes = BatchLog(spark, posixpath.join(path, "changes"))
        self._snapshots = BatchLog(spark, posixpath.join(path, "snapshots"))

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest upsert's batch ID, optionally `before` a given batch, or None if there is none."""
        return max(self._changes.batches(before), default=None)

    def upsert(self, df: DataFrame, batch: int) -> DataFrame:
        """Insert or replace rows and return them as stored. `df` must have at most one row per key.

        Batch IDs must increase. Replaying a batch is a no-op and returns the rows it originally stored.
        """
        if not self._layout.batches():
            # An empty batch records the schema, and its batch ID encodes the bucket count.
            self._layout.write(
                df.limit(0),
                self._buckets_if_new
                or max(self._fewest_buckets, estimate_task_count(df) or 0),
            )
        self._changes.write(self._in_buckets(df), batch)
        if len(self._changes.batches()) >= self._snapshot_every:
            _, changes = self._parts(batch + 1, set(self._changes.buckets(batch)))
            if to_compact := {
                bucket
                for bucket, batches in changes.items()
                if len(batches) >= self._snapshot_every
            }:
                versions = self._together(self._versions(batch + 1, to_compact))
                self._snapshots.write(self._in_buckets(self._latest(versions)), batch)
        return self._read_parts(
            [], [(batch, bucket) for bucket in self._changes.buckets(batch)]
        ).drop("batch")

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state `before` a given batch.

        If `matching` is given, the table is semi-joined to it on the first key column before deduplication, and the
        result is partitioned by that column.
        """
        versions = (
            self._versions(before)
            if matching is None
            else self._versions_matching(before, matching)
        )
        if len(self._changes.batches(before)) <= 1:
            return versions.select(self._empty.columns)
        return self._latest(self._together(versions) if matching is None else versions)

    @functools.cached_property
    def _empty(self) -> DataFrame:
        return self._layout.read().drop("batch").limit(0)

    @functools.cached_property
    def _bucket(self) -> Column:
        key_type = self._empty.schema[self.key[0]].dataType
        return pmod(
            xxhash64(col(self.key[0]).cast(key_type)), lit(self._layout.batches()[0])
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return spread(
            df.withColumn(_BUCKET_COLUMN, self._bucket), _BUCKET_COLUMN
        ).sortWithinPartitions(_BUCKET_COLUMN, *self.key)

    def _tasks(self, versions: DataFrame) -> int | None:
        num_tasks = estimate_task_count(versions)
        return num_tasks and max(num_tasks, self._layout.batches()[0])

    def _together(self, versions: DataFrame) -> DataFrame:
        # A key's versions are in different files, so map-side aggregation would only waste memory.
        return spread(versions, self.key[0], tasks=self._tasks(versions))

    def _parts(
        self, before: int | None, buckets: Collection[int] | None
    ) -> tuple[dict[int, int], dict[int, list[int]]]:
        """Return two mappings by bucket: the latest snapshot batch, if any, and the change batches after it."""
        snapshots, changes = {}, defaultdict(list)
        for batch in self._snapshots.batches(before):
            snapshots |= {
                bucket: batch
                for bucket in self._snapshots.buckets(batch)
                if buckets is None or bucket in buckets
            }
        for batch in self._changes.batches(before):
            for bucket in self._changes.buckets(batch):
                if (buckets is None or bucket in buckets) and batch > snapshots.get(
                    bucket, -1
                ):
                    changes[bucket].append(batch)
        return snapshots, changes

    def _versions(
        self, before: int | None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        snapshots, changes = self._parts(before, buckets)
        return self._read_parts(
            [(batch, bucket) for bucket, batch in snapshots.items()],
            [
                (batch, bucket)
                for bucket, batches in changes.items()
                for batch in batches
            ],
        )

    def _versions_matching(self, before: int | None, matching: DataFrame) -> DataFrame:
        join_key = self.key[0]
        size_bytes = total(octet_length(to_json(struct(join_key))))
        buckets, min_key, max_key, size_bytes = matching.agg(
            collect_set(self._bucket), F.min(join_key), F.max(join_key), size_bytes
        ).first()
        in_range = self._versions(before, set(buckets)).filter(
            col(join_key).between(lit(min_key), lit(max_key))
        )
        keys = matching.select(join_key)
        num_tasks = self._tasks(in_range)
        if size_bytes <= MAX_BROADCAST_BYTES:
            return spread(
                in_range.join(broadcast(keys), join_key, "left_semi"),
                join_key,
                tasks=num_tasks,
            )
        candidates = spread(
            bitmap_prefilter(in_range, keys, join_key), join_key, tasks=num_tasks
        )
        return candidates.join(
            spread(keys.distinct(), join_key, tasks=num_tasks), join_key, "left_semi"
        )

    def _read_parts(
        self, snapshots: list[tuple[int, int]], changes: list[tuple[int, int]]
    ) -> DataFrame:
        sources = ((self._snapshots, snapshots), (self._changes, changes))
        dfs = [
            log.read_buckets(partitions, self._empty.schema)
            for log, partitions in sources
            if partitions
        ]
        return functools.reduce(
            DataFrame.unionByName, dfs or [self._empty.withColumn("batch", lit(0))]
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "batch").alias(name)
            for name in self._empty.columns
            if name not in self.key
        ]
        return (
            versions.groupBy(*self.key)
            .agg(F.max("batch"), *latest_values)
            .select(self._empty.columns)
        )
