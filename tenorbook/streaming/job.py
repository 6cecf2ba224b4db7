"""Base class and contract lookups shared by the streaming jobs."""

import posixpath
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenorbook.sources.store import KeyedTable
from tenorbook.workspace import find_paths, unique_folder_path

FIRST_BATCH = 0


class StoredContracts:
    """A contract lookup table, lazily written to `path` to avoid scanning the full export in every batch."""

    def __init__(self, contracts: DataFrame, path: str):
        self.all, self._path = contracts, path

    def of(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Return the contracts referenced by a batch, or all contracts for the first batch, typically a backfill."""
        return (
            self.all if batch == FIRST_BATCH else self._stored.read(matching=batch_df)
        )

    @cached_property
    def _stored(self) -> KeyedTable:
        table = KeyedTable(self.all.sparkSession, self._path, ["contract_id"])
        table.upsert(self.all, FIRST_BATCH)
        return table


class ContractCompanyLookup(StoredContracts):
    """A lookup from `contract_id` to `company`, written once per run."""

    def __init__(self, contracts: DataFrame):
        super().__init__(
            contracts.select("contract_id", "company"),
            unique_folder_path(contracts.sparkSession, "owners"),
        )


class StreamJob(ABC):
    """Base class for jobs that apply a stream's micro-batches to tables under `folder`.

    To resume, restart the job on the same folder. Spark then replays the unfinished micro-batch with its
    original batch ID. Since `apply` reads only state from earlier batches and table writes are idempotent
    per batch ID, no row is lost or double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return posixpath.join(self.folder, name)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current stored result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as "5 minutes", or with `availableNow` if omitted."""
        checkpoint = self.path("checkpoint")
        # Without a checkpoint, batch IDs would restart at 0 and the tables would skip them as already committed.
        if find_paths(self.spark, self.path("*")) and not find_paths(
            self.spark, checkpoint
        ):
            raise RuntimeError(
                f"{self.folder} has no checkpoint to resume from, and is not empty."
            )
        writer = stream.writeStream.foreachBatch(self.apply)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
