"""A persisted table of current contract terms, updated incrementally from the change feed."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorbook.operators.amendments import (
    clean_updates,
    original_terms,
    precedence,
    get_latest_changes,
)
from tenorbook.schemas import TERM_COLUMNS
from tenorbook.sources.arrivals import get_batch_cutoffs, filter_received_between
from tenorbook.sources.store import KeyedTable


class ContractMaster:
    """The contract master table stored at `path`.

    A change is upserted only if it takes precedence over the current row, and cancelled contracts are kept as
    tombstones. Stale, late-arriving changes therefore cannot overwrite or restore a row, and merges are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["contract_id"])

    def load(self, contracts: DataFrame) -> None:
        """Run the initial load from cleaned contracts. Do nothing if the table is already initialized."""
        if self._table.last_batch() is None:
            self._table.upsert(original_terms(contracts), batch=0)

    def merge(self, updates: DataFrame) -> None:
        """Merge one batch of the raw change feed."""
        changes = clean_updates(updates)
        incoming = get_latest_changes(changes)
        current = self._table.read(matching=changes)
        current_precedence = current.select(
            "contract_id", precedence().alias("to_beat")
        )
        should_upsert = col("to_beat").isNull() | (precedence() > col("to_beat"))
        upserts = (
            incoming.join(current_precedence, "contract_id", "left")
            .filter(should_upsert)
            .drop("to_beat")
        )
        self._table.upsert(upserts, self._table.last_batch() + 1)

    def catch_up(self, updates: DataFrame, num_batches: int) -> None:
        """Merge a backlog of raw updates in batches, in arrival order."""
        for start, end in pairwise([None, *get_batch_cutoffs(updates, num_batches)]):
            self.merge(filter_received_between(updates, start, end))

    def read(self) -> DataFrame:
        """Return non-cancelled contracts with their terms and `last_update_id` (null if never updated)."""
        active = self._table.read().filter(~col("cancelled"))
        return active.select(
            "contract_id", *TERM_COLUMNS, col("update_id").alias("last_update_id")
        )
