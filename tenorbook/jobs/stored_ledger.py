"""A persisted ledger that is updated incrementally with new and late-arriving payments."""

import posixpath
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tenorbook.functions.columns import coalesce_zero
from tenorbook.functions.money import micros_to_cents
from tenorbook.operators.delinquency import missed_streaks
from tenorbook.operators.ledger import (
    select_billing_terms,
    financed_ledger,
    ledger_amounts,
    paid_in_month,
    build_payment_history,
    join_payment_history,
)
from tenorbook.sources.arrivals import get_batch_cutoffs, filter_received_between
from tenorbook.sources.store import BatchLog, KeyedTable, fingerprint
from tenorbook.sources.tables import SOURCE_FILE

_KEY = ["contract_id", "month"]
# Payments are stored unrounded because only the monthly total may be rounded. A month that is removed from its
# contract's schedule becomes a tombstone row in which all of these columns are null.
_VALUES = ("age", "due_cents", "paid_micros", "consec_missed")

# A delivery's `files` are merged in `len(cutoffs) + 1` batches. If `replaces` is set, it supersedes all earlier
# deliveries. `terms` is the fingerprint of the contracts' billing terms when the delivery was logged.
_DELIVERY_SCHEMA = (
    "files array<string>, cutoffs array<string>, replaces boolean, terms string"
)


class StoredLedger:
    """The ledger stored at `path`.

    Each refresh first records the new payment files and their batch cutoffs in a write-ahead log. An interrupted
    refresh resumes from that log, so every row of every file is merged exactly once, regardless of its arrival time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _KEY)
        self._deliveries = BatchLog(spark, posixpath.join(path, "deliveries"))

    def refresh(
        self,
        contracts: DataFrame,
        payments: DataFrame,
        load_until: datetime,
        max_batches: int,
    ) -> None:
        """Update the ledger to match a full rebuild from `payments`, which must have a `source_file` column.

        The initial load covers payments received before `load_until`. The rest, and any files added later, are merged
        in up to `max_batches` batches in arrival order. If a merged file was modified or deleted, or the billing terms
        changed, the whole ledger is recomputed and the rows that differ are upserted.
        """
        merged_files, previous_terms = set(), None
        for delivery in self._noted():
            self._merge(delivery, contracts, payments)
            merged_files = {
                *delivery.files,
                *([] if delivery.replaces else merged_files),
            }
            previous_terms = delivery.terms
        current_files = {
            file for (file,) in payments.select(SOURCE_FILE).distinct().collect()
        }
        last_batch = self._table.last_batch()
        terms = fingerprint(select_billing_terms(contracts))
        if last_batch is None:
            incremental_cutoffs = get_batch_cutoffs(
                filter_received_between(payments, load_until, None), max_batches
            )[:-1]
            delivery = self._note(
                0, terms, current_files, [load_until, *incremental_cutoffs]
            )
        elif merged_files - current_files or terms != previous_terms:
            delivery = self._note(
                last_batch + 1, terms, current_files, [], replaces=True
            )
        elif new_files := current_files - merged_files:
            delivery = self._note(
                last_batch + 1,
                terms,
                new_files,
                get_batch_cutoffs(
                    _filter_by_source_files(payments, new_files), max_batches
                )[:-1],
            )
        else:
            return
        self._merge(delivery, contracts, payments)

    def read(self) -> DataFrame:
        """Return the ledger in dollars. `restated` flags rows added, or changed in payment or streak, since the initial load."""
        ledger = self._billed().withColumn("paid_cents", micros_to_cents("paid_micros"))
        is_unchanged = (col("paid_cents") == col("loaded_cents")) & (
            col("consec_missed") == col("loaded_streak")
        )
        restated = coalesce(~is_unchanged, lit(True)).alias("restated")
        return ledger.select(*_KEY, *ledger_amounts(), "consec_missed", restated)

    def _billed(self, matching: DataFrame | None = None) -> DataFrame:
        return self._table.read(matching=matching).filter(col("age").isNotNull())

    def _noted(self) -> list[Row]:
        return (
            self._deliveries.read().orderBy("batch").collect()
            if self._deliveries.batches()
            else []
        )

    def _note(
        self,
        batch_id: int,
        terms: str,
        files: set[str],
        cutoff_times: Sequence[datetime],
        replaces: bool = False,
    ) -> Row:
        cutoffs = [cutoff.isoformat() for cutoff in cutoff_times]
        entry = {
            "files": sorted(files),
            "cutoffs": cutoffs,
            "replaces": replaces,
            "terms": terms,
        }
        self._deliveries.write(
            self._deliveries.spark.createDataFrame([entry], _DELIVERY_SCHEMA).coalesce(
                1
            ),
            batch_id,
        )
        return Row(batch=batch_id, **entry)

    def _merge(self, delivery: Row, contracts: DataFrame, payments: DataFrame) -> None:
        """Upsert a delivery's batches, skipping those that are already committed."""
        intervals = pairwise(
            [None, *map(datetime.fromisoformat, delivery.cutoffs), None]
        )
        last_batch = self._table.last_batch()
        for batch_id, (since, until) in enumerate(intervals, start=delivery.batch):
            if last_batch is None or batch_id > last_batch:
                batch_payments = filter_received_between(
                    _filter_by_source_files(payments, delivery.files), since, until
                )
                if delivery.replaces:
                    updates = self._rebuilt(contracts, batch_payments)
                else:
                    updates = (
                        self._restated(batch_payments)
                        if batch_id
                        else _build_initial_ledger(contracts, batch_payments)
                    )
                self._table.upsert(updates, batch_id)

    def _rebuilt(self, contracts: DataFrame, payments: DataFrame) -> DataFrame:
        """Diff a full rebuild against the stored ledger and return the inserts, updates and tombstones."""
        stored = (
            self._table.read().withColumn("stored", struct(*_VALUES)).drop(*_VALUES)
        )
        joined = (
            _build_initial_ledger(contracts, payments)
            .select(*_KEY, *_VALUES)
            .join(stored, _KEY, "full")
        )
        return joined.filter(~struct(*_VALUES).eqNullSafe(col("stored"))).drop("stored")

    def _restated(self, new_payments: DataFrame) -> DataFrame:
        """Apply new payments and return the ledger rows that change. Only the affected contracts are recomputed."""
        stored = self._billed(matching=new_payments)
        updated = (
            join_payment_history(stored, build_payment_history(new_payments))
            .withColumns(
                {
                    "added": coalesce_zero(paid_in_month("month")),
                    "old_streak": col("consec_missed"),
                }
            )
            .withColumn("paid_micros", col("paid_micros") + col("added"))
        )
        restated = missed_streaks(
            updated.withColumn("paid_cents", micros_to_cents("paid_micros"))
        )
        changed = restated.filter(
            (col("added") != 0) | (col("consec_missed") != col("old_streak"))
        )
        return changed.select(stored.columns)


def _filter_by_source_files(
    payments: DataFrame, files: Sequence[str] | set[str]
) -> DataFrame:
    return payments.filter(col(SOURCE_FILE).isin(sorted(files)))


def _build_initial_ledger(contracts: DataFrame, payments: DataFrame) -> DataFrame:
    baseline_cols = (
        col("paid_cents").alias("loaded_cents"),
        col("consec_missed").alias("loaded_streak"),
    )
    return missed_streaks(financed_ledger(contracts, payments)).select(
        *_KEY, *_VALUES, *baseline_cols
    )
