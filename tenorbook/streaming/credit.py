"""Live credit metrics from the stream of cleaned payments.

Each job stores one account per contract ID, with its payment history. A micro-batch updates the affected
accounts, and the batch operators then run on only those accounts.
"""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_zip_with, zip_with
from pyspark.sql.streaming import StreamingQuery

from tenorbook.functions.columns import coalesce_zero
from tenorbook.functions.money import micros_to_cents
from tenorbook.operators.cleaning import (
    coerce_dates,
    with_contract_calendar,
    dedupe_first,
)
from tenorbook.operators.collection import collection_rate
from tenorbook.operators.delinquency import latest_delinquency_status, missed_streaks
from tenorbook.operators.first_payment import fpd_flags
from tenorbook.operators.ledger import (
    HISTORY_COLUMN,
    build_account_ledger,
    select_billing_terms,
    paid_in_month,
    build_payment_history,
    join_payment_history,
)
from tenorbook.policy import AS_OF, BY_COMPANY, COLLECTIONS_THROUGH, FPD_CUTOFF_DAY
from tenorbook.schemas import TERM_COLUMNS
from tenorbook.sources.store import KeyedTable, fingerprint
from tenorbook.streaming.job import FIRST_BATCH, StoredContracts, StreamJob

_PREVIOUS_HISTORY_COLUMN = "paid_before_batch"


def _merge_payments(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Merge payments into account histories, keeping the previous history in its own column. New IDs add accounts."""
    new_history = build_payment_history(payments).select("contract_id", HISTORY_COLUMN)
    previous_history = (
        col(HISTORY_COLUMN)
        if HISTORY_COLUMN in accounts.columns
        else lit(None).cast(new_history.schema[HISTORY_COLUMN].dataType)
    )
    joined_df = join_payment_history(
        accounts.withColumn(_PREVIOUS_HISTORY_COLUMN, previous_history).drop(
            HISTORY_COLUMN
        ),
        new_history,
        "full",
    )

    def sum_monthly_amounts(_: Column, old: Column, new: Column) -> Column:
        return coalesce(
            zip_with(old, new, lambda a, b: coalesce(a + b, a, b)), old, new
        )

    merged_history = map_zip_with(
        _PREVIOUS_HISTORY_COLUMN, HISTORY_COLUMN, sum_monthly_amounts
    )
    return joined_df.withColumn(
        HISTORY_COLUMN,
        coalesce(merged_history, HISTORY_COLUMN, _PREVIOUS_HISTORY_COLUMN),
    )


class _AccountJob(StreamJob):
    """Base class for jobs that derive a report from stored accounts and settings such as the reporting date.

    The report path encodes those settings. A job that resumes with different settings therefore finds a stale or
    missing report, and recomputes it from all accounts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        report_name: str,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, folder)
        self._accounts = KeyedTable(spark, self.path("accounts"), ["contract_id"])
        self._report = KeyedTable(spark, self.path(report_name), key, buckets=buckets)

    @abstractmethod
    def _touched_accounts(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Return the updated state of the accounts affected by a batch."""

    @abstractmethod
    def _report_on(self, accounts: DataFrame) -> DataFrame:
        """Compute the report for the given accounts."""

    def _report_changes(self, updated_accounts: DataFrame, batch: int) -> DataFrame:
        """Return the rows to upsert into a report that was up to date before this batch."""
        return self._report_on(updated_accounts)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        updated_accounts = self._accounts.upsert(
            self._touched_accounts(batch_df, batch), batch
        )
        if self._report.last_batch(before=batch) == batch - 1:
            self._report.upsert(self._report_changes(updated_accounts, batch), batch)
        else:
            self._report.upsert(
                self._report_on(self._accounts.read(before=batch + 1)), batch
            )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        # Recompute a stale report now, since no micro-batch runs unless new files arrive.
        if (latest_batch := self._accounts.last_batch()) != self._report.last_batch():
            self._report.upsert(self._report_on(self._accounts.read()), latest_batch)
        return super().start(stream, every)

    def read(self) -> DataFrame:
        return self._report.read()


class _BookJob(_AccountJob):
    """Base class for jobs that report on a given loan book.

    Accounts hold only payments, including those for IDs not yet in the book. The report path includes a fingerprint
    of `terms`, so a job that resumes with added, removed or changed contracts recomputes its report.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        terms: DataFrame,
        report_name: str,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        version = f"terms={fingerprint(terms)}"
        super().__init__(spark, folder, f"{report_name}/{version}", key, buckets)
        self._terms = StoredContracts(terms, self.path(f"contracts/{version}"))

    def _touched_accounts(self, batch_df: DataFrame, batch: int) -> DataFrame:
        existing_accounts = (
            batch_df.select("contract_id").limit(0)
            if batch == FIRST_BATCH
            else self._accounts.read(batch, batch_df)
        )
        return _merge_payments(
            existing_accounts, batch_df.filter(col("contract_id").isNotNull())
        )

    def _whole_book(self, accounts: DataFrame) -> DataFrame:
        return join_payment_history(self._terms.all, accounts)

    def _touched_contracts(self, updated_accounts: DataFrame, batch: int) -> DataFrame:
        return join_payment_history(
            self._terms.of(updated_accounts, batch), updated_accounts
        )


class LiveCollectionRate(_BookJob):
    """Maintain the contracts' monthly collection rate, including months with no payments."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        contracts: DataFrame,
        by: Sequence[str] = BY_COMPANY,
        through: date = COLLECTIONS_THROUGH,
    ):
        report_name = f"collection_rate/by={'-'.join(by)}/through={through}"
        super().__init__(
            spark,
            folder,
            select_billing_terms(contracts, by),
            report_name,
            [*by, "month"],
            buckets=1,
        )
        self._by, self._through = by, through

    def _report_on(self, accounts: DataFrame) -> DataFrame:
        return collection_rate(
            build_account_ledger(self._whole_book(accounts), self._through),
            self._by,
            self._through,
        )

    def _report_changes(self, updated_accounts: DataFrame, batch: int) -> DataFrame:
        deltas = self._gains(
            build_account_ledger(
                self._touched_contracts(updated_accounts, batch), self._through
            )
        )
        amounts = self._reported_before(batch).unionByName(
            deltas, allowMissingColumns=True
        )
        return collection_rate(amounts, self._by, self._through)

    def _gains(self, ledger: DataFrame) -> DataFrame:
        """Return the batch's change to each monthly total, since rounding applies to totals rather than payments."""
        previous_cents = micros_to_cents(
            coalesce_zero(paid_in_month("month", _PREVIOUS_HISTORY_COLUMN))
        )
        return ledger.select(
            *self._report.key, (col("paid_cents") - previous_cents).alias("paid_cents")
        )

    def _reported_before(self, batch: int) -> DataFrame:
        return self._report.read(before=batch).select(
            *self._report.key,
            (col("expected_payment") * 100).cast("long").alias("due_cents"),
            (col("total_paid") * 100).cast("long").alias("paid_cents"),
        )


class LiveDelinquency(_BookJob):
    """Maintain each contract's missed-payment streak at `as_of`.

    A late payment can cure an earlier month, and a refund can make one delinquent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        contracts: DataFrame,
        as_of: date = AS_OF,
    ):
        super().__init__(
            spark,
            folder,
            select_billing_terms(contracts),
            f"delinquency/as_of={as_of}",
            ["contract_id"],
        )
        self._as_of = as_of

    def _report_on(self, accounts: DataFrame) -> DataFrame:
        return self._standing(self._whole_book(accounts))

    def _report_changes(self, updated_accounts: DataFrame, batch: int) -> DataFrame:
        return self._standing(self._touched_contracts(updated_accounts, batch))

    def _standing(self, accounts: DataFrame) -> DataFrame:
        return latest_delinquency_status(
            missed_streaks(build_account_ledger(accounts, self._as_of))
        )


class FirstPaymentWatch(_AccountJob):
    """Track contracts in first-payment default by `as_of`, from the two streams combined by `events`.

    A payment may arrive before its contract, a contract row with a lower `line_no` replaces the stored
    one, and a late-arriving payment can clear a default.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date = AS_OF,
        fpd_cutoff_day: int = FPD_CUTOFF_DAY,
    ):
        super().__init__(
            spark,
            folder,
            f"defaults/as_of={as_of}/cutoff_day={fpd_cutoff_day}",
            ["contract_id"],
        )
        self._as_of = as_of
        self._fpd_cutoff_day = fpd_cutoff_day

    @staticmethod
    def events(raw_contracts: DataFrame, payments: DataFrame) -> DataFrame:
        """Union contract rows and cleaned payments into this job's input stream."""
        terms = coerce_dates(
            raw_contracts.select(
                col("contractid").alias("contract_id"), "line_no", *TERM_COLUMNS
            )
        )
        amounts = payments.select("contract_id", "pay_month", "total_paid")
        return terms.unionByName(amounts, allowMissingColumns=True).filter(
            col("contract_id").isNotNull()
        )

    def _touched_accounts(self, batch_df: DataFrame, batch: int) -> DataFrame:
        lookup_keys = None if batch == FIRST_BATCH else batch_df
        is_contract = col("line_no").isNotNull()
        return _merge_payments(
            self._sign(batch_df.filter(is_contract), lookup_keys, batch),
            batch_df.filter(~is_contract),
        )

    def _report_on(self, accounts: DataFrame) -> DataFrame:
        """Return one row per account. Accounts not in default get a null shortfall, which `read` filters out."""
        flags = fpd_flags(with_contract_calendar(accounts, self._fpd_cutoff_day))
        shortfall = (col("expected_payment") - col("fpd_total_paid")).alias("shortfall")
        in_default = flags.filter(col("fpd_flag") & (col("fpd_month") <= self._as_of))
        defaults = in_default.select("contract_id", "company", "fpd_month", shortfall)
        return accounts.select("contract_id").join(defaults, "contract_id", "left")

    def _sign(
        self, contract_rows: DataFrame, lookup_keys: DataFrame | None, batch: int
    ) -> DataFrame:
        """Return the affected accounts, each with the terms from its lowest `line_no` so far, if any."""
        new_terms = contract_rows.select("contract_id", "line_no", *TERM_COLUMNS)
        if lookup_keys is None:
            return dedupe_first(new_terms, ["contract_id"], "line_no")
        existing_accounts = self._accounts.read(batch, lookup_keys)
        candidate_terms = new_terms.unionByName(
            existing_accounts.select(new_terms.columns).dropna(subset=["line_no"])
        )
        terms = dedupe_first(candidate_terms, ["contract_id"], "line_no")
        return join_payment_history(
            terms, existing_accounts.select("contract_id", HISTORY_COLUMN), "full"
        )

    def read(self) -> DataFrame:
        return super().read().filter(col("shortfall").isNotNull())
