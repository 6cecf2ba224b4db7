"""Access to a loan book's source tables and the base DataFrames used by the analyses."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tenorbook.operators.cleaning import (
    clean_contracts,
    clean_payments,
    coerce_dates,
    with_contract_calendar,
)
from tenorbook.operators.delinquency import missed_streaks
from tenorbook.operators.ledger import (
    build_account_ledger,
    filter_on_book,
    build_payment_history,
    join_payment_history,
)
from tenorbook.operators.sizing import estimate_task_count
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.schemas import CONTRACT_UPDATES, CONTRACTS, PAYMENTS, Layout
from tenorbook.sources.tables import read_table, stream_table, table_path


@dataclass(frozen=True)
class LoanBook:
    """The Parquet tables in `data_dir`. Tables are opened lazily, and opening a large table samples its ids."""

    spark: SparkSession
    data_dir: str
    options: Options = DEFAULT_OPTIONS

    def raw(self, layout: Layout, with_source: bool = False) -> DataFrame:
        """Read a raw table, optionally adding a `source_file` column."""
        return read_table(
            self.spark, table_path(self.data_dir, layout), layout, with_source
        )

    def stream(self, layout: Layout) -> DataFrame:
        """Read a table as a streaming file source."""
        return stream_table(self.spark, table_path(self.data_dir, layout), layout)

    @cached_property
    def _contract_export(self) -> DataFrame:
        return self.raw(CONTRACTS)

    def contracts_in(self, num_partitions: int | None) -> DataFrame:
        """Return `contracts` in `num_partitions` partitions, so a co-partitioned join avoids another shuffle."""
        cleaned = clean_contracts(
            self._contract_export,
            formats=self.options.date_formats,
            tasks=num_partitions,
        )
        return with_contract_calendar(cleaned, self.options.fpd_cutoff_day)

    @cached_property
    def contracts(self) -> DataFrame:
        """The cleaned contracts with their calendar columns."""
        return self.contracts_in(None)

    @cached_property
    def payments(self) -> DataFrame:
        """The cleaned payments."""
        return clean_payments(self.raw(PAYMENTS), self.options.date_formats)

    @cached_property
    def updates(self) -> DataFrame:
        """The contract change feed, with parsed dates."""
        return coerce_dates(self.raw(CONTRACT_UPDATES), self.options.date_formats)

    @cached_property
    def history(self) -> DataFrame:
        """The monthly payment history for each contract id."""
        return build_payment_history(self.payments)

    def ledger_tasks(self, *joined_dfs: DataFrame) -> int | None:
        """Estimate the ledger's task count. Contracts are included because unpaid months also produce ledger rows."""
        return estimate_task_count(self.payments, self._contract_export, *joined_dfs)

    @cached_property
    def accounts(self) -> DataFrame:
        """The contracts joined to their payment history."""
        return join_payment_history(
            self.contracts_in(self.ledger_tasks()), self.history
        )

    def ledger(self, through: date | Column | None = None) -> DataFrame:
        """Return amounts due and paid per financed contract and month, up to the schedule end or `through`."""
        return build_account_ledger(self.accounts, through)

    def on_book(self, through: date | Column | None = None) -> DataFrame:
        """Return ledger rows for months that start within the contract's tenor."""
        return filter_on_book(self.ledger(through))

    def streaks(self, through: date | Column | None = None) -> DataFrame:
        """Return the ledger with streaks of consecutive missed months."""
        return missed_streaks(self.ledger(through))
