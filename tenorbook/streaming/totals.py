"""Running totals of the stream of cleaned payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
)

from tenorbook.functions.dates import month_start, utc_date
from tenorbook.operators.ledger import monthly_actuals, monthly_totals
from tenorbook.sources.store import KeyedTable
from tenorbook.streaming.job import FIRST_BATCH, ContractCompanyLookup, StreamJob


def _merge_totals(
    existing_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Merge new and existing totals, returning only the keys present in `new_df`."""
    combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*key)
        .agg(*aggs, bool_or("is_new").alias("changed"))
        .filter("changed")
        .drop("changed")
    )


def _sum_aggs(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


class LiveMonthlyActuals(StreamJob):
    """Maintain monthly payment totals per contract. Unrounded sums are stored so later payments can be added."""

    def __init__(self, spark: SparkSession, folder: str, contracts: DataFrame):
        super().__init__(spark, folder)
        self._owners = ContractCompanyLookup(contracts)
        self._actuals = KeyedTable(
            spark, self.path("monthly_actuals"), ["contract_id", "month"]
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        totals = monthly_totals(
            batch_df, F.max("received_at").alias("last_received_at")
        )
        if batch != FIRST_BATCH:
            aggs = [
                *_sum_aggs("payment_rows", "paid_micros"),
                F.max("last_received_at").alias("last_received_at"),
            ]
            totals = _merge_totals(
                self._actuals.read(batch, batch_df), totals, self._actuals.key, aggs
            )
        self._actuals.upsert(
            monthly_actuals(totals, self._owners.of(batch_df, batch)), batch
        )

    def read(self) -> DataFrame:
        return self._actuals.read().drop("paid_micros")


class ReceiptWindows(StreamJob):
    """Aggregate cash received per company over sliding windows of `days` days, starting daily at midnight UTC.

    `late_rows` counts payments that arrived after their month had closed. Payments without a contract
    or company are grouped under a null company.
    """

    def __init__(
        self, spark: SparkSession, folder: str, contracts: DataFrame, days: int = 7
    ):
        super().__init__(spark, folder)
        self._owners = ContractCompanyLookup(contracts)
        self._days = days
        self._windows = KeyedTable(
            spark, self.path("windows"), ["window_start", "company"], buckets=1
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        received_date = utc_date("received_at")
        receipts = batch_df.groupBy("contract_id", received_date.alias("day")).agg(
            count("*").alias("payment_rows"),
            F.sum("total_paid").alias("amount"),
            count_if(col("pay_month") < month_start(received_date)).alias("late_rows"),
        )
        aggs = _sum_aggs("payment_rows", "amount", "late_rows")
        company_lookup = self._owners.of(batch_df, batch)
        # Pre-aggregate by company and day so only daily totals are exploded into the overlapping windows.
        daily_totals = (
            receipts.join(company_lookup, "contract_id", "left")
            .groupBy("company", "day")
            .agg(*aggs)
        )
        window_starts = explode(sequence(date_sub("day", self._days - 1), "day"))
        window_totals = (
            daily_totals.withColumn("window_start", window_starts)
            .groupBy(*self._windows.key)
            .agg(*aggs)
        )
        if batch != FIRST_BATCH:
            window_totals = _merge_totals(
                self._windows.read(before=batch), window_totals, self._windows.key, aggs
            )
        self._windows.upsert(window_totals, batch)

    def read(self) -> DataFrame:
        return self._windows.read()
