"""Ingest, validate and deduplicate the payment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tenorbook.functions.columns import total
from tenorbook.functions.dates import month_start, parse_date, utc_date
from tenorbook.operators.skew import lookup
from tenorbook.sources.arrivals import get_arrival_range, filter_received_between
from tenorbook.sources.store import BatchLog
from tenorbook.streaming.job import FIRST_BATCH, ContractCompanyLookup, StreamJob
from tenorbook.workspace import materialize

ACCEPTED = "accepted"


class PaymentIntake(StreamJob):
    """Deduplicate payments and append them to `accepted`, or to `quarantine` with the reason in `status`.

    A redelivered payment matches the original in every column, however late it arrives. Payments are
    deduplicated against the two output tables, which avoids a separate unbounded state store. Only
    rows within the batch's `received_at` range are read back.
    """

    def __init__(self, spark: SparkSession, folder: str, contracts: DataFrame):
        super().__init__(spark, folder)
        self._owners = ContractCompanyLookup(contracts)
        self.accepted = BatchLog(spark, self.path("accepted"))
        self.quarantine = BatchLog(spark, self.path("quarantine"))

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        known_contracts = self._owners.of(batch_df, batch)
        unknown_ids = (
            batch_df.select("contract_id")
            .distinct()
            .join(known_contracts, "contract_id", "left_anti")
        )
        status = (
            when(col("contract_id").isNull(), "null_id")
            .when(col("is_unknown"), "unknown_contract")
            .when(parse_date("pay_month").isNull(), "bad_date")
            .when(col("total_paid").isNull(), "null_amount")
            .otherwise(ACCEPTED)
        )
        flagged_df = lookup(
            batch_df, unknown_ids.withColumn("is_unknown", lit(True)), "contract_id"
        )
        new_df = flagged_df.select(*batch_df.columns, status.alias("status")).distinct()
        if batch != FIRST_BATCH:
            existing_df = filter_received_between(
                self._stored(self.accepted.batches(before=batch)),
                *get_arrival_range(batch_df)
            )
            new_df = new_df.join(
                existing_df,
                [
                    new_df[name].eqNullSafe(existing_df[name])
                    for name in batch_df.columns
                ],
                "left_anti",
            )
        new_df = materialize(new_df, "fresh-payments")
        self.accepted.write(new_df.filter(col("status") == ACCEPTED), batch)
        self.quarantine.write(new_df.filter(col("status") != ACCEPTED), batch)

    def _stored(self, batches: list[int] | None = None) -> DataFrame:
        return self.accepted.read(batches).unionByName(self.quarantine.read(batches))

    def read(self) -> DataFrame:
        """Return the count and total `amount` of stored payments by UTC month of receipt and status."""
        grouped = self._stored().groupBy(
            month_start(utc_date("received_at")).alias("received_month"), "status"
        )
        return grouped.agg(
            count("*").alias("payments"), total("total_paid").alias("amount")
        )
