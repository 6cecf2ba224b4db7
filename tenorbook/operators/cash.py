"""Cash flow reports: disbursements on goods sold and inflows from customer payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tenorbook.functions.columns import total
from tenorbook.functions.money import micros_to_usd
from tenorbook.operators.collection import due_and_paid_aggs
from tenorbook.operators.ledger import monthly_totals
from tenorbook.operators.shapes import group_by_non_null, cumulative_window
from tenorbook.policy import BY_COMPANY, BY_PRODUCT, FINANCED
from tenorbook.schemas import require_columns


def disbursements(contracts: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Sum the contract value of cash and credit sales per group and registration month."""
    require_columns(contracts.columns, by, "The contract export")
    dated_contracts = contracts.filter(col("start_month").isNotNull())
    return group_by_non_null(
        dated_contracts, by, col("start_month").alias("month")
    ).agg(total("contract_value_usd").alias("disbursed_amount"))


def inflows(on_book: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Sum instalments due and paid per group and month, excluding deposits and cash sales."""
    require_columns(on_book.columns, by, "The ledger")
    return group_by_non_null(on_book, by, "month").agg(*due_and_paid_aggs())


def cash_flow(
    disbursed: DataFrame, received: DataFrame, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Combine `disbursements` and `inflows`, adding monthly and cumulative net cash flow."""
    amount_aggs = [
        total(name).alias(name)
        for name in ("disbursed_amount", "expected_payment", "total_paid")
    ]
    monthly = (
        disbursed.unionByName(received, allowMissingColumns=True)
        .groupBy(*by, "month")
        .agg(*amount_aggs)
    )
    return _with_net_cash_flow(monthly, col("total_paid"), by)


def all_cash(
    contracts: DataFrame, payments: DataFrame, by: Sequence[str] = BY_COMPANY
) -> DataFrame:
    """Compute monthly and cumulative net cash flow from disbursements and all receipts.

    Unlike `cash_flow`, this includes `upfront` payments (deposits and cash sales) and
    `other_receipts` (payments dated outside a financed contract's schedule).
    """
    sales = contracts.select(
        *by,
        col("start_month").alias("month"),
        col("contract_value_usd").alias("disbursed_amount"),
        col("down_payment_usd").alias("upfront"),
    )
    paid_usd = micros_to_usd("paid_micros")
    scheduled = (col("contract_type") == FINANCED) & col("month").between(
        col("start_month"), col("end_month")
    )
    contract_payments = monthly_totals(payments).join(contracts, "contract_id")
    receipts = contract_payments.select(
        *by,
        "month",
        when(scheduled, paid_usd).alias("instalments"),
        when(scheduled, None).otherwise(paid_usd).alias("other_receipts"),
    )
    dated_flows = sales.unionByName(receipts, allowMissingColumns=True).filter(
        col("month").isNotNull()
    )
    monthly = group_by_non_null(dated_flows, by, "month").agg(
        *[
            total(name).alias(name)
            for name in ("disbursed_amount", "upfront", "instalments", "other_receipts")
        ]
    )
    return _with_net_cash_flow(
        monthly, col("upfront") + col("instalments") + col("other_receipts"), by
    )


def _with_net_cash_flow(
    monthly: DataFrame, inflow: Column, by: Sequence[str]
) -> DataFrame:
    net_flows = monthly.withColumn("net_cash_flow", inflow - col("disbursed_amount"))
    return net_flows.withColumn(
        "cumulative_net_cash_flow", F.sum("net_cash_flow").over(cumulative_window(by))
    )
