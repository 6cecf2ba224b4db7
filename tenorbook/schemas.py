"""Schema definitions for all input datasets."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tenorbook.functions.money import MONEY


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns that are not in `columns`."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Layout:
    """An input's schema definition: name, column types, required columns and columns that default to 0 if absent."""

    name: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...]
    zero_if_absent: tuple[str, ...] = ()

    @classmethod
    def all_required(cls, name: str, columns: Mapping[str, DataType]) -> "Layout":
        """Create a layout in which every column is required."""
        return cls(name, columns, tuple(columns))

    def unrounded(self) -> "Layout":
        """Return a copy with money columns as doubles, for reading amounts with more than six decimal places."""
        columns = {
            name: DoubleType() if data_type == MONEY else data_type
            for name, data_type in self.columns.items()
        }
        return replace(self, columns=columns)

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


CONTRACT_CSV = Layout(
    "contracts",
    {
        "contractid": StringType(),
        "registration_month": DateType(),
        "registration_date": DateType(),
        "company": StringType(),
        "country": StringType(),
        "gender": StringType(),
        "household_size": IntegerType(),
        "occupation": StringType(),
        "source_of_light": StringType(),
        "contract_type": StringType(),
        "product_family": StringType(),
        "baseunit_productname": StringType(),
        "has_accessory": IntegerType(),
        "down_payment_usd": MONEY,
        "daily_payment_amount_usd": MONEY,
        "contract_tenor_days": IntegerType(),
        "contract_value_usd": MONEY,
    },
    required=(
        "contractid",
        "registration_date",
        "company",
        "contract_type",
        "down_payment_usd",
        "daily_payment_amount_usd",
        "contract_tenor_days",
    ),
    zero_if_absent=("contract_value_usd",),
)

PAYMENT_CSV = Layout.all_required(
    "payments",
    {"contract_id": StringType(), "pay_month": DateType(), "total_paid": MONEY},
)

# The Parquet exports have numeric IDs and store dates as unparsed strings from the source system.
CONTRACTS = Layout(
    "loan_contracts",
    {
        "line_no": LongType(),
        **CONTRACT_CSV.columns,
        "contractid": LongType(),
        "registration_month": StringType(),
        "registration_date": StringType(),
    },
    required=("line_no", *CONTRACT_CSV.required),
    zero_if_absent=CONTRACT_CSV.zero_if_absent,
)

PAYMENTS = Layout(
    "loan_payments",
    {
        "contract_id": LongType(),
        "pay_month": StringType(),
        "total_paid": MONEY,
        "received_at": TimestampType(),
    },
    required=PAYMENT_CSV.required,
)

# The columns that define a contract's billing company and terms. A contract update replaces them together.
TERM_COLUMNS = (
    "registration_date",
    "company",
    "contract_type",
    "daily_payment_amount_usd",
    "contract_tenor_days",
)

CONTRACT_UPDATES = Layout.all_required(
    "contract_updates",
    {
        "update_id": LongType(),
        "contractid": LongType(),
        "changed_at": TimestampType(),
        "cancelled": BooleanType(),
        **{name: CONTRACTS.columns[name] for name in TERM_COLUMNS},
        "received_at": TimestampType(),
    },
)

SCENARIOS = Layout.all_required(
    "valuation_scenarios",
    {
        "scenario_id": LongType(),
        "start_date": DateType(),
        "horizon_months": IntegerType(),
        "annual_rate": DoubleType(),
        "collection_share": DoubleType(),
    },
)

_LINE_COLUMNS = {
    "line_id": LongType(),
    "file_name": StringType(),
    "line_text": StringType(),
}
CONTRACT_LINES = Layout.all_required("contract_csv_lines", _LINE_COLUMNS)
PAYMENT_LINES = Layout.all_required("payment_csv_lines", _LINE_COLUMNS)
