"""Run configuration for the built-in queries."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tenorbook import policy
from tenorbook.functions.csv_text import CsvValueFormat
from tenorbook.functions.dates import ISO_DATE
from tenorbook.workspace import unique_folder_path


@dataclass(frozen=True)
class Options:
    """Settings for a run. All other dates, such as the projection start, are derived from `as_of`."""

    as_of: date = policy.AS_OF
    discount_rate: float = policy.DISCOUNT_RATE
    projection_months: int = policy.PROJECTION_MONTHS
    fpd_cutoff_day: int = policy.FPD_CUTOFF_DAY
    date_formats: tuple[str, ...] = (ISO_DATE,)
    keep_unknown_columns: bool = False
    target: str = policy.TARGET_COMPANY
    peer: str = policy.PEER_COMPANY
    output_dir: str | None = None

    def __post_init__(self):
        if (self.as_of + timedelta(days=1)).day != 1:
            raise ValueError(f"as_of must be the last day of a month, not {self.as_of}")
        if self.projection_months < 1:
            raise ValueError(
                f"projection_months must be positive, not {self.projection_months}"
            )

    def month(self, offset: int) -> date:
        """Return the first day of the month `offset` months after the `as_of` month."""
        year_offset, month_index = divmod(self.as_of.month - 1 + offset, 12)
        return date(self.as_of.year + year_offset, month_index + 1, 1)

    @property
    def year_end(self) -> date:
        """The last day of the `as_of` year, used as the end date of the collection trend."""
        return date(self.as_of.year, 12, 31)

    @property
    def projection_start(self) -> date:
        """The first projected month."""
        return self.month(1)

    @property
    def notation(self) -> CsvValueFormat:
        """The format used to parse CSV values."""
        return CsvValueFormat(self.date_formats)

    def folder(self, spark: SparkSession, label: str) -> str:
        """Where a job stores its tables: `output_dir`, or else a new folder under `spark.checkpoint.dir`."""
        return self.output_dir or unique_folder_path(spark, label)


DEFAULT_OPTIONS = Options()
