"""Write named datasets as Parquet or CSV."""

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    format_string,
    regexp_replace,
    spark_partition_id,
    when,
)

from tenorbook.session import run_concurrently

FORMATS = ("parquet", "csv")

_RFC_4180 = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _RFC_4180}
# Nulls are written as empty fields and empty strings as "". Spark only distinguishes them on read
# if nullValue is set to a different string.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_RFC_4180, "multiLine": "true", "nullValue": "\0"},
}


def sort_nulls_last(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort ascending with nulls last, into `num_partitions` if given. Rows with equal keys may span partitions."""
    sort_cols = [*map(asc_nulls_last, keys), asc("_origin")]
    tagged_df = df.withColumn("_origin", spark_partition_id())
    sorted_df = (
        tagged_df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
        if num_partitions
        else tagged_df.orderBy(*sort_cols)
    )
    return sorted_df.drop("_origin")


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as the shortest string that round-trips, without scientific notation."""
    fixed_point = regexp_replace(
        format_string("%.340f", number), r"(\.[0-9]+?)0*+\z", "$1"
    )
    return when(number.cast("string").contains("E"), fixed_point).otherwise(
        number.cast("string")
    )


def _with_plain_decimals(df: DataFrame) -> DataFrame:
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    double_cols = [name for name, dtype in renamed_df.dtypes if dtype == "double"]
    return renamed_df.withColumns(
        {name: _format_plain_decimal(col(name)) for name in double_cols}
    ).toDF(*df.columns)


def write_dataset(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write `df` to `folder/name`, overwriting any existing dataset, and read it back."""
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    path = posixpath.join(folder, name)
    output_df = _with_plain_decimals(df) if file_format == "csv" else df
    output_df.write.save(
        path, file_format, mode="overwrite", **_WRITE_OPTIONS[file_format]
    )
    return df.sparkSession.read.load(
        path, file_format, df.schema, **_READ_OPTIONS[file_format]
    )


def write_datasets(
    datasets: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write datasets concurrently with `write_dataset` and return the stored datasets by name."""
    writes = [
        partial(write_dataset, df, folder, name, file_format)
        for name, df in datasets.items()
    ]
    spark = next(iter(datasets.values())).sparkSession
    return dict(zip(datasets, run_concurrently(spark, writes), strict=True))
