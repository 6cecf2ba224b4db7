"""Batch and streaming readers for Parquet inputs. Files within one input may have different columns."""

import functools
import operator
import posixpath
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    raise_error,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import StructField, StructType

from tenorbook.schemas import Layout, MissingColumnsError, require_columns

DEFAULT_FILES_PER_BATCH = 1000
SOURCE_FILE = "source_file"

# Sentinel defaults, by type, for required columns missing from a file. Only the boolean one occurs in real exports.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "long": "-9223372036854770001L",
    "integer": "-2147480001",
    "double": "-1.23456789E308D",
    "decimal": "-999999999999.987654BD",
    "date": "DATE '9999-12-13'",
    "timestamp": "TIMESTAMP '9999-12-13 01:02:03Z'",
    "boolean": "true",
}


def table_path(data_dir: str, layout: Layout) -> str:
    """Return a table's path within a loan book's data directory."""
    return posixpath.join(data_dir, f"{layout.name}.parquet")


def _with_default(field: StructField, default: str) -> StructField:
    """Return the field with a default SQL literal that Spark uses for files missing the column."""
    return StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": default})


def _with_sentinel_default(field: StructField) -> StructField:
    return _with_default(field, _MISSING_COLUMN_SENTINELS[field.dataType.typeName()])


def _is_sentinel(field: StructField) -> Column:
    return col(field.name) == expr(_MISSING_COLUMN_SENTINELS[field.dataType.typeName()])


def _read_first_row_per_file(
    spark: SparkSession, paths: Iterable[str], fields: Iterable[StructField]
) -> DataFrame:
    df = spark.read.schema(StructType(list(fields))).parquet(*paths)
    return df.filter(col("_metadata.row_index") == 0).withColumn(
        SOURCE_FILE, col("_metadata.file_path")
    )


def _require_columns_in_every_file(
    spark: SparkSession, path: str, layout: Layout
) -> None:
    """Raise `MissingColumnsError` with the file path if any non-empty file lacks a required column.

    Executors scan for sentinel defaults. Parquet statistics rule these out for valid files, so little more than the
    footer is read. A second read without defaults returns null for missing columns, unlike for stored sentinel values.
    """
    required_fields = [layout.schema[name] for name in layout.required]
    sentinel_df = _read_first_row_per_file(
        spark, [path], map(_with_sentinel_default, required_fields)
    )
    sentinel_df = sentinel_df.filter(
        functools.reduce(operator.or_, map(_is_sentinel, required_fields))
    )
    if sentinel_df.select(SOURCE_FILE).count() == 0:
        return
    raw_df = _read_first_row_per_file(spark, [path], required_fields).select(
        SOURCE_FILE, struct(*layout.required).alias("plain")
    )
    missing_cols = [
        when(_is_sentinel(field) & col("plain")[field.name].isNull(), field.name)
        for field in required_fields
    ]
    missing_by_file = sentinel_df.join(raw_df, SOURCE_FILE).select(
        SOURCE_FILE, concat_ws(", ", *missing_cols).alias("absent")
    )
    if invalid_file := missing_by_file.filter(col("absent") != "").first():
        raise MissingColumnsError(
            f"{unquote(invalid_file[SOURCE_FILE])} lacks required columns: {invalid_file.absent}"
        )


def read_table(
    spark: SparkSession, path: str, layout: Layout, with_source: bool = False
) -> DataFrame:
    """Read a Parquet file or folder with its declared types.

    Raises immediately if any file lacks a required column. An optional column is omitted if no file has it; otherwise
    it defaults to null in files without it, or to 0 if the layout specifies that. Undeclared columns pass through
    after the declared ones. `with_source` adds `source_file`: the path, size and modification time of each row's file.
    """
    merged_df = spark.read.option("mergeSchema", "true").parquet(path)
    require_columns(merged_df.columns, layout.required, path)
    declared_fields = [
        field for field in layout.schema if field.name in merged_df.columns
    ]
    if len(merged_df.inputFiles()) > 1:
        _require_columns_in_every_file(spark, path, layout)
        declared_fields = [
            _with_default(field, "0") if field.name in layout.zero_if_absent else field
            for field in declared_fields
        ]
    extra_fields = [
        field for field in merged_df.schema if field.name not in layout.columns
    ]
    df = spark.read.schema(StructType(declared_fields + extra_fields)).parquet(path)
    if with_source:
        metadata = col("_metadata")
        file_version = concat_ws(
            " ",
            metadata.file_path,
            metadata.file_size,
            unix_millis(metadata.file_modification_time),
        )
        return df.withColumn(SOURCE_FILE, file_version)
    return df


def stream_table(
    spark: SparkSession,
    path: str,
    layout: Layout,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files at `path`, and those that arrive later, as a stream with declared types.

    Raises immediately if an existing file lacks a required column. If such a file arrives later, it fails the
    micro-batch that reads the column.
    """
    _require_columns_in_every_file(spark, path, layout)
    checked_fields = [field for field in layout.schema if field.name in layout.required]
    checked_fields = [
        field for field in checked_fields if field.dataType.typeName() != "boolean"
    ]
    schema = StructType(
        [
            _with_sentinel_default(field) if field in checked_fields else field
            for field in layout.schema
        ]
    )
    # The file source rejects the path of a single file, but accepts a glob that matches only that path.
    parent, name = posixpath.split(path.rstrip("/"))
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    stream = reader.parquet(posixpath.join(parent, f"{{{name}}}"))

    def raise_if_missing(field: StructField) -> Column:
        error_message = concat(
            "_metadata.file_path", lit(f" lacks required columns: {field.name}")
        )
        return when(_is_sentinel(field), raise_error(error_message)).otherwise(
            col(field.name)
        )

    return stream.withColumns(
        {field.name: raise_if_missing(field) for field in checked_fields}
    )
