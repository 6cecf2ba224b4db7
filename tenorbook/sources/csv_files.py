"""Parse and validate CSV deliveries made up of multiple files, each with its own header.

A delivery is a DataFrame of lines (`line_id`, `file_name`, `line_text`) in which a file's lowest
`line_id` is its header. Headers are aggregated to one row per file and joined back to the lines, so a
large file is parsed in parallel, with one task per block. If quoted fields may contain line breaks,
`read_lines` first merges the lines of each record.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DateType, StringType

from tenorbook.functions.columns import coalesce_zero
from tenorbook.functions.csv_text import (
    STRICT_FORMAT,
    CsvValueFormat,
    count_fields,
    split_fields,
    unescape,
)
from tenorbook.functions.dates import is_date_column_name
from tenorbook.operators.skew import lookup
from tenorbook.schemas import CONTRACT_CSV, PAYMENT_CSV, Layout
from tenorbook.sources.sinks import write_dataset
from tenorbook.workspace import materialize

BLANK_LINE = "blank_line"
BAD_QUOTING = "bad_quoting"
WRONG_FIELD_COUNT = "wrong_field_count"
MISSING_COLUMNS = "missing_columns"

UNKNOWN_COLUMNS = "unknown_columns"
MAX_UNKNOWN_COLUMNS = 1000
MAX_RECORD_LINES = 100_000

_UNKNOWN_VALUE_TYPE = (
    "struct<column_name: string, text_value: string, date_value: date>"
)


class CsvDelivery:
    """CSV lines validated against a layout. The constructor eagerly reads and materializes the headers."""

    def __init__(
        self,
        lines: DataFrame,
        layout: Layout,
        value_format: CsvValueFormat = STRICT_FORMAT,
        keep_unknown: bool = False,
    ):
        self.layout = layout
        self._notation = value_format
        headers = _parse_headers(lines)
        if keep_unknown:
            headers = materialize(headers, "csv-headers")
        self.unknown_names = (
            _find_unknown_columns(headers, layout) if keep_unknown else []
        )
        self._lines = lookup(
            lines,
            _resolve_column_positions(headers, layout, self.unknown_names),
            "file_name",
        ).withColumns(
            {
                "is_header": col("line_id") == col("header_id"),
                "accepted": col("missing_columns") == "",
                "field_count": count_fields(col("line_text")),
            }
        )

    def records(self) -> DataFrame:
        """Parse the valid lines of accepted files into `line_id`, `file_name` and the layout's typed columns.

        Values that cannot be cast become null, and their rows are kept. Columns missing from a file are
        also null, unless the layout defaults them to 0. Columns not in the layout are dropped or, with
        `keep_unknown`, returned as fields of the `unknown_columns` struct: as dates if they have date-like
        names, otherwise as strings.
        """
        is_valid = col("accepted") & ~col("is_header") & _matches_header_field_count()
        # Filtering with `explode` instead of `where` makes codegen emit a separate method for the field casts.
        # Combined with the checks, the method would be too large to JIT-compile and would run at half the speed.
        valid_lines = self._lines.withColumn(
            "fields", explode(when(is_valid, array(split_fields(col("line_text")))))
        )
        raw_columns = {name: self._text_of(name) for name in self.layout.columns}
        typed_columns = [
            self._notation.read(col(name), data_type).alias(name)
            for name, data_type in self.layout.columns.items()
        ]
        if self.unknown_names:
            fields = zip(
                map(self._unknown_value, self.unknown_names),
                _disambiguate_names(self.unknown_names),
                strict=True,
            )
            typed_columns.append(
                struct(*(value.alias(name) for value, name in fields)).alias(
                    UNKNOWN_COLUMNS
                )
            )
        return valid_lines.withColumns(raw_columns).select(
            "line_id", "file_name", *typed_columns
        )

    def unknown_values(self, export: DataFrame) -> DataFrame:
        """Unpivot the trailing columns that `flatten_unknown_columns` added to an export of `records`.

        Returns one row per line and unknown column in that line's file, with a `date_value` or a `text_value`.
        """
        num_unknown = len(self.unknown_names)
        export = export.toDF(
            *export.columns[: len(export.columns) - num_unknown],
            *(f"unknown_{i}" for i in range(num_unknown)),
        )
        entries = [
            when(
                col("unknown_positions")[i] >= 0,
                struct(
                    lit(name),
                    lit(None) if is_date_column_name(name) else col(f"unknown_{i}"),
                    col(f"unknown_{i}") if is_date_column_name(name) else lit(None),
                ).cast(_UNKNOWN_VALUE_TYPE),
            )
            for i, name in enumerate(self.unknown_names)
        ]
        with_positions = export.join(
            self._lines.select("line_id", "unknown_positions"), "line_id"
        )
        present_entries = array_compact(
            array(*entries).cast(f"array<{_UNKNOWN_VALUE_TYPE}>")
        )
        return with_positions.select(
            lit(self.layout.name).alias("kind"),
            "line_id",
            "contract_id",
            inline(present_entries),
        )

    def rejects(self) -> DataFrame:
        """Return malformed lines and all lines of rejected files, with their raw text and rejection `reason`."""
        reason = when(
            ~col("accepted"), concat(lit(f"{MISSING_COLUMNS}: "), "missing_columns")
        )
        return self._lines.filter(
            ~col("accepted") | ~(_is_blank() | _matches_header_field_count())
        ).select(
            "line_id",
            "file_name",
            "line_text",
            reason.otherwise(_rejection_reason()).alias("reason"),
        )

    def load(self, output_dir: str) -> DataFrame:
        """Write the `rejects` to `output_dir/quarantine/<layout name>` and return the `records`."""
        write_dataset(
            self.rejects(), posixpath.join(output_dir, "quarantine"), self.layout.name
        )
        return self.records()

    def audit(self) -> DataFrame:
        """Report each file's missing required columns and its counts of valid, blank and malformed data lines."""
        lines = self._lines.withColumn("fault", _rejection_reason())
        is_data_line = ~col("is_header")
        reason = col("fault")
        kind = lit(self.layout.name).alias("kind")
        return lines.groupBy(
            kind, "file_name", "header_fields", "missing_columns", "accepted"
        ).agg(
            count_if(is_data_line & reason.isNull()).alias("good_lines"),
            count_if(is_data_line & (reason == BLANK_LINE)).alias("blank_lines"),
            count_if(is_data_line & reason.isin(BAD_QUOTING, WRONG_FIELD_COUNT)).alias(
                "malformed_lines"
            ),
        )

    def _text_of(self, name: str) -> Column:
        position = col(f"position_of_{name}")
        text = unescape(get("fields", position))
        return (
            when(position < 0, "0").otherwise(text)
            if name in self.layout.zero_if_absent
            else text
        )

    def _unknown_value(self, name: str) -> Column:
        text = unescape(
            get("fields", col("unknown_positions")[self.unknown_names.index(name)])
        )
        return self._notation.read(
            text, DateType() if is_date_column_name(name) else StringType()
        )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Append underscores to resolve column name collisions, including names that differ only in case."""
    by_lower_case = {}
    for name in names:
        while name.lower() in by_lower_case:
            name += "_"
        by_lower_case[name.lower()] = name
    return list(by_lower_case.values())


def flatten_unknown_columns(df: DataFrame) -> DataFrame:
    """Flatten `unknown_columns`, if present, into trailing columns, appending underscores to colliding names."""
    if UNKNOWN_COLUMNS not in df.columns:
        return df
    flattened = df.select(*df.drop(UNKNOWN_COLUMNS).columns, f"{UNKNOWN_COLUMNS}.*")
    return flattened.toDF(*_disambiguate_names(flattened.columns))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header's line ID and column `names`."""
    header = min_by("line_text", "line_id")
    names = when(
        count_fields(header) > 0, transform(split_fields(header), unescape)
    ).otherwise(array())
    return lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), names.alias("names")
    )


def _find_unknown_columns(headers: DataFrame, layout: Layout) -> list[str]:
    """Return the sorted column names that appear in accepted files but not in the layout."""
    accepted = headers.filter(
        size(array_except(lit(list(layout.required)), "names")) == 0
    )
    unknown = accepted.select(
        explode(array_except("names", lit(["", *layout.columns])))
    )
    names = [name for (name,) in unknown.distinct().take(MAX_UNKNOWN_COLUMNS + 1)]
    if len(names) > MAX_UNKNOWN_COLUMNS:
        raise ValueError(
            f"The {layout.name} files have more than {MAX_UNKNOWN_COLUMNS} unknown columns."
        )
    return sorted(names)


def _resolve_column_positions(
    headers: DataFrame, layout: Layout, unknown_names: Sequence[str]
) -> DataFrame:
    """Return each file's header ID, field count, missing required columns and column positions (-1 if absent)."""

    def get_position(name: str) -> Column:
        return (array_position("names", name) - 1).cast("int")

    missing = [when(~array_contains("names", name), name) for name in layout.required]
    return headers.select(
        "file_name",
        "header_id",
        size("names").alias("header_fields"),
        concat_ws(",", *missing).alias("missing_columns"),
        *[get_position(name).alias(f"position_of_{name}") for name in layout.columns],
        array(*map(get_position, unknown_names))
        .cast("array<int>")
        .alias("unknown_positions"),
    )


def _is_blank() -> Column:
    return col("line_text").isNull() | (col("line_text") == "")


def _matches_header_field_count() -> Column:
    return col("field_count").eqNullSafe(col("header_fields"))


def _rejection_reason() -> Column:
    return (
        when(_is_blank(), BLANK_LINE)
        .when(col("field_count").isNull(), BAD_QUOTING)
        .when(~_matches_header_field_count(), WRONG_FIELD_COUNT)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by a quoted field into a single record, which takes the ID of its first line.

    A line starts a record if an even number of quotes precedes it in its file. Each file block counts record
    starts for both possible initial quote parities; the quote totals of preceding blocks determine which applies.
    A record longer than `MAX_RECORD_LINES` lines is assumed to come from an unbalanced quote and is left unmerged.
    """
    block_window = (
        Window.partitionBy("file_name", "block")
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quote_count = octet_length("line_text") - octet_length(
        replace("line_text", lit('"'))
    )
    with_quote_counts = lines.withColumns(
        {"block": col("line_id.block_start"), "quotes": quote_count}
    )
    with_quote_counts = with_quote_counts.withColumn(
        "parity", (F.sum("quotes").over(block_window) - col("quotes")) % 2
    )
    starts_by_parity = array(
        *(count_if(col("parity") == parity).over(block_window) for parity in (0, 1))
    )
    with_start_counts = materialize(
        with_quote_counts.withColumn("starts", starts_by_parity), "csv-blocks"
    )

    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_in_block = get("starts", "opening")
    block_offsets = (
        with_start_counts.groupBy("file_name", "block")
        .agg(F.sum("quotes").alias("quotes"), F.max("starts").alias("starts"))
        .withColumn(
            "opening",
            (coalesce_zero(F.sum("quotes").over(preceding_blocks)) % 2).cast("int"),
        )
        .select(
            "file_name",
            "block",
            "opening",
            coalesce_zero(F.sum(starts_in_block).over(preceding_blocks)).alias(
                "records_before"
            ),
        )
    )
    with_record_ids = with_start_counts.join(
        block_offsets, ["file_name", "block"]
    ).withColumn("record", col("records_before") + starts_in_block)
    is_too_long = (
        count("*").over(Window.partitionBy("file_name", "record")) > MAX_RECORD_LINES
    )
    text = array_join(
        sort_array(collect_list(struct("line_id", "line_text")))["line_text"], "\n"
    )
    grouped = with_record_ids.withColumn(
        "apart", when(is_too_long, col("line_id"))
    ).groupBy("file_name", "record", "apart")
    merged = grouped.agg(
        F.min("line_id").alias("line_id"),
        regexp_replace(text, r"\r\z", "").alias("line_text"),
    )
    return merged.select(lines.columns)


def read_lines(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Load a text file, directory or glob as a DataFrame of lines.

    `line_id` is a struct that sorts by file name and then by position in the file. The lines are
    materialized because their IDs depend on how Spark splits the files. With `multiline`, a
    line break inside quotes is part of its field; large files are still read in parallel.
    """
    file_name = col("_metadata.file_path")
    line_id = struct(
        file_name.alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("ordinal"),
    )
    lines = spark.read.text(path, lineSep="\n" if multiline else None).select(
        line_id.alias("line_id"),
        file_name.alias("file_name"),
        col("value").alias("line_text"),
    )
    return materialize(
        _merge_multiline_records(lines) if multiline else lines, "csv-lines"
    )


def read_contracts(
    spark: SparkSession, path: str, value_format: CsvValueFormat = STRICT_FORMAT
) -> DataFrame:
    """Read valid contract rows from CSV files; `line_id` gives their order. Use `CsvDelivery` to inspect rejects."""
    return CsvDelivery(read_lines(spark, path), CONTRACT_CSV, value_format).records()


def read_payments(
    spark: SparkSession, path: str, value_format: CsvValueFormat = STRICT_FORMAT
) -> DataFrame:
    """Read valid payment rows from CSV files. Use `CsvDelivery` to inspect rejects."""
    return CsvDelivery(read_lines(spark, path), PAYMENT_CSV, value_format).records()
