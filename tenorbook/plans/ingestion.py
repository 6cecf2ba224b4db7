"""Raw data ingestion: CSV files with varying headers and extra columns, and mixed date formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType

from tenorbook.book import LoanBook
from tenorbook.functions.dates import DAY_FIRST_DATES
from tenorbook.functions.money import cast_decimals_to_double
from tenorbook.jobs import reports
from tenorbook.operators import cleaning, quality
from tenorbook.options import DEFAULT_OPTIONS, Options
from tenorbook.plans.sql_fragments import parse_iso_date, null_if_missing_marker
from tenorbook.schemas import (
    CONTRACT_CSV,
    CONTRACT_LINES,
    CONTRACTS,
    PAYMENT_CSV,
    PAYMENT_LINES,
    PAYMENTS,
    Layout,
)
from tenorbook.session import run_concurrently
from tenorbook.sources.csv_files import CsvDelivery
from tenorbook.sources.sinks import write_datasets
from tenorbook.workspace import materialize


def _split_lines_sql(lines_layout: Layout, layout: Layout) -> str:
    """Build SQL that adds each line's unquoted `fields`, its file's `header` and any missing required columns."""
    field_regex = '"(?:[^"]|"")*"|[^",]*'
    return f"""
    SELECT *, line_id = min(line_id) OVER file AS is_header,
        coalesce(first_value(fields) OVER file, []) AS header,
        list_filter({list(layout.required)}, lambda name: NOT list_contains(header, name)) AS absent
    FROM (
        SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(?:(?:{field_regex}),)+') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '({field_regex}),', 1),
                lambda raw: if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)) END AS fields
        FROM {lines_layout.name})
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id)"""


def _records_sql(lines_layout: Layout, layout: Layout) -> str:
    """Build SQL that parses raw CSV lines into typed records."""

    def build_cast_sql(name: str) -> str:
        field_sql = f"fields[list_position(header, '{name}')]"
        is_numeric = rf"regexp_full_match({field_sql}, '-?\d+(\.\d+)?([eE][+-]?\d+)?')"
        in_range = rf"(abs(try_cast({field_sql} AS DOUBLE)) < 1e12 OR regexp_full_match({field_sql}, '-?9{{12}}\.\d+'))"
        number_sql = f"if({is_numeric} AND {in_range}, {field_sql}, NULL)"
        if name in layout.zero_if_absent:
            number_sql = f"if(list_contains(header, '{name}'), {number_sql}, '0')"
        match layout.columns[name]:
            case DateType():
                return parse_iso_date(field_sql)
            case DecimalType():
                return f"{number_sql}::DECIMAL(18, 6)"
            case DoubleType():
                return f"{number_sql}::DOUBLE"
            case IntegerType():
                return f"if({number_sql}::DOUBLE % 1 = 0, try_cast({number_sql}::DOUBLE AS INT), NULL)"
        return null_if_missing_marker(field_sql)

    return f"""
    SELECT line_id, file_name, {", ".join(f"{build_cast_sql(name)} AS {name}" for name in layout.columns)}
    FROM ({_split_lines_sql(lines_layout, layout)})
    WHERE NOT is_header AND len(absent) = 0 AND len(fields) = len(header)"""


CONTRACT_RECORDS = _records_sql(CONTRACT_LINES, CONTRACT_CSV)
PAYMENT_RECORDS = _records_sql(PAYMENT_LINES, PAYMENT_CSV)


def read_contracts_csv(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Read contract CSV files with varying headers into one typed table, quarantining unparseable lines."""
    lines = LoanBook(spark, data_dir, options).raw(CONTRACT_LINES)
    delivery = CsvDelivery(lines, CONTRACT_CSV.unrounded(), options.notation)
    return delivery.load(options.folder(spark, "delivery")).drop("file_name")


READ_CONTRACTS_CSV_SQL = f"SELECT * EXCLUDE (file_name) FROM ({_records_sql(CONTRACT_LINES, CONTRACT_CSV.unrounded())})"


def read_payments_csv(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Read payment CSV files with varying headers into one typed table, quarantining unparseable lines."""
    lines = LoanBook(spark, data_dir, options).raw(PAYMENT_LINES)
    return CsvDelivery(lines, PAYMENT_CSV.unrounded(), options.notation).load(
        options.folder(spark, "delivery")
    )


READ_PAYMENTS_CSV_SQL = _records_sql(PAYMENT_LINES, PAYMENT_CSV.unrounded())


def csv_extra_columns(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write cleaned contracts and payments, keeping CSV columns not in the schema, and return the extra values."""
    book = LoanBook(spark, data_dir, options)
    deliveries = [
        CsvDelivery(book.raw(lines_layout), layout, options.notation, keep_unknown=True)
        for lines_layout, layout in (
            (CONTRACT_LINES, CONTRACT_CSV),
            (PAYMENT_LINES, PAYMENT_CSV),
        )
    ]
    contracts, payments = (
        materialize(delivery.records(), "records") for delivery in deliveries
    )
    # Cleaning drops its ordering column, so order by a copy of line_id.
    contracts_with_order = contracts.withColumn("place", col("line_id"))
    contracts, payments = reports.clean_inputs(
        contracts_with_order, payments, "place", options
    )
    exports = {
        "contracts_cleaned": cast_decimals_to_double(
            reports.contracts_report(contracts, payments, without=["file_name"])
        ),
        "payments_cleaned": cast_decimals_to_double(
            reports.payments_report(payments, contracts, without=["file_name"])
        ),
    }
    stored_exports = write_datasets(exports, options.folder(spark, "exports")).values()
    contract_extras, payment_extras = (
        delivery.unknown_values(export)
        for delivery, export in zip(deliveries, stored_exports)
    )
    return contract_extras.unionByName(payment_extras)


def _extra_values_sql(
    lines_layout: Layout, layout: Layout, retained_rows_sql: str
) -> str:
    return f"""
    SELECT '{layout.name}' AS kind, line_id, contract_id, column_name,
        fields[list_position(header, column_name)] AS text
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM ({_split_lines_sql(lines_layout, layout)}))
    JOIN ({retained_rows_sql}) USING (line_id)
    WHERE NOT list_contains({["", *layout.columns]}, column_name)"""


_FIRST_CONTRACT_LINES = f"""
    SELECT contractid AS contract_id, min(line_id) AS line_id FROM ({CONTRACT_RECORDS})
    WHERE contractid IS NOT NULL GROUP BY ALL"""

CSV_EXTRA_COLUMNS_SQL = f"""
SELECT kind, line_id, contract_id, column_name,
    if(regexp_matches(lower(column_name), 'date|month'), NULL, {null_if_missing_marker("text")}) AS text_value,
    if(regexp_matches(lower(column_name), 'date|month'), {parse_iso_date("text")}, NULL) AS date_value
FROM ({_extra_values_sql(CONTRACT_LINES, CONTRACT_CSV, _FIRST_CONTRACT_LINES)}
    UNION ALL {_extra_values_sql(PAYMENT_LINES, PAYMENT_CSV, PAYMENT_RECORDS)})
"""


def csv_file_audit(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report each CSV file's missing required columns and its valid, blank and malformed line counts."""
    book = LoanBook(spark, data_dir, options)
    contract_audit, payment_audit = run_concurrently(
        spark,
        [
            lambda: CsvDelivery(book.raw(CONTRACT_LINES), CONTRACT_CSV).audit(),
            lambda: CsvDelivery(book.raw(PAYMENT_LINES), PAYMENT_CSV).audit(),
        ],
    )
    return contract_audit.unionByName(payment_audit)


CSV_FILE_AUDIT_SQL = f"""
SELECT kind, file_name, len(header)::INT AS header_fields,
    coalesce(array_to_string(absent, ','), '') AS missing_columns, len(absent) = 0 AS accepted,
    count(*) FILTER (NOT is_header AND len(fields) = len(header)) AS good_lines,
    count(*) FILTER (NOT is_header AND coalesce(line_text, '') = '') AS blank_lines,
    count(*) - 1 - good_lines - blank_lines AS malformed_lines
FROM (
    SELECT 'contracts' AS kind, * FROM ({_split_lines_sql(CONTRACT_LINES, CONTRACT_CSV)})
    UNION ALL
    SELECT 'payments', * FROM ({_split_lines_sql(PAYMENT_LINES, PAYMENT_CSV)}))
GROUP BY kind, file_name, header, absent
"""


def coerce_dates(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Write both inputs with dates parsed, including day-first formats, and return a date format profile."""
    book = LoanBook(spark, data_dir, options)
    formats = (*options.date_formats, *DAY_FIRST_DATES)
    tables = {layout.name: book.raw(layout) for layout in (CONTRACTS, PAYMENTS)}
    parsed_tables = {
        name: cleaning.coerce_dates(raw_df, formats) for name, raw_df in tables.items()
    }
    write_datasets(parsed_tables, options.folder(spark, "dated-inputs"))
    contract_profile, payment_profile = (
        quality.profile_date_formats(raw_df, formats).select(
            lit(name).alias("table_name"), "*"
        )
        for name, raw_df in tables.items()
    )
    return contract_profile.unionByName(payment_profile)


COERCE_DATES_SQL = f"""
WITH texts(table_name, column_name, text) AS (
    SELECT 'loan_contracts', 'registration_month', registration_month FROM loan_contracts
    UNION ALL SELECT 'loan_contracts', 'registration_date', registration_date FROM loan_contracts
    UNION ALL SELECT 'loan_payments', 'pay_month', pay_month FROM loan_payments
), shaped AS (
    SELECT *,
        CASE WHEN text LIKE '__/__/____' THEN 'dd/MM/yyyy' WHEN text LIKE '__.__.____' THEN 'dd.MM.yyyy'
            ELSE 'yyyy-MM-dd' END AS shape,
        if(shape = 'yyyy-MM-dd', text, text[7:] || '-' || text[4:5] || '-' || text[:2]) AS year_first,
        {parse_iso_date("year_first")} AS parsed
    FROM texts
)
SELECT table_name, column_name,
    CASE WHEN text IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'unparsed' ELSE shape END AS outcome,
    count(*) AS row_count, min(parsed) AS first_date, max(parsed) AS last_date
FROM shaped
GROUP BY ALL
"""
