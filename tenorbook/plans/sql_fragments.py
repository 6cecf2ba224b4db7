"""Shared DuckDB SQL fragments for the query definitions."""


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd string as a date, or null if it is invalid."""
    is_iso_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_iso_format} THEN try_cast({expr} AS DATE) END"


def null_if_missing_marker(expr: str) -> str:
    """Return SQL that replaces the missing-value markers used in exports with null."""
    return f"if({expr} IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, {expr})"


def truncate_to_month(date_expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC wall-clock time."""
    return f"make_timestamp(epoch_us({timestamp}))"


def month_series(start: str, end: str) -> str:
    """Return SQL that generates one row per month start from `start` to `end`, inclusive."""
    return f"unnest(generate_series(({start})::TIMESTAMP, ({end})::TIMESTAMP, INTERVAL 1 MONTH))::DATE"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds a decimal half-even to two places."""
    return f"round({amount} - if(abs({amount}) % 0.02 = 0.005, sign({amount}) * 0.001, 0), 2)"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half-even to two places in integer arithmetic; null on a zero divisor."""
    dividend = f"(abs({numerator}) * 1000000)::HUGEINT"
    divisor = f"nullif(abs({denominator}) * 100, 0)::HUGEINT"
    half_up = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    tie_to_lower = f"2 * {dividend} % (4 * {divisor}) = {divisor}"
    return f"(sign({numerator}) * sign({denominator}) * ({half_up} - ({tie_to_lower})::INT) / 100)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for `numerator / denominator` as a double; null on a zero divisor."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE)"


AS_OF_MONTH_SQL = "DATE '2025-07-01'"
AS_OF_DATE_SQL = "DATE '2025-07-31'"

# Base CTEs for a loan book under the default policy. Query definitions extend this WITH clause.
BOOK_CTES = f"""
WITH RECURSIVE first_rows AS (
    SELECT contractid AS contract_id, * EXCLUDE (line_no, contractid) REPLACE (
        {parse_iso_date("registration_month")} AS registration_month,
        {parse_iso_date("registration_date")} AS registration_date,
        coalesce(down_payment_usd, 0) AS down_payment_usd)
    FROM loan_contracts
    WHERE contractid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contractid ORDER BY line_no) = 1
), contracts AS (
    SELECT *, daily_payment_amount_usd::DECIMAL(28, 6) AS daily, contract_tenor_days AS tenor,
        {truncate_to_month("registration_date")} AS vintage,
        {truncate_to_month("registration_date + contract_tenor_days")} AS end_month,
        (vintage + to_months(if(day(registration_date) <= 5, 1, 2)))::DATE AS fpd_month
    FROM first_rows
), financed AS (
    FROM contracts WHERE contract_type = 'FINANCED'
), loans AS (
    FROM financed WHERE registration_date <= {AS_OF_DATE_SQL} AND daily > 0 AND tenor > 0
), payments AS (
    SELECT contract_id, {parse_iso_date("pay_month")} AS pay_date, {truncate_to_month("pay_date")} AS month,
        coalesce(total_paid, 0) AS amount, received_at
    FROM loan_payments
), monthly AS (
    SELECT contract_id, month, sum(amount) AS amount FROM payments GROUP BY ALL
), schedule AS (
    SELECT *, {round_to_cents("daily * day(last_day(month))")} AS due, date_diff('month', vintage, month)::INT AS age
    FROM (SELECT *, {month_series("vintage", "end_month")} AS month FROM contracts)
), ledger AS (
    SELECT schedule.*, coalesce(amount, 0) AS unrounded, {round_to_cents("coalesce(amount, 0)")} AS paid
    FROM schedule LEFT JOIN monthly USING (contract_id, month)
    WHERE contract_type = 'FINANCED'
), on_book AS (
    SELECT *, floor((month - registration_date) / 30)::INT AS months_on_book
    FROM ledger
    WHERE months_on_book BETWEEN 0 AND floor(tenor / 30)
), islands AS (
    SELECT *, coalesce(paid < due, false) AS missed,
        sum((NOT coalesce(paid < due, false))::INT) OVER (PARTITION BY contract_id ORDER BY month) AS island
    FROM ledger
), streaks AS (
    SELECT *, sum(missed::INT) OVER (PARTITION BY contract_id, island ORDER BY month)::INT AS streak,
        CASE streak WHEN 0 THEN 'Current' ELSE 'PAR' || 30 * least(streak, 4) END AS bucket
    FROM islands
), past AS (
    FROM streaks WHERE month <= {AS_OF_MONTH_SQL}
), write_offs AS (
    SELECT contract_id, min(month) AS write_off_month FROM past WHERE streak = 5 GROUP BY ALL
), first_payments AS (
    SELECT *, coalesce(unrounded < due, false) AS defaulted FROM on_book WHERE month = fpd_month
), projection AS (
    SELECT *, daily * day(last_day(month)) AS projected
    FROM schedule
    WHERE month BETWEEN registration_date AND registration_date + tenor
)"""

DUE_AND_PAID = (
    "coalesce(sum(due), 0)::DOUBLE AS expected_payment, sum(paid)::DOUBLE AS total_paid"
)
COLLECTION_RATE = f"{percent('sum(paid)', 'sum(due)')} AS collection_rate"
UNROUNDED_COLLECTION_RATE = f"100 * {ratio('sum(paid)', 'sum(due)')} AS collection_rate"
