"""Small loan books for tests. All names, amounts and deliberately invalid values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tenorbook.schemas import (
    CONTRACT_CSV,
    CONTRACT_LINES,
    CONTRACT_UPDATES,
    CONTRACTS,
    PAYMENT_CSV,
    PAYMENT_LINES,
    PAYMENTS,
    SCENARIOS,
    Layout,
)

BAD_DATES = (
    None,
    "",
    "soon",
    "2024-02-30",
    "2023-02-29",
    "2024-1-05",
    "2024-01-5T",
    "2024-01-05 ",
    "2024-01-05\n",
    "+2024-01-05",
    "2024-01-05T10:00:00",
    "0000-01-01",
    "٢٠٢٤-٠١-٠٥",
    "05/01/2024",
    "5/1/2024",
    "31/02/2024",
    "29.02.2024",
)


def money(amount) -> Decimal | None:
    return None if amount is None else round(Decimal(str(amount)), 6)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def month_end(day: date, month_offset: int = 0) -> date:
    years, month = divmod(day.month + month_offset, 12)
    return date(day.year + years, month + 1, 1) - timedelta(days=1)


def contract(contractid, registered="2025-01-01", daily=1, tenor=90, **columns) -> dict:
    """Build a financed contract row. `write_book` assigns `line_no` in input order."""
    return {
        "contractid": contractid,
        "registration_date": registered,
        "company": "Alpha",
        "contract_type": "FINANCED",
        "product_family": "Home",
        "baseunit_productname": "H1",
        "down_payment_usd": money(20),
        "daily_payment_amount_usd": money(daily),
        "contract_tenor_days": tenor,
        "contract_value_usd": money(100),
        **columns,
    }


def make_payment(contract_id, pay_month, amount, received="2025-07-31T12:00") -> dict:
    row = {
        "contract_id": contract_id,
        "pay_month": pay_month,
        "total_paid": money(amount),
    }
    return {
        **row,
        "received_at": (
            utc_timestamp(received) if isinstance(received, str) else received
        ),
    }


def update(
    update_id, contractid, changed, received=None, cancelled=False, **terms
) -> dict:
    timestamps = {
        "changed_at": utc_timestamp(changed),
        "received_at": utc_timestamp(received or changed),
    }
    return {
        **contract(contractid, **terms),
        "update_id": update_id,
        "cancelled": cancelled,
        **timestamps,
    }


def make_line_rows(files: dict[str, Sequence[str | None]]) -> list[dict]:
    """Flatten the files into one row per line."""
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    return [
        {"line_id": 3 * i, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(file_lines)
    ]


def write_table(
    path: Path, layout: Layout, rows: Iterable[dict], without: Sequence[str] = ()
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(layout.schema)).drop_columns(
            without
        ),
        path,
    )


def write_book(
    data_dir: Path,
    contracts=(),
    payments=(),
    updates=(),
    contract_lines=(),
    payment_lines=(),
    scenarios=(),
    without=(),
) -> str:
    """Write all loan book tables. Contracts are written in reverse order, excluding the columns in `without`."""
    numbered_contracts = [{"line_no": 2 * i, **row} for i, row in enumerate(contracts)]
    write_table(
        data_dir / f"{CONTRACTS.name}.parquet",
        CONTRACTS,
        reversed(numbered_contracts),
        without,
    )
    for layout, rows in (
        (PAYMENTS, payments),
        (CONTRACT_UPDATES, updates),
        (CONTRACT_LINES, reversed(contract_lines)),
        (PAYMENT_LINES, reversed(payment_lines)),
        (SCENARIOS, scenarios),
    ):
        write_table(data_dir / f"{layout.name}.parquet", layout, rows)
    return str(data_dir)


def write_edge_case_book(data_dir: Path, seed: int = 0, size: int = 500) -> str:
    """Write a random loan book with frequent edge cases: nulls, duplicates, ties, refunds and malformed text."""
    rng = random.Random(seed)
    base_contracts = [_random_contract(rng, contract_id) for contract_id in range(size)]
    payments = [row for terms in base_contracts for row in _random_payments(rng, terms)]
    payments += [make_payment(1, "2024-06-30", "0.000333")] * size
    payments += [make_payment(2, "1500-01-31", 5), make_payment(3, "2025-09-15", 7)]
    duplicates = [
        _random_contract(rng, rng.randrange(size)) for _ in range(size // 10)
    ] + base_contracts[:10]
    contracts = [
        _corrupt_row(rng, row, "registration_date")
        for row in base_contracts + duplicates
    ]
    contracts += [
        contract(size + 1, "2024-03-01", None, 700, company="Nothing known"),
        contract(
            size + 2,
            "2024-03-01",
            0,
            700,
            company="Nothing due",
            contract_value_usd=money(5),
        ),
        contract(size + 3, "2024-03-01", -1, 700, company="Owes customers"),
    ]
    payments = [
        _corrupt_row(rng, row, "pay_month")
        for row in payments + rng.sample(payments, size // 2)
    ]
    rng.shuffle(contracts)
    rng.shuffle(payments)
    contract_lines = _make_csv_lines(rng, contracts, CONTRACT_CSV)
    payment_lines = _make_csv_lines(rng, payments, PAYMENT_CSV)
    updates = _random_updates(rng, size)
    return write_book(
        data_dir,
        contracts,
        payments,
        updates,
        contract_lines,
        payment_lines,
        _SCENARIOS,
    )


def _random_contract(rng: random.Random, contract_id: int) -> dict:
    month = month_end(date(2022, 10, 1), rng.randrange(37))
    registration_date = month.replace(day=rng.choice([1, 1, 5, 6, 17, month.day]))
    return contract(
        contract_id,
        registration_date.isoformat(),
        rng.choice([1, 1, 0.5, 0.125, 0.345, 0.355, 2.718282, 0.000165, 0, -0.125]),
        rng.choice([-40, -1, 0, 27, 30, 61, 180, 365, 365, 540, 540, 900, 4000]),
        registration_month=rng.choice(
            [month, month, month, registration_date]
        ).isoformat(),
        company=rng.choice(
            ["Lumavela", "Korrindo"] * 4 + ["Korrindo ", "Zé", "Ze\u0301", "", 'A, "B"']
        ),
        country=rng.choice(["North", "South", "East"]),
        gender=rng.choice(["Female", "Male"]),
        household_size=rng.choice([0, 3, 8, 99]),
        occupation=rng.choice(["Farmer", " Trader ", "mends nets, " * 300]),
        source_of_light=rng.choice(["Candles", "Torch"]),
        contract_type=rng.choice(["FINANCED"] * 10 + ["CASH", "financed"]),
        product_family=rng.choice(["Home", "Phone"]),
        baseunit_productname=rng.choice(["H1", 'TV 24"', "back\\slash"]),
        has_accessory=rng.choice([0, 0, 1, 2]),
        contract_value_usd=money(rng.choice([15, 100, 333.333333])),
    )


def _random_payments(rng: random.Random, terms: dict) -> Iterable[dict]:
    registration_date = date.fromisoformat(terms["registration_date"])
    daily_amount = terms["daily_payment_amount_usd"]
    payment_probability = rng.choice([0, 0.3, 0.9, 1])
    for month_offset in range(
        rng.choice([-2, 0, 0]), max(terms["contract_tenor_days"], 0) // 30 + 4
    ):
        pay_month = month_end(registration_date, month_offset)
        if pay_month <= date(2025, 7, 31) and rng.random() < payment_probability:
            due = daily_amount * pay_month.day
            amounts = [[due]] * 8 + [
                [due / 2] * 2,
                [due - money(0.004)],
                [3 * due],
                [due, -due],
                [-9],
                [0],
                [2],
            ]
            for amount in rng.choice(amounts):
                month_close = utc_timestamp(pay_month.isoformat()) + timedelta(days=1)
                received_at = month_close + timedelta(
                    seconds=rng.choice([-900_000, -900_000, -1, 0, 4_000_000])
                )
                payment_date = pay_month.replace(
                    day=rng.choice([pay_month.day] * 5 + [1, 14])
                )
                contract_id = terms["contractid"] if rng.random() < 0.98 else -1
                yield make_payment(
                    contract_id, payment_date.isoformat(), amount, received_at
                )


def _corrupt_row(rng: random.Random, row: dict, date_column: str) -> dict:
    corrupted = {
        name: None if rng.random() < 0.02 and "_at" not in name else value
        for name, value in row.items()
    }
    return (
        {**corrupted, date_column: rng.choice(BAD_DATES)}
        if rng.random() < 0.05
        else corrupted
    )


def _random_updates(rng: random.Random, size: int) -> list[dict]:
    days = (
        "2023-06-30",
        "2023-07-01",
        "2024-02-29",
        "2024-11-11",
        "2025-07-31",
        "2025-08-01",
    )
    times = ("00:00", "00:20", "00:40", "23:00", "23:59:59.999999")
    updates = []
    for update_id in rng.sample(range(size), size):
        update_row = update(
            update_id,
            rng.choice([7, rng.randrange(20), rng.randrange(size - 60, size + 40)]),
            changed=f"{rng.choice(days)}T{rng.choice(times)}",
            received=rng.choice(days),
            cancelled=rng.choice([False, False, False, None, True]),
            registered=rng.choice(["2023-01-15", "2024-06-01"]),
            tenor=rng.choice([400, 400, 900]),
            company=rng.choice(["Lumavela", "Lumavela", "Korrindo"]),
        )
        updates.append(
            {
                **_corrupt_row(rng, update_row, "registration_date"),
                "update_id": update_id,
            }
        )
    return updates + updates[:30]


def _csv_line(fields: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().replace("\r", "").replace("\n", "")


def _make_csv_lines(rng: random.Random, rows: list[dict], layout: Layout) -> list[dict]:
    """Split the rows across CSV files with different headers, corrupting some values and lines."""
    edge_values = (
        "NA",
        "n/a",
        "None",
        "nan",
        " NA",
        "180.0",
        "4.5",
        "7,25",
        "1e3",
        "+1",
        ".5",
        "1.",
        "0.1234567",
        "-0",
    )
    headers = {
        "plain.csv": list(layout.columns),
        "reversed.csv": ["note", *reversed(layout.columns)],
        "quoted.csv": [*layout.columns, layout.required[0]],
        "bare.csv": list(layout.required),
        "refused.csv": [f" {layout.required[0]}", *layout.required[1:-1]],
    }
    files = {}
    for i, (name, header) in enumerate(headers.items()):
        quoting = csv.QUOTE_ALL if name == "quoted.csv" else csv.QUOTE_MINIMAL
        files[name] = [_csv_line(header, quoting)]
        for row in rows[i :: len(headers)]:
            values = [row.get(column, 'said "yes", then "no"') for column in header]
            line = _csv_line(
                [rng.choice(edge_values) if rng.random() < 0.03 else v for v in values],
                quoting,
            )
            malformed_lines = [
                None,
                "",
                line[: len(line) // 2],
                f"{line},",
                f'{line}"',
                f'"a"b{line}',
                f'x"{line}',
            ]
            files[name].append(
                rng.choice(malformed_lines) if rng.random() < 0.1 else line
            )
    body = files["plain.csv"][:4]
    return make_line_rows(
        {
            **files,
            "null.csv": [None, *body],
            "empty.csv": ["", *body],
            "open.csv": ['"a,b', *body],
        }
    )


_SCENARIOS = [
    dict(zip(SCENARIOS.columns, (scenario_id, *values), strict=True))
    for scenario_id, values in enumerate(
        [
            (date(2025, 8, 1), 12, 0.15, 1.0),
            (date(2025, 8, 31), 1, 0.0, 1.0),
            (date(2024, 1, 31), 2**31 - 1, 1.0, 0.0),
            (date(2019, 1, 1), 60, 0.1, 0.5),
            (date(2070, 1, 1), 12, 0.1, 0.5),
            (None, 12, 0.1, 0.5),
            (date(2025, 8, 1), None, 0.1, 0.5),
            (date(2025, 8, 1), 0, 0.1, 0.5),
            (date(2025, 8, 1), -(2**31), 0.1, 0.5),
            (date(2025, 8, 1), 12, float("nan"), 0.5),
            (date(2025, 8, 1), 12, -0.1, 0.5),
            (date(2025, 8, 1), 12, 0.1, 1.5),
            (date(2025, 8, 1), 12, 0.1, None),
        ]
    )
]
