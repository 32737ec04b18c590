"""Small shops for the tests. All names, phones and amounts are made up, and so are their faults."""

from __future__ import annotations

import csv
import random
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.datasets import ALL_DATASETS, Dataset

# Rows are CSV lines of source columns, or tuples of row_seq, load_date and the source columns.
Rows = str | Sequence[tuple]

FIRST_LOAD_DATE = date(2026, 1, 1)

# Small enough for every result to be worked out by hand.
SAMPLE_SHOP_ROWS = {
    "products": """
        A,Alpha,Food,10,15,5
        A,Alpha copy,Food,99,99,5
        B,Beta,Food,20,30,5
        C,Gamma,Home,5,8,50
        D,,Home,4,6,2
        E,Epsilon,Home,abc,9,0
    """,
    "customers": """
        K1,One,0123,Regular
        K1,One again,,Regular
        K2,Two,,Wholesale
    """,
    "suppliers": "V1,Vendor",
    "sales": """
        S1,2026-01-01,A,K1,32,0,480,CASH
        S1,2026-01-01,A,K1,9,0,135,CASH
        S2,2026-01-08,A,K1,0,0,15,UPI
        S2,2026-01-08,A,K1,30,,450,UPI
        S3,2026-01-15,A,K2,3,0,45,CREDIT
        S4,2026-01-07,B,K2,16,0,480,
        S5,2026-01-16,C,,16,0,128,CARD
        S6,2026-01-16,B,K1,x,0,30,CASH
        S7,2026-01-16,Z,K1,1,0,50,CREDIT
        S8,2026-02-30,A,K1,1,0,15,CASH
        ,2026-01-02,A,K1,1,0,15,CASH
        S9,2026-01-02,A,K1,1,0,-15,CASH
    """,
    "payments": """
        T1,S1,2026-01-01,479,SUCCESS
        T1,S1,2026-01-01,479,SUCCESS
        T2,S2,2026-01-08,448.99,FAILED
        T3,S5,2026-01-17,128,SUCCESS
        T4,,2026-01-07,480,SUCCESS
    """,
    "purchases": """
        R1,2025-12-31,V1,A,60,10,1
        R2,2026-01-02,V1,B,23,,999
        R3,2026-01-02,V1,C,40,5,200
        R4,2026-01-02,V1,E,3,,27
        R5,2026-01-02,V1,D,-1,4,-4
    """,
    "credit": """
        U1,K2,2026-01-10,2026-02-09,45,
        U2,K2,2026-01-01,bad,100,120
        U3,K1,2026-01-16,2026-02-15,50,20
        U4,K1,2026-01-03,2026-02-02,,5
        U5,,2026-01-03,2026-02-02,10,0
    """,
    "festivals": "G1,Fair,2026-01-15,2026-01-20",
}

EDGE_CASE_TEXTS = (
    "plain",
    " outer spaces ",
    "comma, inside",
    'a "quoted" word',
    '"',
    '""',
    "back\\slash\\",
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "blank\n\nline",
    "#comment",
    "007",
    "\ttab",
    "चावल 5 किलो",
    "é and é",
    "\U0001f35a bowl",
    "long " * 900,
    "nul\x00byte",
    "\x00",
    '\x00"',
    "\ufeffmark",
    "odd\u2028\x85\x1aends",
    "ends in return\r",
    "\n",
    "\r",
    " ",
    'slash\\"quote',
)


def to_landing_rows(rows: Rows) -> list[tuple]:
    """The rows as tuples with landing columns."""
    if not isinstance(rows, str):
        return list(rows)
    records = csv.reader(line.strip() for line in rows.strip().splitlines())
    return [
        (n, FIRST_LOAD_DATE, *(v or None for v in record))
        for n, record in enumerate(records, 1)
    ]


def _write(
    path: Path, fields: Sequence[tuple[str, pa.DataType]], rows: Sequence[tuple]
) -> None:
    schema = pa.schema(fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_raw(path: Path, dataset: Dataset, rows: Rows) -> None:
    landing = [("row_seq", pa.int64()), ("load_date", pa.date32())]
    _write(
        path,
        landing + [(name, pa.string()) for name in dataset.columns],
        to_landing_rows(rows),
    )


def write_landing_tables(
    folder: Path, uploads: Sequence[tuple] = (), **rows: Rows
) -> str:
    """Write all landing tables; datasets that are not given are empty."""
    for dataset in ALL_DATASETS:
        write_raw(
            folder / f"raw_{dataset.name}.parquet", dataset, rows.get(dataset.name, ())
        )
    fields = [("upload_id", pa.int64()), ("load_date", pa.date32())]
    fields += [("file_name", pa.string()), ("file_text", pa.string())]
    _write(folder / "sales_uploads.parquet", fields, uploads)
    return str(folder)


def write_csv(
    path: Path, header: Sequence[str], records: Sequence[Sequence], ending="\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows([header, *records])


def write_csv_sources(folder: Path, **rows: Rows) -> str:
    """Write all eight CSV sources; datasets that are not given have only a header."""
    for dataset in ALL_DATASETS:
        records = [
            row[2:] for row in sorted(to_landing_rows(rows.get(dataset.name, ())))
        ]
        write_csv(folder / f"{dataset.file_stem}.csv", list(dataset.columns), records)
    return str(folder)


def read_report(folder: Path) -> list[dict[str, str]]:
    """The records of an exported report as another tool would read them."""
    records = []
    for path in sorted(folder.glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def generate_messy_rows(seed: int, sales: int = 700) -> dict[str, list[tuple]]:
    """A shop full of ties, repeats, hot keys, extreme values, bad text and disordered nights."""
    rng = random.Random(seed)
    missing = [None, "", "NA", "null", "#N/A N/A"]
    anchors = [
        date(2025, 8, 25),
        date(2025, 12, 20),
        date(2026, 3, 22),
        date(2026, 8, 20),
    ]
    days = [
        anchor + timedelta(offset) for anchor in anchors for offset in range(0, 44, 2)
    ]

    def mostly(usual: Sequence, odd: Sequence = (), share: float = 0.12):
        return rng.choice([*odd, *missing] if rng.random() < share else usual)

    def ids(prefix: str, count: int, hot_share: float = 0.0) -> list[str]:
        names = [f"{prefix}{number}" for number in range(count)]
        return (
            names
            + [names[0]] * int(count * hot_share)
            + [f"{prefix}\U0001f35a", f"{prefix}～"]
        )

    def day():
        text = rng.choice(days).isoformat()
        odd = [f" {text}", f"{text}T23:59:59+14:00", "2026-02-30", "2026-03", "1/5/26"]
        return mostly([text], odd)

    def number(*usual: str):
        odd = ["0", "-3", "0.004", " +2.5e1 ", ".5", "7.", "1,250.00", "१२", "2 pcs"]
        return mostly(usual, [*odd, "999999999.99"])

    def amount():
        return number("10", "10", "11", "11.01", "25.50", "120")

    def table(count: int, make) -> list[tuple]:
        places = rng.sample(range(-5, 2**40, 2**28 + 1), count)
        return [(place, rng.choice(days), *make()) for place in places]

    def product():
        return mostly(ids("P", 26, hot_share=0.5), ["p1", "P1 ", "P99"], 0.05)

    def customer():
        return mostly(ids("K", 12, hot_share=2), ["k1", "K99"])

    def phone():
        digits = str(rng.randrange(20)).rjust(8, "0")
        return mostly(
            [digits, f"({digits[:3]}) {digits[3:]} shop"], ["12345", "11111111"]
        )

    def name():
        spellings = ["Fine Tea", "fine tea", "Bold Rice 5 kg", "Bld Rice 5kg"]
        return mostly(spellings, EDGE_CASE_TEXTS, 0.4)

    sale_ids = ids("S", sales, hot_share=0.1)
    categories = ["Food", "Food", "Home", "home"]
    methods = ["CASH", "UPI", "CARD", "CREDIT"]
    return {
        "products": table(
            70,
            lambda: (
                mostly(ids("P", 30)),
                name(),
                mostly(categories),
                number("4", "5.55"),
                amount(),
                number("0", "5", "20.5"),
            ),
        ),
        "customers": table(
            40,
            lambda: (
                mostly(ids("K", 20)),
                name(),
                phone(),
                mostly(["Family", "Trade"]),
            ),
        ),
        "suppliers": table(10, lambda: (mostly(ids("V", 6)), name())),
        "sales": table(
            sales,
            lambda: (
                mostly(sale_ids, share=0.03),
                day(),
                product(),
                customer(),
                number("1", "2", "0.125"),
                number("0", "0", "1.5"),
                amount(),
                mostly(methods, ["credit", "CREDIT ", "a\nnote"]),
            ),
        ),
        "payments": table(
            sales,
            lambda: (
                mostly(ids("T", sales, 0.1), share=0.03),
                mostly(sale_ids, share=0.3),
                day(),
                amount(),
                mostly(["SUCCESS", "FAILED"]),
            ),
        ),
        "purchases": table(
            sales // 3,
            lambda: (
                mostly(ids("R", sales // 3), share=0.03),
                day(),
                mostly(ids("V", 4, 1), ["V99"]),
                product(),
                number("1", "3", "8.5"),
                number("4", "4.445", "6"),
                amount(),
            ),
        ),
        "credit": table(
            sales // 3,
            lambda: (
                mostly(ids("U", sales // 4), share=0.03),
                customer(),
                day(),
                day(),
                amount(),
                amount(),
            ),
        ),
        "festivals": table(9, lambda: (mostly(["G1", "G2"]), name(), day(), day()))
        + [(3, FIRST_LOAD_DATE, "G9", "Still to come", "2026-12-01", "2026-12-03")],
    }
