"""Test branch upload parsing against a reference CSV parser. The malformed files are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import shops
from tests.compare import assert_same_rows
from tillhouse.datasets import SALES
from tillhouse.functions.parsing import NULL_MARKERS
from tillhouse.plans.branch_uploads import (
    parse_sales_uploads,
    sales_upload_manifest,
    uploaded_sales_fact,
)

HEADER = ",".join(SALES.columns)
VALID_RECORD = "S1,2026-01-05,A,K1,2,0,30,CASH"


def parse_csv_reference(text):
    """Parse CSV text into one list of fields per record, or return None for an unclosed quote."""
    text = (text or "").removeprefix("\ufeff")
    records = []
    fields = [""]
    pos = 0
    line_start = 0
    field_start = 0
    in_quotes = False
    while pos < len(text):
        step = 1
        if in_quotes and text.startswith('""', pos):
            fields[-1] += '"'
            step = 2
        elif text[pos] == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and text[pos] == ",":
            fields.append("")
            field_start = pos + 1
        elif not in_quotes and text.startswith(("\n", "\r\n"), pos):
            step = 1 + (text[pos] == "\r")
            if pos > line_start:
                records.append(fields)
            fields = [""]
            line_start = pos + step
            field_start = pos + step
        else:
            fields[-1] += text[pos]
        pos += step
    return None if in_quotes else records + [fields] * (pos > line_start)


def expected_tables(uploads):
    delivery_counts = Counter(upload[0] for upload in uploads)
    parsed, manifest = [], []
    for upload_id, _, file_name, text in set(uploads):
        records = parse_csv_reference(text)
        metadata = (upload_id, file_name, delivery_counts[upload_id])
        if not records:
            manifest.append(
                (*metadata, "OPEN_QUOTE" if records is None else "EMPTY", *[None] * 3)
            )
            continue
        header, *data = records
        if set(SALES.columns) - {"customer_id"} - set(header):
            manifest.append((*metadata, "BAD_HEADER", *[None] * 3))
            continue
        length_diffs = [len(record) - len(header) for record in data]
        counts = (
            len(data),
            sum(n > 0 for n in length_diffs),
            sum(n < 0 for n in length_diffs),
        )
        manifest.append((*metadata, "ACCEPTED", *counts))
        for record_no, record in enumerate(data, 1):
            if len(record) <= len(header):
                padded = record + [""] * (len(header) - len(record))
                values = dict(reversed(list(zip(header, padded))))
                non_null = {
                    key: text
                    for key, text in values.items()
                    if text not in NULL_MARKERS
                }
                parsed.append(
                    (upload_id, record_no, *map(non_null.get, (*SALES.columns, "note")))
                )
    return parsed, manifest


def assert_uploads_match_reference(spark, source_dir):
    table = pq.read_table(f"{source_dir}/sales_uploads.parquet")
    expected_rows, expected_manifest = expected_tables(
        [tuple(row.values()) for row in table.to_pylist()]
    )
    assert_same_rows(parse_sales_uploads(spark, source_dir).collect(), expected_rows)
    manifest_df = sales_upload_manifest(spark, source_dir).drop("valid_records")
    assert_same_rows(manifest_df.collect(), expected_manifest)


def write_uploads(directory, *texts):
    return shops.write_landing_tables(
        directory,
        [(n, shops.FIRST_LOAD_DATE, "till.csv", t) for n, t in enumerate(texts)],
    )


def test_generated_uploads_match_reference_parser(spark, medium_shop):
    assert_uploads_match_reference(spark, medium_shop)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fuzzed_uploads_match_reference_parser(spark, tmp_path, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",,,",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "a",
        " ",
        "NA",
        "é",
        "\u2028",
    ]
    headers = [
        HEADER,
        f"\ufeff\n{HEADER}",
        f'"note",{HEADER},note',
        HEADER.replace(",", ";"),
        "",
    ]
    texts = [
        f"{rng.choice(headers)}\n{''.join(rng.choices(tokens, k=rng.randrange(30)))}"
        for _ in range(1500)
    ]
    assert_uploads_match_reference(
        spark, write_uploads(tmp_path, None, "", "\ufeff", HEADER, *texts)
    )


def test_very_long_files_and_fields(spark, tmp_path):
    many_records = "\n".join([HEADER, *[VALID_RECORD.replace("CASH", '"a,b"')] * 8000])
    long_field = HEADER + '\n"' + 'x""\n' * 60_000 + '"'
    assert_uploads_match_reference(
        spark,
        write_uploads(tmp_path, many_records, long_field, f"{HEADER}\n{',' * 100_000}"),
    )


def test_malformed_files_and_records_are_quarantined_with_reason(spark, tmp_path):
    mixed_csv = "\n".join(
        [
            HEADER,
            VALID_RECORD,
            f"{VALID_RECORD},extra",
            "S2,2026-01-05,A",
            "S3,2026-02-30,A",
            VALID_RECORD,
        ]
    )
    source_dir = write_uploads(
        tmp_path / "shop", mixed_csv, f'{HEADER}\n"S4,', "a;b", None
    )
    target_dir = str(tmp_path / "out")
    parse_sales_uploads(spark, source_dir, target_dir)
    quarantine_df = spark.read.parquet(f"{target_dir}/upload_quarantine").drop(
        "file_name"
    )
    assert sorted(quarantine_df.collect()) == [
        (0, 2, "TOO_MANY_FIELDS", f"{VALID_RECORD},extra"),
        (1, None, "OPEN_QUOTE", f'{HEADER}\n"S4,'),
        (2, None, "BAD_HEADER", "a;b"),
        (3, None, "EMPTY", None),
    ]
    sales_upload_manifest(spark, source_dir, target_dir)
    manifest_df = spark.read.parquet(f"{target_dir}/upload_manifest").filter(
        "upload_id = 0"
    )
    assert manifest_df.collect() == [(0, "till.csv", 1, "ACCEPTED", 5, 1, 2, 3)]


def test_uploaded_sales_are_cleaned_costed_and_deduplicated(spark, tmp_path):
    files = {
        10: [
            "B1,2026-01-05,A,,9,0,90,CASH",
            "B2,2026-01-05,A,,3,0,45,CASH",
            VALID_RECORD,
        ],
        2: [
            "B2,2026-01-05,A,,0,0,45,CASH",
            "B1,2026-01-05,A,,2,0,30,CASH",
            "B3,2026-01-05,Z",
        ],
    }
    uploads = [
        (n, shops.FIRST_LOAD_DATE, "", "\n".join([HEADER, *rows]))
        for n, rows in files.items()
    ]
    fact_df = uploaded_sales_fact(
        spark,
        shops.write_landing_tables(tmp_path, uploads * 2, **shops.SAMPLE_SHOP_ROWS),
    )
    assert sorted(
        fact_df.select("sale_id", "upload_id", "record_no", "gross_profit").collect()
    ) == [("B1", 2, 2, 10), ("B2", 10, 2, 15), ("B3", 2, 3, None)]
