"""Small test corpora. All texts, names, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er in an re on ing ly ed st ou wh".split(),
    "de": "sch ein ung ge ver keit ü ä pf tz ber lich".split(),
    "fr": "eau é è ou ai ment que elle oi eux ç ier".split(),
    "ru": "ст но то на ен ов ни ра во ко ль ый".split(),
}
# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "count",
    "doc",
    "draw",
    "evidence",
    "findings",
    "fingerprint",
    "item_id",
    "report",
    "root",
    "row",
    "row_key",
    "score",
    "spans",
    "term",
    "text_hash",
    "variant",
    "verdict",
    "word",
    "a.b",
)

Row = tuple[int | None, str | None]


def generate_text(seed: object, num_words: int, language: str = "en") -> str:
    rng = random.Random(f"{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "12 + 30 = ?"),
    (9005, generate_text("long", 200_000)),
    (9006, "a" * 30_000),
    (9007, "\x00nul ﻿  \U0001f35a चावल 漢字 İß \x1c\x85 it's   <|endoftext|>\n\n x"),
    (9008, generate_text("twice", 40)),
    (9008, generate_text("twice", 40)),
    (9009, generate_text("one id", 40)),
    (9009, generate_text("two texts", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-(2**62), generate_text("negative", 40)),
]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, string ``extra_cols`` and ``CLASHING_NAMES``."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(("text", *extra_cols), pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(3)
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
