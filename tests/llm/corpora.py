"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

SYLLABLES = {
    "aa": ["ka", "ri", "mo", "ten", "su", "lo", "na", "pe"],
    "bb": ["sch", "ung", "ei", "ber", "ü", "keit", "en", "tz"],
    "cc": ["eau", "é", "oi", "que", "le", "aux", "ç", "ment"],
}


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_rows() -> list[Row]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, special characters and long text."""
    long_text = "\n".join(generate_text(("long", line), 40) for line in range(1500))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "one"),
        (904, "Two WORDS"),
        (905, generate_text("twice", 80)),
        (905, generate_text("twice", 80)),
        (906, generate_text("first", 70)),
        (906, generate_text("second", 70)),
        (None, generate_text("nameless", 90)),
        (None, None),
        (-907, "É É   😀 a\x00b \x1c İ ſ K\n\n\nx\r\nx\r\n"),
        (2**40, long_text),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(
        partitions
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output and intermediate names, plus a pass-through column."""
    conflicting = ("row_key", "Row_Hash", "computed", "label", *names)
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in conflicting), "7 AS `odd.name`"
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
