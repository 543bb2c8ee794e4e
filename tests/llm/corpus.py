"""Generators for small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ["ta", "ko", "mi", "ra", "ne", "su", "lo"],
    "bb": ["sch", "ün", "ber", "keit", "ge", "tz", "ei"],
    "cc": ["да", "ни", "ко", "ва", "ре", "мы", "сто"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12345 !!! 67",
    "x",
    "é",
    "\U0001f600 \x00",
    "word " * 100_000,
]


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def make_sentence(rng: random.Random, lang: str = "aa") -> str:
    return " ".join(words(rng, rng.randint(8, 16), lang)).capitalize() + "."


def make_prose(rng: random.Random, n_lines: int = 4, lang: str = "aa") -> str:
    return "\n".join(
        f"{make_sentence(rng, lang)} {make_sentence(rng, lang)}" for _ in range(n_lines)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession, *colliding_cols: str) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_TEXTS`` plus a duplicate row and a row with a null ID.

    Extra columns are named to collide with output or intermediate columns.
    """
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "no id here")]
    extra_cols = ["id", "key", "count", "dotted.name", *colliding_cols]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return spark.createDataFrame(
        [(*row, *["extra"] * len(extra_cols)) for row in rows], schema
    )
