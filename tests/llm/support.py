"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from postloom.llm.documents import SCHEMAS
from tests.support import make_arrow_table, make_df

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = ("key", "key_", "cuts", "plan", "row", "group", "first", "a.b")
LONG_TEXT = "\n".join(
    " ".join(f"long{line}x{pos}" for pos in range(12)) for line in range(4_000)
)
EDGE_CASE_ROWS = [
    (None, "a row without an id says this"),
    (None, None),
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "Über größe 😀 ÉTÉ　été nul\x00byte"),
    (905, "a repeated row"),
    (905, "a repeated row"),
    (906, "one id with two texts"),
    (906, "quite another text for the same id"),
    (-907, LONG_TEXT),
]

DocumentRows = list[tuple[int | None, str | None]]


def make_documents_df(
    spark: SparkSession, rows: DocumentRows, **extra_columns: list
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows. Pass extra columns as lists of values."""
    return make_df(
        spark, SCHEMAS["documents"], _to_records(rows, extra_columns)
    ).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def write_corpus(
    folder: Path,
    rows: DocumentRows,
    labels: list[dict] = (),
    benchmark: list[dict] = (),
    **extra_columns: list,
) -> str:
    tables = {
        "documents": _to_records(rows, extra_columns),
        "labels": list(labels),
        "benchmark": list(benchmark),
    }
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_records(rows: DocumentRows, extra_columns: dict[str, list]) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        | {name: values[i] for name, values in extra_columns.items() if i < len(values)}
        for i, (doc_id, text) in enumerate(rows)
    ]


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_prose(rng: random.Random, n_lines: int) -> str:
    """Generate lines of ten words, mixing random words with English stop words."""

    def random_word() -> str:
        synthetic_word = "".join(
            rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8))
        )
        return (
            rng.choice(("the", "of", "is")) if rng.random() < 0.25 else synthetic_word
        )

    return "\n".join(
        " ".join(random_word() for _ in range(10)).capitalize() + "."
        for _ in range(n_lines)
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
