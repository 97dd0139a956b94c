"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Intermediate and output column names used by the operators.
CLASHING_COLUMNS = """key words lines spans span document hits terms fingerprint first kept n_words
    source text_hash row symbols held_out label features blocks failure_bits kinds place""".split()

# Nulls, blanks, unusual whitespace, duplicate rows, and different texts with the same ID.
EDGE_CASE_ROWS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "\ufeffÉTÉ İ 😀 no\xa0break\u2028here\x1c\x00"),
    (904, "A row that comes twice"),
    (904, "A row that comes twice"),
    (905, "One id"),
    (905, "but two texts"),
    (None, "A text without an id"),
    (None, None),
    (-(2**62), "  A negative id \n"),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(length: int, seed: object, vocabulary: int = 5000) -> str:
    """Generate random words of three to eight letters from a fixed vocabulary."""
    rng = random.Random(str(seed))
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(length))


def table(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and extra columns that expose name collisions."""
    extra_columns = [f"'extra' AS {name}" for name in CLASHING_COLUMNS]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).selectExpr(
        "*", *extra_columns
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(map(_to_hashable, local_rows))


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _make_word(word_id: int) -> str:
    letters = "".join(
        chr(ord("a") + word_id // 26**position % 26) for position in range(3)
    )
    return (letters * 3)[: 3 + word_id % 6]
