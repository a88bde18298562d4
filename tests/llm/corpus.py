"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import collect_rows

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu ña ße".split()
)
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def words(text: str | None, fold: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if fold else {})
    )


# Null, empty, whitespace-only, non-ASCII and very long texts; null, extreme and duplicate ids; a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", ""),
    (9004, "É é 中文 \U0001f600\x00 x\x85y\x1cz", "b"),
    (9005, generate_text(9005, 30_000), "a"),
    (9006, "w" * 3_000, "b"),
    (None, generate_text(9007, 70), "b"),
    (-(2**63), generate_text(9008, 60), None),
    (2**63 - 2, generate_text(9009, 60), "a"),
    (9010, generate_text(9010, 60), "a"),
    (9010, generate_text(9011, 60), "b"),
    *[(9012, generate_text(9012, 80), "b")] * 2,
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)


def make_document_rows(texts: list[str]) -> list[tuple]:
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    assert Counter(collect_rows(result)) == Counter(expected)
