"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lyceum.llm.corpus import SCHEMAS
from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "a",
    "A  b",
    "É é\xa0x y\x1cz\x85",
    "😀 数据库 ▁x\x00",
    "same",
    "same",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "_computed",
    "_key",
    "key",
    "_spans",
    "_path",
    "_leaf",
    "path",
    "tokens",
    "fingerprint",
    "good",
    "a.b",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int) -> str:
    syllables = [
        "an",
        "be",
        "ci",
        "do",
        "en",
        "fa",
        "gu",
        "he",
        "in",
        "lo",
        "mé",
        "st",
        "th",
        "ur",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``texts``, with null metadata and extra conflicting columns."""
    rows = enumerate(texts) if ids is None else zip(ids, texts)
    return with_conflicting_columns(
        frame(spark, SCHEMAS["documents"], rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    values = result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    assert set(values) == {"extra"}
