"""Text helpers for extracting words, normalizing answers and splitting comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    split,
    trim,
)


def distinct_words(text: Column | str) -> Column:
    """Extract distinct lowercase words, where a word is a run of Unicode letters and decimal digits."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0))


def normalize_answer(text: Column | str) -> Column:
    """Lowercase and trim an answer. Returns null if the result is empty."""
    return nullif(trim(lower(text)), lit(""))


def split_distinct_names(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, untrimmed entries. Returns an empty array for null input."""
    return coalesce(array_distinct(split(text, ",")), array().cast("array<string>"))
