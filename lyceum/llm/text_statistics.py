"""Per-document text statistics used by quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lyceum.llm.ragged import (
    Words,
    interval_mask,
    list_lengths,
    lengths_to_offsets,
    row_indices,
    row_sums,
)
from lyceum.llm.tasks import with_arrow_columns

REPEAT_WINDOW = 8

CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_letters": r"\pL",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}

WORD_COUNTS = ("n_words", "word_chars", "n_distinct_words", "n_repeat_words")
STATISTICS = (*WORD_COUNTS, "n_lines", "n_dup_lines", *CHARACTER_CLASSES)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace the ``STATISTICS`` columns, computed over each full ``text``. All are 0 for a null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any n-gram of ``REPEAT_WINDOW`` words
    that occurs at least twice in the text, including its first occurrence.
    """
    return with_arrow_columns(
        documents,
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        col("text"),
    )


def _compute_statistics(texts: pa.Array) -> dict:
    words = Words.of(texts)
    word_ids, vocabulary = words.numbered()
    word_stats = {
        name: pc.count_substring_regex(vocabulary, pattern)
        for name, pattern in CHARACTER_CLASSES.items()
    }
    word_stats["word_chars"] = pc.utf8_length(vocabulary)

    line_lists = pc.split_pattern(texts, "\n")
    all_lines = Words(
        line_lists.flatten(), lengths_to_offsets(list_lengths(line_lists))
    )
    lines = all_lines.where(
        pc.binary_length(pc.ascii_trim_whitespace(all_lines.values)).to_numpy() > 0
    )
    return {
        **{
            name: row_sums(counts.to_numpy()[word_ids], words.offsets)
            for name, counts in word_stats.items()
        },
        "n_words": words.counts,
        "n_distinct_words": _distinct_counts(word_ids, words.counts),
        "n_repeat_words": row_sums(
            _in_repeated_window(word_ids, words.counts), words.offsets
        ),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts
        - _distinct_counts(lines.numbered()[0], lines.counts),
    }


def _distinct_counts(value_ids: np.ndarray, row_lengths: np.ndarray) -> np.ndarray:
    packed_keys = np.sort(row_indices(row_lengths) << 32 | value_ids)
    return row_sums(
        np.diff(packed_keys, prepend=-1) != 0, lengths_to_offsets(row_lengths)
    )


def _in_repeated_window(word_ids: np.ndarray, row_lengths: np.ndarray) -> np.ndarray:
    """Flag words in n-grams repeated within a text, using prefix doubling and pruning unique n-grams at each step."""
    positions = np.arange(len(word_ids))
    packed_keys = row_indices(row_lengths) << 32 | word_ids
    length = 1
    while True:
        _, group_ids, group_sizes = np.unique(
            packed_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        positions = positions[is_repeated]
        if length == REPEAT_WINDOW:
            return interval_mask(positions, positions + length, len(word_ids))
        ngram_ids = np.full(len(word_ids) + REPEAT_WINDOW, -1)
        ngram_ids[positions] = group_ids[is_repeated]
        step = min(length, REPEAT_WINDOW - length)
        positions = positions[ngram_ids[positions + step] >= 0]
        packed_keys = ngram_ids[positions] << 32 | ngram_ids[positions + step]
        length = length + step
