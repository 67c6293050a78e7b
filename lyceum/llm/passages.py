"""Splits texts into overlapping passages so that identical word windows always fall in passages with the same anchor.

A window's anchor is its minimizer: the lowest hash among its word n-grams (Roberts et al., Bioinformatics 2004).
Adjacent windows usually share an anchor, and a passage is a run of such windows. Each window belongs to one passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from lyceum.llm.ragged import (
    Words,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    to_python_strings,
)

# The golden ratio as an odd 64-bit constant, used as the rolling hash base and the bit-mixing multiplier.
_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, to_python_strings(texts.cast(pa.large_binary()))),
        np.uint64,
        len(texts),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(_MULTIPLIER)
    return values ^ values >> np.uint64(29)


def split_passages(words: Words, window_size: int) -> dict[str, np.ndarray]:
    """Return each passage's source ``row``, ``start`` and ``length`` in words, ``anchor``, ``digest`` of its words,
    and ``anchor_count``, the number of its n-grams that hash to the anchor.
    """
    ngram_size = window_size // 3 + 1
    ngrams_per_window = window_size - ngram_size + 1
    rolling_hash = _RollingHash(words)
    ngram_hashes = rolling_hash.of(
        np.arange(words.offsets[-1] - ngram_size + 1), ngram_size
    )

    window_starts = words.window_starts(window_size)
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
    indices = np.arange(len(window_starts))
    is_boundary = (anchors != np.roll(anchors, 1)) | (
        np.diff(window_starts, prepend=-2) != 1
    )
    # The anchor never changes in repetitive text, so also cap passages at the maximum length for non-repetitive text.
    first_windows = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_boundary)) % ngrams_per_window
        == 0
    )
    passage_starts = window_starts[first_windows]
    anchors = anchors[first_windows]
    lengths = np.diff(first_windows, append=len(window_starts)) + window_size - 1

    ngram_counts = lengths - ngram_size + 1
    is_anchor = ngram_hashes[concat_ranges(passage_starts, ngram_counts)] == np.repeat(
        anchors, ngram_counts
    )
    rows = row_indices(words.counts)[passage_starts]
    return {
        "row": rows,
        "start": passage_starts - words.offsets[rows],
        "length": lengths,
        "anchor": mix_bits(anchors).view(np.int64),
        "digest": rolling_hash.of(passage_starts, lengths).view(np.int64),
        "anchor_count": row_sums(is_anchor, lengths_to_offsets(ngram_counts)),
    }


class _RollingHash:
    """Computes a polynomial hash of any word range in constant time, using prefix sums modulo 2^64."""

    def __init__(self, words: Words) -> None:
        word_ids, vocabulary = words.numbered()
        powers = np.cumprod(np.full(len(word_ids), _MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(word_ids), pow(_MULTIPLIER, -1, 2**64), np.uint64)
        )
        self._sums = np.pad(
            np.cumsum(hash_texts(vocabulary)[word_ids] * powers), (1, 0)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix_bits(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
