"""Ragged array helpers. Variable-length rows are stored as a flat values array plus row offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open interval."""
    coverage = np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )
    return coverage[:size] > 0


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(rows: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(rows).fill_null(0).to_numpy().astype(np.int64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def to_python_strings(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace (space and U+0009 to U+000D)."""

    values: pa.Array
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Words:
        """Split ``texts`` into words. Null and blank texts have no words."""
        tokens = pc.ascii_split_whitespace(texts)
        unfiltered = Words(tokens.flatten(), lengths_to_offsets(list_lengths(tokens)))
        return unfiltered.where(pc.binary_length(unfiltered.values).to_numpy() > 0)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> Words:
        return Words(
            self.values.filter(pa.array(mask)), lengths_to_offsets(mask)[self.offsets]
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Words:
        return Words(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.offsets, self.values), pa.scalar(" ", self.values.type)
        )
