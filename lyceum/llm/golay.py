"""Generates fuzzy-match keys for 64-bit fingerprints using the binary Golay code.

It is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. Decoding
therefore hashes a word to a 12-bit index that is stable under most small changes, and all words within distance 1 of
that word decode to at most six indices.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

# The bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all masks of ``width`` bits with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(max_flips + 1)
        for bits in combinations(range(width), n)
    ]


def _remainders(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


_PARITY_CHECKS = _remainders(np.arange(2**INDEX_BITS) << CHECK_BITS)
_CORRECTABLE_ERRORS = np.array(bit_flip_masks(WORD_BITS, 3))
_ERROR_BY_SYNDROME = _CORRECTABLE_ERRORS[np.argsort(_remainders(_CORRECTABLE_ERRORS))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    syndromes = _PARITY_CHECKS[words >> CHECK_BITS] ^ (words & (2**CHECK_BITS - 1))
    return (words ^ _ERROR_BY_SYNDROME[syndromes]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and 36-bit keys, deduplicated per fingerprint.

    A key concatenates one codeword index per segment. Two fingerprints within Hamming distance ``2 * radius`` share a
    key, because they have a midpoint within ``radius`` bits of both. By the pigeonhole principle those few errors
    cannot affect every segment at once, so instead of combining the neighbouring indices of all segments, it is enough
    to enumerate the ways of distributing ``radius`` errors across the segments.
    """
    segments = [
        fingerprints[:, None] >> offset & (2**width - 1) for offset, width in SEGMENTS
    ]
    key_arrays = []
    for error_counts in product(range(radius + 1), repeat=len(SEGMENTS)):
        if sum(error_counts) == radius:
            keys = np.zeros((len(fingerprints), 1), np.int64)
            for segment, (_, width), max_flips in zip(segments, SEGMENTS, error_counts):
                neighbours = decode(
                    segment ^ np.array(bit_flip_masks(width, max_flips))
                )
                keys = np.repeat(
                    keys << INDEX_BITS, neighbours.shape[1], axis=1
                ) | np.tile(neighbours, keys.shape[1])
            key_arrays.append(keys)
    keys = np.sort(np.concatenate(key_arrays, axis=1), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_distinct)[0], keys[is_distinct]
