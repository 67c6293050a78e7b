"""A bit-sliced index of integer vectors. See Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", SIGMOD 2001.

Values are stored as one bitmap per bit position, least significant first, with 64 rows per machine word. Inner products
are accumulated in this representation, and the top-k rows are selected without decoding the scores of other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Attributes per group. Each group's subset sums are precomputed once and reused across queries.
GROUP_SIZE = 6
QUERIES_PER_PASS = 32


def pack(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask into uint64 bitmaps along its last (row) axis."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def unpack(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def add_in_place(total: np.ndarray, addend: np.ndarray) -> None:
    """Add ``addend`` to ``total`` with a ripple-carry adder. ``total`` must have enough slices to hold the sum."""
    carry = np.zeros_like(total[0])
    for position, bits in enumerate(total):
        carry_out = bits & carry
        bits ^= carry
        if position < len(addend):
            carry_out |= bits & addend[position]
            bits ^= addend[position]
        carry = carry_out


def top_k_mask(slices: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a [query, row] mask of the ``k`` eligible rows with the highest values. Earlier rows win ties."""
    selected, tied = np.zeros_like(eligible), eligible
    for bits in slices[::-1]:
        candidates = tied & bits
        within_k = (
            np.bitwise_count(selected | candidates).sum(axis=-1, keepdims=True) <= k
        )
        selected = np.where(within_k, selected | candidates, selected)
        tied = np.where(within_k, tied ^ candidates, candidates)
    remaining_slots = k - np.bitwise_count(selected).sum(
        axis=-1, keepdims=True, dtype=np.int32
    )
    tied_mask = unpack(tied)
    return unpack(selected) | (
        tied_mask & (tied_mask.cumsum(axis=-1, dtype=np.int32) <= remaining_slots)
    )


@dataclass(frozen=True)
class BitSlicedBlock:
    """A block of rows sorted by ``ids``. ``slices`` [bit, attribute, word] stores each value's offset from ``lows``."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        order = np.argsort(ids)
        min_values = vectors.min(axis=0)
        offsets = np.ascontiguousarray((vectors[order] - min_values).T)
        bits = range(max(1, int(offsets.max()).bit_length()))
        return BitSlicedBlock(
            ids[order],
            min_values,
            np.stack([pack((offsets >> bit & 1).astype(bool)) for bit in bits]),
        )

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query id, row id, inner product) for each query's top ``k``, excluding self-matches."""
        num_attributes = len(self.lows)
        weights = _zero_pad(weights[:, :num_attributes], num_attributes)
        subset_sums = self._subset_sums()
        for start in range(0, len(weights), QUERIES_PER_PASS):
            ids = query_ids[start : start + QUERIES_PER_PASS]
            batch = weights[start : start + QUERIES_PER_PASS]
            products, bias = self._products(subset_sums, batch)
            query_idx, row_idx = np.nonzero(
                top_k_mask(products, pack(self.ids != ids[:, None]), k)
            )
            # Scores fit in 64 bits, so wraparound arithmetic gives the correct result.
            bits = products[:64, query_idx, row_idx // 64] >> (row_idx % 64).astype(
                np.uint64
            ) & np.uint64(1)
            biased_scores = (
                bits << np.arange(len(bits), dtype=np.uint64)[:, None]
            ).sum(axis=0)
            scores = (biased_scores - np.uint64(bias % 2**64)).view(np.int64) + (
                batch @ self.lows
            )[query_idx]
            yield np.column_stack([ids[query_idx], self.ids[row_idx], scores])

    def _subset_sums(self) -> np.ndarray:
        """Compute subset sums as slices [bit, group, subset, word]. A subset is a bitmask over a group's attributes."""
        num_bits, num_attributes, num_words = self.slices.shape
        num_groups = -(-num_attributes // GROUP_SIZE)
        grouped_slices = _zero_pad(self.slices, num_groups * GROUP_SIZE).reshape(
            num_bits, num_groups, GROUP_SIZE, num_words
        )
        sums = np.zeros(
            (num_bits + GROUP_SIZE.bit_length(), num_groups, 2**GROUP_SIZE, num_words),
            np.uint64,
        )
        for attribute in range(GROUP_SIZE):
            sums_with_attribute = sums[:, :, 2**attribute : 2 ** (attribute + 1)]
            sums_with_attribute[...] = sums[:, :, : 2**attribute]
            add_in_place(sums_with_attribute, grouped_slices[:, :, attribute, None])
        return sums

    def _products(
        self, subset_sums: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the weighted sums of ``slices`` as slices [bit, query, word], and the constant bias to subtract."""
        _, num_groups, _, num_words = subset_sums.shape
        weight_bits = int(np.maximum(weights, ~weights).max()).bit_length() + 1
        bit_planes = (
            _zero_pad(weights, num_groups * GROUP_SIZE)
            >> np.arange(weight_bits)[:, None, None]
            & 1
        )
        subset_masks = bit_planes.reshape(
            weight_bits, len(weights), num_groups, GROUP_SIZE
        ) @ 2 ** np.arange(GROUP_SIZE)

        sum_bits = len(self.slices) + (len(self.lows) - 1).bit_length()
        plane_sums = np.zeros(
            (sum_bits, weight_bits, len(weights), num_words), np.uint64
        )
        for group in range(num_groups):
            add_in_place(
                plane_sums, subset_sums[:, group].take(subset_masks[..., group], axis=1)
            )
        # The two's complement sign bit has a negative place value. Bitwise NOT negates its sum, up to a constant bias.
        plane_sums[:, -1] = ~plane_sums[:, -1]
        products = np.zeros(
            (sum_bits + weight_bits, len(weights), num_words), np.uint64
        )
        for plane in range(weight_bits):
            add_in_place(products[plane : plane + sum_bits + 1], plane_sums[:, plane])
        return products, (2**sum_bits - 1) << (weight_bits - 1)


def _zero_pad(values: np.ndarray, num_attributes: int) -> np.ndarray:
    """Zero-pad the second axis to length ``num_attributes``."""
    return np.pad(
        values,
        [(0, 0), (0, num_attributes - values.shape[1])] + [(0, 0)] * (values.ndim - 2),
    )
