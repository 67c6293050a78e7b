"""Test bit-sliced vector search against brute-force dot products."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lyceum.llm.bit_slices import BitSlicedBlock
from lyceum.llm.corpus import SCHEMAS
from lyceum.llm.search import build_index, quantize, top_k
from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_rows


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, weights in queries:
        scored = sorted(
            (-sum(w * x for w, x in zip(weights, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    "size, attributes, largest",
    [(1, 1, 0), (70, 1, 1), (130, 7, 2), (200, 64, 300), (9, 4, 2**30)],
)
def test_block_search_finds_top_k_for_any_width_and_breaks_ties_by_id(
    size, attributes, largest
):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size) - 3
    vectors = rng.integers(-largest, largest + 1, (size, attributes))
    actual = np.concatenate(
        list(BitSlicedBlock.of(ids, vectors).search(ids[:40], vectors[:40], 5))
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_search(rows, rows[:40], 5)
    ]
    assert sorted(actual.tolist()) == sorted(expected)


def test_top_k_is_exact_across_blocks_and_skips_invalid_rows(spark):
    rng = random.Random(2)
    valid_rows = [
        (vec_id, [rng.randint(-64, 64) / 512 for _ in range(6)])
        for vec_id in range(-20, 100)
    ]
    valid_rows += [(vec_id, [0.25] * 6) for vec_id in range(100, 160)] + [
        (160, []),
        (170, [1.0]),
        (180, [0.5] * 9),
        valid_rows[3],
    ]
    invalid_rows = [
        (200, None),
        (210, [None, 1.0]),
        (220, [math.nan]),
        (230, [-math.inf]),
        (240, [1e30]),
        (None, [9.0]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            frame(spark, SCHEMAS["embeddings"], valid_rows + invalid_rows)
        )
    )
    result_df = top_k(
        build_index(vectors_df, block_rows=50),
        vectors_df.where("vec_id % 10 = 0"),
        5,
        block_queries=8,
    )
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert collect_rows(result_df) == brute_force_search(
        rows, [row for row in rows if row[0] % 10 == 0], 5
    )


@pytest.mark.parametrize(
    "size, expected", [(0, []), (1, []), (2, [(0, 1, 1, 1), (1, 1, 0, 1)])]
)
def test_top_k_returns_all_neighbours_when_fewer_than_k_exist(spark, size, expected):
    vectors_df = quantize(
        frame(
            spark, SCHEMAS["embeddings"], [(vec_id, [-0.001]) for vec_id in range(size)]
        )
    )
    assert (
        collect_rows(top_k(build_index(vectors_df), vectors_df.union(vectors_df), 5))
        == expected
    )
