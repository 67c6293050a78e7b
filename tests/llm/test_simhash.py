"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lyceum.llm import golay
from lyceum.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    words_of,
)
from tests.support import frame, sort_rows, collect_rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def groups(nodes: list[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_close_pairs(nodes: list[int], max_distance: int) -> list[tuple]:
    return [
        (left, right)
        for left in nodes
        for right in nodes
        if hamming_distance(left, right) <= max_distance
    ]


def test_golay_corrects_three_bit_errors_and_neighbourhoods_have_one_or_six_indices():
    errors = np.array(golay.bit_flip_masks(23, 3))
    for codeword in (
        0,
        golay.GENERATOR_POLYNOMIAL,
        golay.GENERATOR_POLYNOMIAL << 11 ^ golay.GENERATOR_POLYNOMIAL << 4,
        2**23 - 1,
    ):
        assert (golay.decode(codeword ^ errors) == codeword >> 11).all()
    words = np.random.default_rng(0).integers(2**23, size=(500, 1))
    assert {
        len(set(row))
        for row in golay.decode(words ^ np.array(golay.bit_flip_masks(23, 1))).tolist()
    } == {1, 6}


@pytest.mark.parametrize("seed", range(3))
def test_fingerprints_within_hamming_distance_two_share_a_key(seed):
    centre = random.Random(seed).getrandbits(64)
    rows, keys = golay.fuzzy_keys(
        np.array(
            [to_signed_int64(centre ^ error) for error in golay.bit_flip_masks(64, 2)]
        ),
        1,
    )
    assert set(rows[np.isin(keys, keys[rows == 0])]) == set(rows)
    assert np.bincount(rows).max() <= 16


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_connected_components_match_brute_force_in_sparse_and_dense_buckets(
    spark, limit
):
    rng, nodes = random.Random(limit), set()
    for size in [200, *[3] * 60]:
        centre, noisy_bits = rng.getrandbits(64), [63, *rng.sample(range(63), 13)]
        errors = (
            sum(1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 4)))
            for _ in range(size)
        )
        nodes |= {to_signed_int64(centre ^ error) for error in errors}
    edges = collect_rows(
        link_fingerprints(
            frame(spark, "fingerprint long", zip(nodes)), limit
        ).distinct()
    )
    assert all(hamming_distance(*edge) <= limit for edge in edges)
    assert groups(nodes, edges) == groups(nodes, find_close_pairs(nodes, limit))


def test_groups_near_duplicates_transitively_and_keeps_one_per_group(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "A B",
        "ÉA",
        "éa",
        "x y z " * 5000,
        "only with a null id",
    ]
    for _ in range(3):
        words = prose(rng, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "Edited"
            texts.append(" ".join(words))
    ids = rng.sample(range(-50, 50), len(texts))
    ids[0] = ids[texts.index("only with a null id")] = None
    ids, texts = [*ids, *ids[-6:]], [*texts, *texts[-6:]]

    fingerprints = list(map(fingerprint, texts))
    components = groups(fingerprints, find_close_pairs(fingerprints, 2))
    assert max(map(len, components.values())) > 3
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in zip(ids, fingerprints) if doc_id is not None
    ]
    min_ids = {
        group: min((doc_id for doc_id, fp in docs_with_id if fp in group), default=None)
        for group in components.values()
    }
    docs_df = make_documents(spark, texts, ids)
    assert collect_rows(near_duplicate_groups(docs_df)) == sort_rows(
        zip(ids, fingerprints, (min_ids[components[fp]] for fp in fingerprints))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == sort_rows(zip(min_ids.values()))
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
