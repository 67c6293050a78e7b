"""Test the operators against brute-force implementations on data with hot keys, ties and nulls."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product
from math import ceil

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct

from lyceum.operators import ordered, overlap
from lyceum.operators.graph import connected_components, page_rank
from lyceum.operators.intervals import split_by_grid, remove_overlaps
from lyceum.operators.lookup import lookup
from lyceum.operators.ordered import (
    RunningMax,
    Previous,
    RunningSum,
    with_running_measures,
    with_hot_key_blocks,
)
from lyceum.operators.percentile import exact_percentile
from tests.support import assert_same_rows, frame, collect_rows


def make_skewed_events(count: int = 3000) -> list[tuple]:
    """Generate events where about half share one hot key and about half of those share one timestamp."""
    rng = random.Random(7)
    events = [("hot", None, None, 1)]
    for seq in rng.sample(range(-(2**62), 2**62 - 1), count):
        key = rng.choice(["hot", str(rng.randint(1, 400))])
        ts = rng.choice(
            [
                50,
                rng.randint(0, 100),
                50,
                rng.choice([2**63 - 1, -(2**63), 2**60 + 1, 2**60]),
            ]
        )
        events.append((key, ts, seq, rng.choice([None, None, rng.randint(-9, 9999)])))
    return events


@pytest.mark.parametrize(
    "keys, probe_rows", [(["key"], 5000), (["key"], 100), ([], 5000)]
)
@pytest.mark.parametrize("order", [["seq"], ["ts", "seq"]])
def test_running_measures_match_sequential_scan(
    spark, monkeypatch, keys, probe_rows, order
):
    monkeypatch.setattr(ordered, "PROBE_ROWS", probe_rows)
    events = make_skewed_events()
    expected = []
    history_by_key = defaultdict(list)
    for key, ts, seq, value in events[:1] + sorted(
        events[1:], key=lambda row: row[3 - len(order) : 3]
    ):
        history = history_by_key[key if keys else None]
        non_null = [x for x in history if x is not None]
        expected.append(
            (
                seq,
                history[-1] if history else None,
                max(non_null, default=None),
                sum(non_null) if non_null else None,
            )
        )
        history.append(value)
    value = col("value")
    events_df = frame(spark, "key string, ts bigint, seq bigint, value bigint", events)
    measures = {
        "previous": Previous(struct(value)),
        "highest": RunningMax(value),
        "total": RunningSum(value),
    }
    result_df = with_running_measures(events_df, keys, order, **measures)
    assert_same_rows(
        collect_rows(result_df, "seq", "previous.value", "highest", "total"), expected
    )


@pytest.mark.parametrize("order", [["seq"], ["ts", "seq"]])
def test_only_hot_key_is_split_and_block_size_is_bounded(spark, order):
    events_df = frame(
        spark, "key string, ts bigint, seq bigint, value bigint", make_skewed_events()
    )
    block_sizes = Counter(
        collect_rows(with_hot_key_blocks(events_df, ["key"], order), "key", "_block")
    )
    assert max(block_sizes.values()) < 3000 / 12
    assert {key for key, block in block_sizes if block} == {"hot"}


def test_lookup_keeps_drops_or_fails_on_unmatched_rows(spark):
    facts_df = frame(spark, "key string, n int", [("a", 1), ("b", 2), (None, 3)])
    lookup_df = frame(
        spark, "key string, name string", [("a", None), (None, "never matched")]
    )
    joined_df = lookup(facts_df, lookup_df, "key", found="found")
    assert collect_rows(joined_df, "n", "name", "found") == [
        (1, None, True),
        (2, None, False),
        (3, None, False),
    ]
    assert collect_rows(lookup(facts_df, lookup_df, "key", missing="drop"), "n") == [
        (1,)
    ]
    assert collect_rows(
        lookup(facts_df.where("n = 1"), lookup_df, "key", missing="fail"), "n"
    ) == [(1,)]
    with pytest.raises(PySparkException, match="no row found for key"):
        lookup(facts_df, lookup_df, "key", missing="fail").count()
    with pytest.raises(ValueError, match="missing must be"):
        lookup(facts_df, lookup_df, "key", missing="ignore")


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentile_matches_nearest_rank(spark, percent):
    rng = random.Random(percent)
    rows = [
        (scale, rng.randint(-(10**scale), 10**scale), rng.randint(1, 4))
        for scale in [1, 6, 12] * 100 + [0]
    ]
    values_by_key = defaultdict(list)
    for key, value, frequency in rows:
        values_by_key[key] += [value] * frequency
    counts_df = frame(
        spark,
        "key int, value bigint, observations bigint",
        [*rows, (1, None, 500), (99, None, 1)],
    )
    expected = [
        (key, sorted(values)[ceil(len(values) * percent / 100) - 1])
        for key, values in values_by_key.items()
    ]
    assert_same_rows(
        collect_rows(exact_percentile(counts_df, "key", "value", percent)), expected
    )


def test_split_intervals_cover_each_point_once_and_stay_within_grid_cells(spark):
    rng = random.Random(3)
    starts = rng.choices(range(-60, 60), k=90)
    intervals = [
        (key % 9, start, start + rng.randint(0, 25)) for key, start in enumerate(starts)
    ]
    intervals_df = frame(spark, "key int, start bigint, end bigint", intervals)
    segments = split_by_grid(remove_overlaps(intervals_df, ["key"]), 10, "cell")
    segments = collect_rows(segments, "key", "start", "end", "cell")
    covered = [
        (key, point) for key, start, end, _ in segments for point in range(start, end)
    ]
    assert covered == sorted(
        {(key, point) for key, start, end in intervals for point in range(start, end)}
    )
    assert all(
        cell % 10 == 0 and cell <= start < end <= cell + 10
        for _, start, end, cell in segments
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [f"chain {n}" for n in range(600)]
    star = [f"star {n}" for n in range(300)]
    edge_cases = [("x", ""), ("", "x"), ("alone", "alone"), ("y", None)]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), *edge_cases]
    members = defaultdict(list)
    for node, component in collect_rows(
        connected_components(frame(spark, "source string, target string", edges))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [["", "x"], sorted(chain), sorted(star)]


@pytest.mark.parametrize("damping, tolerance", [(0.85, 1e-12), (0.3, 1e-7)])
def test_page_rank_matches_linear_system_solution(spark, damping, tolerance):
    rng, num_nodes = random.Random(5), 30
    weights = Counter(
        (rng.randrange(20), rng.choice([0, rng.randrange(25)])) for _ in range(120)
    )
    transitions = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transitions[source, target] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    nodes_df = frame(spark, "node int", [(node,) for node in range(num_nodes)])
    edges_df = frame(
        spark,
        "source int, target int, weight bigint",
        [(*pair, weight) for pair, weight in weights.items()],
    )
    ranks = [
        rank
        for _, rank in collect_rows(page_rank(nodes_df, edges_df, damping, tolerance))
    ]
    assert ranks == pytest.approx(expected, abs=10 * tolerance)


def test_item_overlaps_match_brute_force_pair_counts(spark, monkeypatch):
    monkeypatch.setattr(overlap, "TILE", 7)
    rng = random.Random(9)
    items = ["", "é", *map(str, range(18))]
    baskets = [
        sorted(rng.sample(items, rng.choice([1, 1, 2, 3, 20]))) for _ in range(200)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in product(basket, basket)
    )
    expected = [
        (a, b, count, pair_counts[a, a], pair_counts[b, b])
        for (a, b), count in pair_counts.items()
    ]
    baskets_df = frame(spark, "basket array<string>", [(basket,) for basket in baskets])
    assert_same_rows(
        collect_rows(overlap.item_overlaps(overlap.distinct_baskets(baskets_df))),
        expected,
    )
