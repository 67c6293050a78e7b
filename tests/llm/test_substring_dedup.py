"""Test substring deduplication against brute-force counting of sliding word windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lyceum.llm.passages import split_passages
from lyceum.llm.ragged import Words
from lyceum.llm.rlz import long_factors
from lyceum.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    words_of,
)
from tests.support import sort_rows, collect_rows

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "é"]), max_size=25).map(" ".join), max_size=5
)


def expected_removed_positions(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    windows = [
        list(zip(*(words[shift:] for shift in range(window_size))))
        for words in map(words_of, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    starts = [
        [start for start, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]
    return [
        {start + shift for start in doc_starts for shift in range(window_size)}
        for doc_starts in starts
    ]


@settings(deadline=None, derandomize=True, max_examples=200)
@given(TEXTS, st.integers(1, 6))
def test_factors_cover_exactly_the_duplicate_windows(texts, size):
    covered = [set() for _ in texts]
    for row, start, end in zip(
        *long_factors(Words.of(pa.array(texts, pa.string())), size)
    ):
        covered[row].update(range(start, end))
    assert covered == expected_removed_positions(texts, size)


def test_detects_duplicate_spanning_factor_boundary():
    factors = np.column_stack(
        long_factors(Words.of(pa.array(["a b c d e f", "a b c d e", "d e f"])), 3)
    )
    assert [factor for factor in factors.tolist() if factor[0] == 0] == [
        [0, 0, 5],
        [0, 3, 6],
    ]


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 9))
def test_each_window_is_in_one_passage_and_identical_windows_share_an_anchor(
    texts, size
):
    passages = split_passages(Words.of(pa.array(texts, pa.string())), size)
    positions, anchors = [], {}
    for row, start, length, anchor in zip(
        *(passages[name] for name in ("row", "start", "length", "anchor"))
    ):
        for pos in range(start, start + length - size + 1):
            positions.append((row, pos))
            assert (
                anchors.setdefault(tuple(texts[row].split()[pos : pos + size]), anchor)
                == anchor
            )
    assert positions == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text.split()) - size + 1)
    ]


@pytest.mark.parametrize(
    "size, limits",
    [(35, {}), (35, {"block_passages": 40, "crowd": 2}), (2, {"crowd": 1})],
)
def test_removes_exactly_the_duplicate_windows(spark, size, limits):
    rng = random.Random(size)
    shared, too_short, min_length, intra_doc = (
        prose(rng, length) for length in (60, size - 1, size, 50)
    )
    texts = [
        f"{prose(rng, 40)} {shared}\n{prose(rng, rng.randint(0, 40))}"
        for _ in range(41)
    ]
    texts += [
        f"{n} {passage} {n}"
        for n, passage in enumerate(
            [too_short, too_short, min_length, min_length.replace(" ", "\t ")]
        )
    ]
    texts += [
        f"{intra_doc} between {intra_doc}",
        "x " * size,
        "y " * (size + 1),
        "p q r " * 50,
        *[prose(rng, 90)] * 30,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 20_000)} {shared}",
        *[prose(rng, 40)] * 2,
        shared,
        prose(rng, 70),
    ]
    ids = [*range(len(texts) - 4), 7, 7, None, None]

    expected = []
    for doc_id, text, removed in zip(
        ids, texts, expected_removed_positions(texts, size)
    ):
        kept_text = " ".join(
            word for pos, word in enumerate(words_of(text)) if pos not in removed
        )
        expected.append(
            (doc_id, len(words_of(text)), len(removed), kept_text, sorted(removed))
        )
    result_df = remove_duplicate_substrings(
        make_documents(spark, texts, ids).withColumnRenamed("lang", "n_words"),
        size,
        **limits,
    )
    actual = collect_rows(
        result_df, "doc_id", "n_words", "n_removed", "kept_text", "removed_spans"
    )
    assert [
        (*row, [pos for span in spans for pos in range(*span)])
        for *row, spans in actual
    ] == sort_rows(expected)


def test_removes_nothing_from_empty_or_duplicate_free_corpus(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    result_df = remove_duplicate_substrings(make_documents(spark, ["one  two"]))
    assert collect_rows(result_df, "n_removed", "kept_text") == [(0, "one two")]
    assert_conflicting_columns_preserved(result_df)
