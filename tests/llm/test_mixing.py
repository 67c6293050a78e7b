"""Tests comparing hierarchical budgets with hand-computed values, and sampling with a sequential scan of each leaf."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from lyceum.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    mix_sources,
    plan_mixture,
    word_count,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support import frame, sort_rows, collect_rows

SCHEMA = (
    "doc_id long, text string, domain string, lang string, source string, size long"
)
LEVELS = ["domain", "lang", "source"]

AVAILABLE_SIZES = {
    "web en a": 10,
    "web en b": 1000,
    "web de c": 60,
    "books en d": 1000,
    "spam en e": 1000,
}
WEIGHTS = {("spam",): 0, (WILDCARD, "de"): 9, ("web", "de"): 1}


@pytest.mark.parametrize(
    "tokens, max_epochs, expected",
    [
        (200, 1, [10, 40, 50, 100]),
        (400, 1, [10, 130, 60, 200]),
        (400, 2, [20, 80, 100, 200]),
        (2040, 1, [10, 970, 60, 1000]),
        (9999, 1, [10, 1000, 60, 1000]),
    ],
    ids=[
        "to a source",
        "to a language",
        "after repeating",
        "to a domain",
        "nowhere left",
    ],
)
def test_budget_shortfall_is_redistributed_to_siblings_before_parent_level(
    spark, tokens, max_epochs, expected
):
    df = frame(
        spark,
        SCHEMA,
        [(1, "", *path.split(), size) for path, size in AVAILABLE_SIZES.items()],
    )
    plan_df = plan_mixture(
        df, LEVELS, col("size"), MixtureConfig(WEIGHTS, tokens, max_epochs=max_epochs)
    )
    assert {row.path[2]: row.budget for row in plan_df.collect()} == dict(
        zip("abcd", expected)
    )


def test_each_leaf_selects_shortest_prefix_of_shuffled_epochs_that_meets_budget(
    spark, capsys
):
    rng = random.Random(3)
    leaves = [("web", "en", "hot")] * 4 + [
        ("web", "en", None),
        ("web", "de", "x"),
        (None, None, None),
    ]
    sizes = [None, -5, 0, 500, *range(1, 40)]
    rows = [
        (doc_id, "text", *rng.choice(leaves), rng.choice(sizes))
        for doc_id in [None, *range(900)]
    ]
    df = with_conflicting_columns(frame(spark, SCHEMA, rows)).withColumn(
        "epoch", lit("extra")
    )
    size_col = col("size")
    config = MixtureConfig({("web",): 2}, tokens=25_001, max_epochs=3, seed=5)
    budgets = {
        tuple(row.path): row.budget
        for row in plan_mixture(df, LEVELS, size_col, config).collect()
    }
    assert sum(budgets.values()) == 25_001

    all_epoch_rows = (
        mix_sources(df, LEVELS, size_col, replace(config, tokens=10**9))
        .orderBy("epoch", "place")
        .collect()
    )
    doc_ids_by_epoch = [
        [row.doc_id for row in all_epoch_rows if row.epoch == epoch]
        for epoch in range(3)
    ]
    assert [len(doc_ids) for doc_ids in doc_ids_by_epoch] == [
        len(rows)
    ] * 3 and doc_ids_by_epoch[0] != doc_ids_by_epoch[1]
    expected, selected_tokens = [], defaultdict(int)
    for row in all_epoch_rows:
        path = tuple(row[level] or "" for level in LEVELS)
        if selected_tokens[path] < budgets[path]:
            expected.append((row.doc_id, row.epoch))
            selected_tokens[path] += max(row["size"] or 0, 0)

    mixed_df = mix_sources(df.repartition(5), LEVELS, size_col, config)
    assert collect_rows(mixed_df, "doc_id", "epoch") == sort_rows(expected)
    assert_conflicting_columns_preserved(mixed_df)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    documents_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, "word " * 200_000], [1] * 11
    )
    assert (
        mix_sources(documents_df, ["source"], word_count(), MixtureConfig()).count()
        == 11
    )
    assert (
        mix_sources(
            documents_df.where("text = 'same'"),
            ["source"],
            word_count(),
            MixtureConfig(tokens=1),
        ).count()
        == 2
    )
    assert (
        mix_sources(
            documents_df.limit(0), ["source"], word_count(), MixtureConfig()
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings", [{"weights": {("a",): -1}}, {"share": float("nan")}, {"max_epochs": 0}]
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError, match="must be finite"):
        MixtureConfig(**settings)
