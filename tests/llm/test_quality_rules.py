"""Test text statistics against a reference implementation and decision lists against held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, expr

from lyceum.llm.corpus import SCHEMAS, held_out, labelled_sample, read_corpus
from lyceum.llm.decision_list import Condition, DecisionList, Rule, learn_decision_list
from lyceum.llm.quality_rules import apply_quality_rules, learn_quality_rules
from lyceum.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
    words_of,
)
from tests.support import frame, collect_rows

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = list(zip(*(words[shift:] for shift in range(8))))
    counts = Counter(windows)
    repeats = len(
        {
            start + shift
            for start, window in enumerate(windows)
            if counts[window] > 1
            for shift in range(8)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        len(set(words)),
        failed,
    )


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(1)
    unique_words = [str(number) for number in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
        prose(rng, 30_000),
        "a " * 8,
        "a " * 9,
    ]
    texts += [" ".join(unique_words[:length] + unique_words[:9]) for length in (50, 51)]
    texts += [
        "".join(rng.choices(["a ", "a ", "a ", "é# ", "\n", "\r\n", "<😀> "], k=80))
        for _ in range(200)
    ]
    result_df = apply_quality_rules(
        make_documents(spark, texts).withColumnRenamed("lang", "kept"), DecisionList()
    )
    assert collect_rows(result_df, "doc_id", *COUNTS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert result_df.where("kept = base_failed").count() == 0
    assert_conflicting_columns_preserved(result_df)


def test_recovers_known_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6000, 4)), columns=[*"abcd"])
    true_labels = ~(
        (features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.9)
    ).to_numpy()
    model = learn_decision_list(
        features[:4000], (true_labels ^ (rng.random(6000) < 0.03))[:4000]
    )
    rejected = np.any([rule.covers(features[4000:]) for rule in model.rules], axis=0)
    assert model.default and (rejected != true_labels[4000:]).mean() >= 0.98
    assert sum(len(rule.conditions) for rule in model.rules) <= 20


def test_first_matching_rule_takes_precedence_in_column_and_sql_expressions(spark):
    rules = DecisionList(
        (
            Rule((Condition("id", True, 2.5),), True),
            Rule((Condition("id", True, 0.5),), False),
        )
    )
    features = {"id": col("id")}
    actual = (
        spark.range(4)
        .select(
            rules.verdict(features), expr(str(rules)), rules.deciding_rule(features)
        )
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (True, True, None),
        *[(False, False, "id > 0.5")] * 2,
        (True, True, "id > 2.5"),
    ]


def test_predictions_agree_with_held_out_labels(spark, large_dir):
    labels_df = read_corpus(spark, large_dir, "labels").where(held_out())
    verdicts_df = quality_verdicts(spark, large_dir).join(labels_df, "doc_id")
    confusion = Counter(collect_rows(verdicts_df, "base_failed", "quality", "kept"))
    assert confusion[False, 1, False] <= 0.01 * confusion[False, 1, True]
    assert confusion[False, 0, True] <= 0.05 * confusion[False, 0, False]


def test_invalid_labels_are_dropped_and_empty_sample_learns_no_rules(spark):
    docs_df = make_documents(
        spark, ["b", "a", None, "c", "d", "e"], [1, 1, 2, 3, 4, None]
    )
    labels_df = frame(
        spark,
        SCHEMAS["labels"],
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (9, 1)],
    )
    assert collect_rows(
        labelled_sample(docs_df, labels_df, 10), "doc_id", "text", "good"
    ) == [(1, "a", True), (2, "", False)]
    assert labelled_sample(docs_df, labels_df, 1).count() == 1
    assert learn_quality_rules(docs_df.limit(0), labels_df) == DecisionList()
    assert apply_quality_rules(docs_df.limit(0), DecisionList()).collect() == []
