"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lyceum.llm import crf
from lyceum.llm.bilstm import BiLstm
from lyceum.llm.corpus import read_corpus
from lyceum.llm.pii import find_pii, fit_pii_tagger, redact_pii
from lyceum.llm.pii_labels import generate_synthetic_examples
from lyceum.llm.pii_patterns import pattern_spans
from lyceum.llm.tagger import CORE, Span, TrainingConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
)
from tests.support import collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a.@-+ (1é",
    "x@y.z",
    "0255.",
    "256.",
    "1.2.3",
    "4111 1111 1111 1111",
    "000000",
    "+49 30 1234",
    "\n",
]


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.fixture(scope="module")
def tagger(spark, data_root):
    return fit_pii_tagger(read_corpus(spark, str(data_root / "sf0.001"), "documents"))


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    assert pattern_spans(text) == [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_patterns_avoid_excessive_backtracking_on_long_input():
    assert (
        pattern_spans(
            "a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1 " + " @a.b" * 50_000
        )
        == []
    )


def path_score(scores: np.ndarray, transitions: np.ndarray, path) -> float:
    return (
        scores[np.arange(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(5, 3, 2, 3, rng)
    transitions = rng.normal(size=(3, 3))
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def loss() -> float:
        total = 0.0
        for scores, true_tags in zip(
            network.forward(symbols)[0].astype(float).transpose(2, 0, 1), tags.T
        ):
            path_scores = [
                path_score(scores, transitions, list(path))
                for path in product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(path_scores) - path_score(
                scores, transitions, true_tags
            )
        return total

    scores, trace = network.forward(symbols, for_training=True)
    score_grad, transition_grad = crf.gradients(scores, transitions, tags)
    for weight, gradient in zip(
        [*network.weights, transitions],
        [*network.gradients(trace, score_grad), transition_grad],
    ):
        delta = 0.003 * rng.normal(size=weight.shape)
        weight += delta
        loss_plus = loss()
        weight -= 2 * delta
        assert (loss_plus - loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=0.01, abs=1e-6
        )
        weight += delta


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_best_path_and_tags_only_candidate_positions(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([2, 6, 1, 5])
    scores = rng.normal(size=(14, 3)) * 3 + [2, 0, 0]
    transitions = rng.normal(size=(3, 3))
    decoded = np.split(crf.viterbi(scores, transitions, lengths), lengths.cumsum()[:-1])
    for segment, tags in zip(np.split(scores, lengths.cumsum()[:-1]), decoded):
        padded, paths = np.pad(segment, [(1, 1), (0, 0)]), product(
            range(3), repeat=len(segment)
        )
        assert tuple(tags) == max(
            paths, key=lambda path: path_score(padded, transitions, [0, *path, 0])
        )
        assert crf.find_candidate_positions(
            segment[:, 1:].max(axis=1) - segment[:, 0], transitions
        )[tags != 0].all()


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    rng = random.Random(5)
    examples = generate_synthetic_examples(
        [prose(rng, 60) for _ in range(300)], 1500, seed=99
    )
    predicted = tagger.find([example.text for example in examples])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predicted, examples)
    )
    assert true_positives >= 0.93 * sum(map(len, predicted))
    assert true_positives >= 0.93 * sum(len(example.spans) for example in examples)


def test_no_false_positives_on_unseen_text_without_pii(spark, sample_dir, tagger):
    clean_df = read_corpus(spark, sample_dir, "documents").where(
        "NOT text RLIKE '[0-9]{2}|@'"
    )
    assert clean_df.count() > 800
    assert find_pii(clean_df, tagger).where("size(pii_spans) > 0").count() == 0


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = prose(random.Random(6), 200)
    card_number = "4111 1111 1111 1112"
    starts = range(CORE - len(card_number) - 2, CORE + 3)
    predicted = tagger.find(
        [f"{filler[: start - 1]} {card_number} {filler}" for start in starts]
    )
    assert predicted == [
        [Span("card", start, start + len(card_number))] for start in starts
    ]


def test_tagger_supplements_patterns_and_edge_cases_have_no_spans(spark, tagger):
    pii_text = "😀 write to ann.lee@example.org or call (555) 010-4477 about the host 10.0.0.1 today"
    texts = [pii_text, "long text " * 30_000 + pii_text, *EDGE_CASE_TEXTS]
    docs_df = make_documents(spark, texts).withColumnRenamed("lang", "pii_spans")
    spans = [
        row.pii_spans for row in find_pii(docs_df, tagger).orderBy("doc_id").collect()
    ]
    expected = [
        ("email", "ann.lee@example.org", True),
        ("phone", "(555) 010-4477", False),
        ("ip", "10.0.0.1", True),
    ]
    for text, doc_spans in zip(texts[:2], spans):
        assert [
            (kind, text[start:end], by_pattern)
            for kind, start, end, by_pattern in doc_spans
        ] == expected
    assert spans[2:] == [[]] * len(EDGE_CASE_TEXTS)

    redacted_df = redact_pii(docs_df, tagger)
    redacted_text = "😀 write to [EMAIL] or call [PHONE] about the host [IP] today"
    expected_texts = [
        redacted_text,
        "long text " * 30_000 + redacted_text,
        *EDGE_CASE_TEXTS,
    ]
    assert [
        text for _, text in collect_rows(redacted_df, "doc_id", "text")
    ] == expected_texts
    assert_conflicting_columns_preserved(redacted_df)


def test_overlapping_spans_merge_into_one_placeholder(spark, tagger):
    assert (
        redact_pii(make_documents(spark, ["see root@10.0.0.1 now"]), tagger)
        .first()
        .text
        == "see [EMAIL] now"
    )


def test_training_and_detection_handle_empty_corpus(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_pii(
            empty_df,
            fit_pii_tagger(empty_df, invented=50, training=TrainingConfig(steps=2)),
        ).collect()
        == []
    )
