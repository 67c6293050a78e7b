"""Test unigram token counts against a dynamic programming reference and the tokenizers library."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import models

from lyceum.llm import token_counts
from lyceum.llm.presets import load_unigram_model
from lyceum.llm.token_counts import SPACE, UNKNOWN_PENALTY, UnigramModel, count_tokens
from lyceum.llm.vocabularies import read_piece_scores, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    prose,
)
from tests.support import collect_rows


def reference_token_count(word: str, scores: dict[str, float]) -> int:
    unknown_score = min(scores.values(), default=0) - UNKNOWN_PENALTY
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        pieces = [
            (start, word[start:end])
            for start in range(end)
            if word[start:end] in scores
        ]
        paths = [
            (best[start][0] - scores[piece], best[start][1] + 1)
            for start, piece in pieces
        ]
        if word[end - 1] not in scores:
            paths.append(
                (best[-1][0] - unknown_score, best[-1][1] + len(word[end - 1].encode()))
            )
        best.append(min(paths))
    return best[-1][1]


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=4), st.integers(-4, 0)),
    st.lists(st.text("abé😀", max_size=12)),
)
def test_counts_match_per_word_reference_and_ties_prefer_fewer_tokens(scores, words):
    assert UnigramModel(scores).count(words).tolist() == [
        reference_token_count(word, scores) for word in words
    ]


def test_counts_match_with_and_without_trie(monkeypatch):
    model = load_unigram_model()
    rng = random.Random(1)
    words = [
        prose(rng, 20).replace(" ", rng.choice(["", "\n", "𠀀"])) for _ in range(200)
    ]
    counts_with_trie = model.count(words).tolist()
    monkeypatch.setattr(token_counts, "TRIE_DEPTH", 0)
    assert model.count(words).tolist() == counts_with_trie


def test_counts_match_tokenizers_library():
    scores = read_piece_scores(tokenizer_file("piece_bpe_32k.model"))
    min_score = min(scores.values())
    pieces = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
        *scores.items(),
    ]
    reference_model = models.Unigram(pieces, 0, byte_fallback=True)
    words = [
        SPACE + word
        for word in [
            *prose(random.Random(2), 3000).split(),
            "Straße\n𠀀",
            "数据库",
            "3.14",
            "",
        ]
    ]
    assert load_unigram_model().count(words).tolist() == [
        len(reference_model.tokenize(word)) for word in words
    ]


def test_counts_edge_case_and_long_documents_without_truncation(spark):
    scores = {
        SPACE: -1,
        "a": -2,
        "b": -2,
        f"{SPACE}a": -2,
        "sam": -3,
        "e": -1,
        "aa": -3,
    }
    texts = [*EDGE_CASE_TEXTS, "a b " * 600_000, "a" * 900]
    expected = []
    for doc_id, text in enumerate(texts):
        pre_tokens = text.replace(SPACE, " ").split(" ") if text else []
        counts = {
            pre_token: reference_token_count(SPACE + pre_token, scores)
            for pre_token in set(pre_tokens)
        }
        expected.append((doc_id, len(pre_tokens), sum(map(counts.get, pre_tokens))))
    result_df = count_tokens(
        make_documents(spark, texts).withColumnRenamed("lang", "n_tokens"),
        UnigramModel(scores),
    )
    assert collect_rows(result_df, "doc_id", "n_pre_tokens", "n_tokens") == expected
    assert_conflicting_columns_preserved(result_df)
    assert count_tokens(make_documents(spark, []), UnigramModel(scores)).collect() == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="set TOKENIZER_DIR"):
        load_unigram_model()
