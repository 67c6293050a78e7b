"""Tests comparing the BPE merge transducer with tiktoken, and streaming decoding with one-shot decoding."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lyceum.llm import bpe
from lyceum.llm.presets import load_byte_ranks
from lyceum.llm.queries import bpe_round_trip
from lyceum.llm.transducer import MergeTransducer
from lyceum.llm.utf8 import Utf8StreamDecoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
)
from tests.support import frame, collect_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff"


def make_reference_encoder(ranks: dict[bytes, int], pattern: str = bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_byte_ranks()


@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=40)),
    st.sampled_from([3, 10_000]),
)
def test_transducer_matches_tiktoken_for_any_vocabulary_despite_state_eviction(
    tokens, pieces, max_transitions
):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    transducer = MergeTransducer(ranks, max_transitions)
    reference_encode = make_reference_encoder(ranks, ".+")
    assert [transducer.encode(piece.encode()) for piece in pieces] == [
        reference_encode(piece) for piece in pieces
    ]


def test_lookahead_is_bounded_for_long_inputs(ranks):
    transducer = MergeTransducer(ranks)
    rng = random.Random(1)
    reference_encode = make_reference_encoder(ranks, ".+")
    for piece in [
        "a" * 5000,
        "." * 5001,
        "ha" * 2500,
        "".join(rng.choices("etaoin", k=5000)),
    ]:
        assert transducer.encode(piece.encode()) == reference_encode(piece)
    assert transducer.lookahead <= 2 * max(map(len, ranks))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES), max_size=4)))
def test_streaming_decode_is_independent_of_chunk_boundaries(chunks):
    decoder, chunks = Utf8StreamDecoder(), [bytes(chunk) for chunk in chunks]
    assert "".join(map(decoder.push, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode("utf-8", "replace")


def test_decoder_emits_character_on_its_final_token():
    token_ids = [[byte] for byte in "a😀é".encode()[:-1]]
    assert list(bpe.Decoder(SINGLE_BYTES).stream(token_ids)) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "�",
    ]


def test_edge_case_and_long_documents_round_trip(spark, ranks):
    rng = random.Random(3)
    fragments = [*" \n\t'sdl1²٣.é́ßЖ数😀\x1c\x85\xa0 ", "'re", "<|endoftext|>", "  "]
    texts = [
        *EDGE_CASE_TEXTS,
        "wörd, " * 400_000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(200)),
    ]
    encoded_df = bpe.encode(
        make_documents(spark, texts).withColumnRenamed("lang", "token_ids"), ranks
    )
    decoded_df = bpe.decode(encoded_df, ranks, tokens_per_chunk=7)
    reference_encode = make_reference_encoder(ranks)
    actual = (
        decoded_df.select("doc_id", "token_ids", "decoded")
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual["token_ids"] == [reference_encode(text or "") for text in texts]
    assert actual["decoded"] == [text or "" for text in texts]
    assert_conflicting_columns_preserved(decoded_df)
    assert (
        bpe.decode(bpe.encode(make_documents(spark, []), ranks), ranks).collect() == []
    )


def test_unknown_ids_and_truncated_utf8_decode_to_replacement_characters(spark):
    df = frame(
        spark,
        "n int, token_ids array<int>",
        enumerate([None, [], [97, None, -1, 999], [0xC3], [0xA9]]),
    )
    decoded = [
        text for _, text in collect_rows(bpe.decode(df, SINGLE_BYTES), "n", "decoded")
    ]
    assert decoded == ["", "", "a���", "�", "�"]


def test_round_trip_query_hashes_token_ids_and_text_per_document(
    spark, data_root, ranks
):
    data_dir = data_root / "sf0.001"
    reference_encode = make_reference_encoder(ranks)
    expected = []
    for row in pq.read_table(data_dir / "documents.parquet").to_pylist():
        token_ids = reference_encode(row["text"])
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_rows(bpe_round_trip(spark, str(data_dir))) == sorted(expected)
