"""Byte-level BPE: encode text to token ids with the merge transducer and decode with the UTF-8 state machine."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lyceum.llm.corpus import clean_text
from lyceum.llm.ragged import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    to_python_strings,
)
from lyceum.llm.tasks import share, with_arrow_columns
from lyceum.llm.transducer import MergeTransducer
from lyceum.llm.utf8 import Utf8StreamDecoder

# GPT-2 style pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for each worker's cache of encoded pre-tokens: maximum entries and maximum pre-token length in characters.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 300_000, 40

TOKENS_PER_CHUNK = 4096


class Encoder:
    """Pre-tokenizes text with ``pattern`` and encodes each match with the transducer. There are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._splitter = regex.compile(pattern)
        self._machine = MergeTransducer(ranks)
        self._remembered: dict[str, bytes] = {}
        if self._splitter.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        get_cached = self._remembered.get
        split = self._splitter.findall
        packed = [
            b"".join(
                [
                    get_cached(pretoken) or self._packed(pretoken)
                    for pretoken in split(text)
                ]
            )
            for text in to_python_strings(texts)
        ]
        return to_list_array(
            lengths_to_offsets([len(ids) // 4 for ids in packed]),
            np.frombuffer(b"".join(packed), np.int32),
        )

    def _packed(self, pretoken: str) -> bytes:
        """Encode a pre-token as packed 32-bit token ids, caching the result for short pre-tokens."""
        ids = array("i", self._machine.encode(pretoken.encode())).tobytes()
        if len(self._remembered) >= REMEMBERED_PIECES:
            self._remembered.clear()
        if len(pretoken) <= REMEMBERED_LENGTH:
            self._remembered[pretoken] = ids
        return ids


class Decoder:
    """Decodes token ids to text. Null ids, unknown ids and invalid UTF-8 sequences decode to U+FFFD."""

    def __init__(
        self, ranks: Mapping[bytes, int], tokens_per_chunk: int = TOKENS_PER_CHUNK
    ) -> None:
        id_to_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            id_to_bytes[rank] = token
        self._spellings = pa.array(id_to_bytes, pa.binary())
        self._tokens_per_chunk = tokens_per_chunk

    def __call__(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids, feeding the UTF-8 decoder one chunk at a time."""
        offsets = lengths_to_offsets(list_lengths(token_ids)).tolist()
        chunk_starts = [
            range(start, end, self._tokens_per_chunk)
            for start, end in zip(offsets, offsets[1:])
        ]
        chunks = iter(
            self._spell(
                to_list_array(
                    np.array([*chain(*chunk_starts), offsets[-1]]), token_ids.flatten()
                )
            )
        )
        utf8_decoder = Utf8StreamDecoder()
        return [
            "".join([utf8_decoder.push(next(chunks)) for _ in row])
            + utf8_decoder.close()
            for row in chunk_starts
        ]

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode incrementally, yielding the text completed by each chunk and then flushing any buffered bytes."""
        utf8_decoder = Utf8StreamDecoder()
        for chunk in chunks:
            yield utf8_decoder.push(
                *self._spell(pa.array([chunk], pa.list_(pa.int64())))
            )
        yield utf8_decoder.close()

    def _spell(self, chunks: pa.ListArray) -> list[bytes]:
        unknown_id = len(self._spellings) - 1
        ids = chunks.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return to_python_strings(
            pc.binary_join(
                to_list_array(lengths_to_offsets(list_lengths(chunks)), tokens), b""
            )
        )


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode the full ``text`` of each row into ``token_ids``, replacing any existing column of that name.

    Null and empty texts produce an empty array. Rows are encoded independently, so duplicates are preserved and empty
    input produces empty output. No shuffle is required.
    """
    shared_encoder = share(documents.sparkSession, Encoder(ranks, pattern))

    def encode_batch(texts: pa.Array) -> dict:
        return {"token_ids": shared_encoder.value(texts)}

    return with_arrow_columns(
        documents, encode_batch, "token_ids array<int>", clean_text()
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], tokens_per_chunk: int = TOKENS_PER_CHUNK
) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``token_ids``. A null array decodes to an empty string."""
    shared_decoder = share(df.sparkSession, Decoder(ranks, tokens_per_chunk))
    return with_arrow_columns(
        df,
        lambda ids: {"decoded": shared_decoder.value(ids)},
        "decoded string",
        col("token_ids"),
    )


def encode_and_decode(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one worker to avoid a JVM round trip for the token ids."""
    shared_codec = share(
        documents.sparkSession, (Encoder(ranks, pattern), Decoder(ranks))
    )

    def round_trip_batch(texts: pa.Array) -> dict:
        encoder, decoder = shared_codec.value
        token_ids = encoder(texts)
        return {"token_ids": token_ids, "decoded": decoder(token_ids)}

    return with_arrow_columns(
        documents,
        round_trip_batch,
        "token_ids array<int>, decoded string",
        clean_text(),
    )
