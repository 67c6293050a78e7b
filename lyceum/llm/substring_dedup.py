"""Removes every long run of words that occurs more than once in the corpus, by relative Lempel-Ziv parsing.

The corpus is its own reference. Parsing each document against each block of it would be quadratic, so the reference
is divided into blocks by anchor (see :mod:`lyceum.llm.passages`): all long matches of a passage then lie in one block,
and parsing it there gives the same spans as parsing it against every block.

1. Passages are described by hashes only, and those whose anchor occurs once are dismissed.
2. Two occurrences stand in for all copies of a passage, and only their words are fetched and sent to a block.
3. Each block is indexed and parsed, and its long factors become spans of every occurrence.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_distinct,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
)

from lyceum.llm.corpus import DOCUMENT_KEY, document_key
from lyceum.llm.passages import split_passages, hash_texts, mix_bits
from lyceum.llm.ragged import (
    Words,
    interval_mask,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
)
from lyceum.llm.rlz import long_factors
from lyceum.llm.tasks import (
    map_batches,
    map_groups,
    unique_column_name,
    with_arrow_columns,
)
from lyceum.operators.lookup import lookup
from lyceum.session import materialize

PASSAGE_KEY = ["anchor", "digest"]
RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept_text string"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = 35,
    block_passages: int = 8000,
    crowd: int = 500,
) -> DataFrame:
    """Remove each word in a window of ``min_words`` whose words also start at another place of any ``text``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (in words, end exclusive) and ``kept_text`` (the other words,
    one space apart), replacing columns of these names. Every occurrence goes, the first too, so repeated rows of
    ``min_words`` or more lose all their words. Null and empty texts have no words, a null ``doc_id`` is an id like any
    other, and no rows give no rows.

    A reference block holds about ``block_passages`` at most. An anchor with more than ``crowd`` different passages is
    spread over blocks window by window. Neither figure changes the result.
    """
    key = unique_column_name(documents, "_key")
    spans = unique_column_name(documents, "_spans")
    keyed = documents.withColumn(key, document_key())
    occurrences = materialize(
        _find_shared_passages(keyed.select(col(key).alias("key"), "text"), min_words)
    )

    requests = _build_passage_requests(occurrences, crowd).toDF(key, spans)
    # Rows are sorted so that a repeated task forms the same batches, and with them the same routes.
    wanted = keyed.join(requests, key).sortWithinPartitions(key)
    # With the id, this join reads the same columns as the last one usually does, and the two share one shuffle.
    wanted = wanted.select("doc_id", "text", col(spans).alias("requests"))
    fields = "route long, anchor long, digest long, offset int, words string"
    excerpts = map_batches(
        wanted, lambda batch: _extract_passages(batch, min_words), fields
    )

    block = pmod("route", lit(max(1, ceil(occurrences.count() / block_passages))))
    fields = "anchor long, digest long, factor_start int, factor_end int"
    factors = map_groups(
        excerpts, block, lambda batch: _find_block_factors(batch, min_words), fields
    )

    found = occurrences.join(factors, PASSAGE_KEY)
    span = struct(
        *(
            (col("start") + col(f"factor_{side}")).alias(side)
            for side in ("start", "end")
        )
    )
    repeats = found.groupBy(col("key").alias(key)).agg(collect_set(span).alias(spans))
    marked = keyed.join(repeats, key, "left")
    return with_arrow_columns(
        marked, _remove_spans, RESULT_SCHEMA, col("text"), col(spans)
    ).drop(key, spans)


def _find_shared_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Where the passages stand whose anchor occurs more than once, in other passages or in their own."""

    def describe(batch: pa.RecordBatch) -> dict:
        passages = split_passages(Words.of(batch["text"]), min_words)
        return {**passages, "key": batch["key"].take(passages["row"])}

    anchors = map_batches(texts, describe, "anchor long, anchor_count int")
    shared = (
        anchors.groupBy("anchor")
        .agg(F.sum("anchor_count").alias("places"))
        .where(col("places") > 1)
    )
    passages = map_batches(
        texts,
        describe,
        f"anchor long, digest long, key {DOCUMENT_KEY}, start int, length int",
    )
    return lookup(passages, shared.select("anchor"), "anchor", missing="drop")


def _build_passage_requests(occurrences: DataFrame, crowd: int) -> DataFrame:
    """Per document, the passages to fetch from it: the first and the last occurrence of each distinct passage."""
    place = struct("key", "start", "length")
    distinct = occurrences.groupBy(*PASSAGE_KEY).agg(
        array_distinct(array(F.min(place), F.max(place))).alias("places")
    )
    variants = occurrences.groupBy("anchor").agg(
        count_distinct("digest").alias("variants")
    )
    marked = lookup(distinct, variants.where(col("variants") > crowd), "anchor")
    each = marked.select(
        *PASSAGE_KEY, col("variants").isNotNull().alias("crowded"), inline("places")
    )
    return each.groupBy("key").agg(
        sort_array(collect_list(struct("start", "length", *PASSAGE_KEY, "crowded")))
    )


def _extract_passages(batch: pa.RecordBatch, min_words: int) -> dict:
    """The words of the requested passages, or of each of their windows if crowded, and the ``route`` to a block."""
    words = Words.of(batch["text"])
    requests = batch["requests"].flatten()
    start, length, anchor, digest, crowded = (
        field.to_numpy(zero_copy_only=False) for field in requests.flatten()
    )
    start = start + words.offsets[row_indices(list_lengths(batch["requests"]))]

    pieces = np.where(crowded, length - min_words + 1, 1)
    request = row_indices(pieces)
    offset = concat_ranges(np.zeros_like(pieces), pieces)
    texts = words.excerpts(
        start[request] + offset, np.where(crowded, min_words, length)[request]
    ).joined()
    route = np.where(
        crowded[request], hash_texts(texts).view(np.int64), anchor[request]
    )
    route = _salt_hot_routes(texts, route, digest[request])
    return {
        "route": route,
        "anchor": anchor[request],
        "digest": digest[request],
        "offset": offset,
        "words": texts,
    }


def _salt_hot_routes(
    texts: pa.Array, route: np.ndarray, salt: np.ndarray
) -> np.ndarray:
    """Keep a text that many passages share from flooding its block: two copies go there, the others go anywhere.

    They go in twos or threes, so that each is still parsed against a copy of itself.
    """
    numbers = texts.dictionary_encode().indices.to_numpy()
    order = np.argsort(numbers, kind="stable")
    copies = np.bincount(numbers)
    ordinal = concat_ranges(np.zeros_like(copies), copies)
    pair = np.minimum(ordinal // 2, np.repeat(np.maximum(copies // 2 - 1, 0), copies))
    leader = order[np.arange(len(order)) - ordinal + 2 * pair]
    elsewhere = mix_bits((route[leader] ^ salt[leader] ^ pair).view(np.uint64)).view(
        np.int64
    )
    spread = np.empty_like(route)
    spread[order] = np.where(pair > 0, elsewhere, route[order])
    return spread


def _find_block_factors(block: pa.RecordBatch, min_words: int) -> dict:
    """The distinct long factors of a block, placed within their passages."""
    excerpt, start, end = long_factors(Words.of(block["words"]), min_words)
    anchor, digest, offset = (
        block[name].to_numpy()[excerpt] for name in (*PASSAGE_KEY, "offset")
    )
    factors = np.unique(
        np.column_stack([anchor, digest, start + offset, end + offset]), axis=0
    )
    return dict(zip((*PASSAGE_KEY, "factor_start", "factor_end"), factors.T))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = Words.of(texts)
    first_word = words.offsets[row_indices(list_lengths(spans))]
    starts, ends = (first_word + side.to_numpy() for side in spans.flatten().flatten())
    removed = interval_mask(starts, ends, words.offsets[-1])

    places = np.flatnonzero(removed)
    rows = row_indices(words.counts)[places]
    firsts = np.flatnonzero(
        (np.diff(places, prepend=-2) != 1) | (np.diff(rows, prepend=-1) != 0)
    )
    begins = places[firsts] - words.offsets[rows[firsts]]
    merged = pa.StructArray.from_arrays(
        [begins, begins + np.diff(firsts, append=len(places))], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_removed": row_sums(removed, words.offsets),
        "removed_spans": to_list_array(
            lengths_to_offsets(np.bincount(rows[firsts], minlength=len(texts))), merged
        ),
        "kept_text": words.where(~removed).joined(),
    }
