"""Clusters near-duplicate documents by SimHash Hamming distance, using Golay-code fuzzy keys for blocking.

Fingerprints are deduplicated first, so exact copies add no comparisons. They are then bucketed by key, and candidate
pairs are verified by Hamming distance. Connectivity is preserved without expanding large buckets into all pairs.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    split,
    struct,
)
from xxhash import xxh64_intdigest

from lyceum.llm.corpus import document_key
from lyceum.llm.golay import bit_flip_masks, fuzzy_keys
from lyceum.llm.ragged import Words, lengths_to_offsets, concat_ranges
from lyceum.llm.tasks import map_batches, unique_column_name, with_arrow_columns
from lyceum.operators.graph import connected_components
from lyceum.operators.lookup import lookup
from lyceum.session import materialize

HASH_SEED = 42

# The number of keys per fingerprint grows steeply with distance: about 14 for up to 2 bits, and about 130 for up to 4.
MAX_DISTANCE = 4

# Keys are generated in chunks, since each fingerprint is combined with every bit-flip mask.
_TRIALS_PER_PASS = 1 << 20


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of each full ``text``.

    A bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased shingles, counting
    duplicates. A text shorter than one shingle is treated as a single shingle. Null and blank texts get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        words = Words.of(pc.ascii_lower(texts))
        text_bytes = (
            Words(words.values, words.offsets[[0, -1]])
            .joined()[0]
            .as_buffer()
            .to_pybytes()
        )
        word_offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
        sizes = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(sizes > 0, words.counts - sizes + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        bounds = zip(
            word_offsets[starts].tolist(),
            (word_offsets[starts + np.repeat(sizes, n_shingles)] - 1).tolist(),
        )
        hashes = np.array(
            [
                xxh64_intdigest(text_bytes[start:end], HASH_SEED)
                for start, end in bounds
            ],
            "<u8",
        )

        majority_bits = np.zeros((len(texts), 64), bool)
        offsets = lengths_to_offsets(n_shingles)
        for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
            bits = np.unpackbits(hashes[start:end].view(np.uint8)).reshape(-1, 64)
            majority_bits[row] = 2 * bits.sum(axis=0, dtype=np.int32) > end - start
        return {"fingerprint": np.packbits(majority_bits, axis=1).view("<i8").ravel()}

    return with_arrow_columns(
        documents, compute_fingerprints, "fingerprint long", col("text")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_pairwise_size: int = 8
) -> DataFrame:
    """Return (``source``, ``target``) edges that transitively connect distinct fingerprints within ``max_distance``.

    Each edge is itself within that distance. Buckets of up to ``max_pairwise_size`` members are compared pairwise.
    Larger buckets are split by the midpoints that their key represents, which connects the same fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    radius = ceil(max_distance / 2)
    chunk_size = _TRIALS_PER_PASS // len(bit_flip_masks(64, radius))

    def generate_keys(batch: pa.RecordBatch) -> dict:
        chunks = np.split(
            values := batch["fingerprint"].to_numpy(),
            range(chunk_size, len(values), chunk_size),
        )
        keyed_chunks = [
            (chunk[rows], keys)
            for chunk in chunks
            for rows, keys in [fuzzy_keys(chunk, radius)]
        ]
        return dict(zip(("fingerprint", "key"), np.concatenate(keyed_chunks, axis=1)))

    keyed = map_batches(
        fingerprints.select("fingerprint"), generate_keys, "fingerprint long, key long"
    )
    bucket_sizes = (
        keyed.groupBy("key").agg(count("*").alias("members")).where(col("members") > 1)
    )
    buckets = materialize(lookup(keyed, bucket_sizes, "key", missing="drop"))

    small_buckets = buckets.where(col("members") <= max_pairwise_size)
    source, target = (
        small_buckets.select("key", col("fingerprint").alias(name))
        for name in ("source", "target")
    )
    pairs = source.join(target, "key").where(col("source") > col("target")).drop("key")
    large_bucket_members = (
        buckets.where(col("members") > max_pairwise_size)
        .select("fingerprint")
        .distinct()
    )
    candidates = pairs.unionByName(_midpoint_stars(large_bucket_members, radius))
    return candidates.where(
        _hamming_distance("source", "target").between(1, max_distance)
    )


def _midpoint_stars(fingerprints: DataFrame, radius: int) -> DataFrame:
    """For each 64-bit value within ``radius`` of a fingerprint, link that fingerprint to the one nearest the value.

    Any two close fingerprints have a midpoint whose nearest fingerprint is close to both. Each window partition is
    bounded in size, since a midpoint has at most one fingerprint per bit-flip mask.
    """
    masks = np.array(bit_flip_masks(64, radius), np.uint64).view(np.int64)
    masks_column = split(lit(",".join(map(str, masks))), ",").cast("array<long>")
    exploded = fingerprints.select("fingerprint", explode(masks_column).alias("error"))
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("error")))
    nearest = first("fingerprint").over(
        midpoint_window.orderBy(bit_count("error"), "fingerprint")
    )
    return exploded.select(col("fingerprint").alias("source"), nearest.alias("target"))


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null and blank texts are clustered like any other text. Duplicate rows are preserved. Null ids sort last, so
    ``component_id`` is null only if every ``doc_id`` in the group is null. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints, canonical_keys = _cluster_documents(
        documents, shingle_words, max_distance
    )
    clustered = lookup(fingerprints, canonical_keys, "fingerprint")
    return clustered.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`near_duplicate_groups` group, preserving all columns."""
    key = unique_column_name(documents, "_key")
    canonical_keys = (
        _cluster_documents(documents, shingle_words, max_distance)[1]
        .select(col("leader").alias(key))
        .distinct()
    )
    # Duplicate rows share a key, so without this step every copy of a canonical row would pass the semi join.
    deduplicated = documents.withColumn(key, document_key()).dropDuplicates([key])
    return deduplicated.join(canonical_keys, key, "left_semi").drop(key)


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``fingerprint`` per document, and the group's canonical key (``leader``) per fingerprint."""
    keyed = documents.select(document_key().alias("key"), "text")
    fingerprints = materialize(with_fingerprints(keyed, shingle_words).drop("text"))
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        link_fingerprints(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_id = coalesce("component", "fingerprint")
    clustered = nodes.join(components, "fingerprint", "left").withColumn(
        "component", component_id
    )
    canonical_keys = clustered.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    return fingerprints, lookup(clustered, canonical_keys, "component").select(
        "fingerprint", "leader"
    )
