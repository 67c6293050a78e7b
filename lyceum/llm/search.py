"""Exact top-k search by integer inner product, over a bit-sliced index.

Index and queries are both cut into blocks of bounded size. A task meets one block of each, so nothing is broadcast and
either side may be of any size; only each block's best rows go on to the final ranking.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from lyceum.llm.bit_slices import BitSlicedBlock
from lyceum.llm.ragged import list_lengths
from lyceum.llm.tasks import map_groups, shuffle_partitions
from lyceum.session import materialize

INDEX_SCHEMA = "block long, ids binary, lows binary, slices binary"
MATCHES_SCHEMA = "query_id long, vec_id long, score long"

# The inner product of two vectors within this squared length fits a long.
MAX_SQUARED_LENGTH = 2.0**62


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, whose components are ``floor(scale * x)`` for each ``x`` of ``embedding``.

    Left out are rows with a null id or embedding, with a null or non-finite component, or too long for their scores
    to be longs. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes this null, and NaN is above every number.
    squared_length = aggregate(scaled, lit(0.0), lambda total, x: total + x * x)
    usable = embeddings.where(
        col("vec_id").isNotNull() & (squared_length <= MAX_SQUARED_LENGTH)
    )
    return usable.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Index every ``vec_id`` and ``vector`` as one row per ``block`` of about ``block_rows``, ready to be stored."""
    rows = materialize(
        vectors.select("vec_id", "vector", monotonically_increasing_id().alias("row"))
    )
    block = pmod(xxhash64("row"), lit(max(1, ceil(rows.count() / block_rows))))

    def slice_block(members: pa.RecordBatch) -> dict:
        sliced = BitSlicedBlock.of(
            members["vec_id"].to_numpy(), _to_matrix(members["vector"])
        )
        return {
            "block": members["block"][:1],
            **{name: [array.tobytes()] for name, array in vars(sliced).items()},
        }

    return materialize(
        map_groups(
            rows.withColumn("block", block), col("block"), slice_block, INDEX_SCHEMA
        )
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 2048
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows for each query, or all if fewer.

    Queries have ``vec_id`` and ``vector``, and never find their own id. Ties go to the smaller ``vec_id``. A shorter
    vector counts as filled up with zeros. A repeated row of the index is found as often as it occurs; a repeated query
    id is answered once, for its least vector. An empty index or no queries give no rows.
    """
    queries = materialize(
        queries.groupBy(col("vec_id").alias("query_id")).agg(
            F.min("vector").alias("vector")
        )
    )
    batches = max(1, ceil(queries.count() / block_queries))
    last_block = index.agg(F.max("block")).first()[0] or 0

    def tiles(side: DataFrame, missing: str, last: int):
        each = side.withColumn(
            missing, explode(sequence(lit(0).cast("long"), lit(last)))
        )
        return each.repartition(
            shuffle_partitions(side.sparkSession), "block", "batch"
        ).groupBy("block", "batch")

    def search(block: pa.Table, batch: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        for stored in block.to_pylist() if len(batch) else ():
            weights = _to_matrix(batch["vector"].combine_chunks())
            found += _deserialize_block(stored).search(
                batch["query_id"].to_numpy(), weights, k
            )
        return pa.table(list(np.concatenate(found).T), ["query_id", "vec_id", "score"])

    batched = queries.withColumn("batch", pmod(xxhash64("query_id"), lit(batches)))
    grid = tiles(index, "batch", batches - 1).cogroup(
        tiles(batched, "block", last_block)
    )
    matches = grid.applyInArrow(search, MATCHES_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _deserialize_block(stored: dict) -> BitSlicedBlock:
    ids = np.frombuffer(stored["ids"], np.int64)
    lows = np.frombuffer(stored["lows"], np.int64)
    slices = np.frombuffer(stored["slices"], np.uint64)
    return BitSlicedBlock(ids, lows, slices.reshape(-1, len(lows), ceil(len(ids) / 64)))
