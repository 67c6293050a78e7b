"""Co-occurrence counts for catalogue items that appear in the same basket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lyceum.operators.lookup import lookup
from lyceum.session import materialize

# Number of baskets and items per matrix multiplication tile. Bounds memory usage per task.
TILE = 1024


def distinct_baskets(owner_baskets: DataFrame) -> DataFrame:
    """Count the ``owners`` of each distinct ``basket``, which must be a sorted array."""
    return owner_baskets.groupBy("basket").agg(count("*").alias("owners"))


def item_overlaps(baskets: DataFrame) -> DataFrame:
    """Count the ``shared`` owners of each co-occurring ``item`` and ``other`` pair, including self-pairs.

    ``item_owners`` and ``other_owners`` hold each item's total owner count. Baskets are never exploded into pairs:
    each task multiplies its basket-item matrix by its transpose, and only non-zero cells are summed across tasks.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch.slice(start, TILE)
            for batch in batches
            for start in range(0, len(batch), TILE)
        ):
            encoded = tile["basket"].flatten().dictionary_encode()
            items = encoded.dictionary
            incidence = np.zeros((len(tile), len(items)))
            incidence[
                np.repeat(np.arange(len(tile)), tile["basket"].value_lengths()),
                encoded.indices.to_numpy(),
            ] = 1
            weighted = incidence.T * tile["owners"].to_numpy()
            for offset in range(0, len(items), TILE):
                product = weighted[offset : offset + TILE] @ incidence
                row_idx, col_idx = np.nonzero(product)
                arrays = [
                    items.take(row_idx + offset),
                    items.take(col_idx),
                    product[row_idx, col_idx].astype(np.int64),
                ]
                yield pa.record_batch(arrays, names=["item", "other", "shared"])

    partial_counts = baskets.mapInArrow(
        count_cooccurrences, "item string, other string, shared bigint"
    )
    overlaps = materialize(
        partial_counts.groupBy("item", "other").agg(F.sum("shared").alias("shared"))
    )
    item_totals = overlaps.where(col("item") == col("other"))
    for side in ("item", "other"):
        overlaps = lookup(
            overlaps,
            item_totals.select(side, col("shared").alias(f"{side}_owners")),
            side,
        )
    return overlaps
