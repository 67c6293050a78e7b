"""Skew-tolerant window calculations over each key's preceding rows.

A standard window sorts all rows of a key in one task. Here the rows of a hot key are range-partitioned into blocks
by the ordering columns. A window runs within each block, and one summary row per block carries its aggregates into
later blocks. The result is identical to that of a standard window, regardless of the block boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lag,
    lit,
    max_by,
    split,
    struct,
    when,
)

from lyceum.functions.numbers import one_if

# Session config: hot key detection is skipped for inputs with at most this many rows.
SPLIT_THRESHOLD = "lyceum.ordered.splitThreshold"
DEFAULT_SPLIT_THRESHOLD = 250_000

BLOCKS_PER_PARTITION = 8
MAX_BLOCKS = 32_768

# Sample size for estimating boundaries. As in Spark's range partitioning, they only need to balance the blocks.
PROBE_ROWS = 5_000_000


@dataclass(frozen=True, eq=False)
class Measure(ABC):
    """A calculation over ``value`` in a key's preceding rows. The result is null for the key's first row."""

    value: Column

    @abstractmethod
    def summarize(self, name: str, order: Sequence[str]) -> Column:
        """Return the aggregate expression that reduces consecutive rows to one summary value."""

    def before(self, name: str, window: WindowSpec) -> Column:
        """Evaluate the measure over the preceding rows of ``window``."""
        return self.summarize(name, []).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    @abstractmethod
    def combine(self, prior_blocks: Column, current_block: Column) -> Column:
        """Merge the partial results from prior blocks and the current block."""


class Previous(Measure):
    """The value of the previous row. Wrap nullable values in a struct."""

    def summarize(self, name: str, order: Sequence[str]) -> Column:
        return max_by(name, struct(*order))

    def before(self, name: str, window: WindowSpec) -> Column:
        return lag(name).over(window)

    def combine(self, prior_blocks: Column, current_block: Column) -> Column:
        return coalesce(current_block, prior_blocks)


class RunningMax(Measure):
    """The maximum non-null value over the preceding rows."""

    def summarize(self, name: str, order: Sequence[str]) -> Column:
        return F.max(name)

    def combine(self, prior_blocks: Column, current_block: Column) -> Column:
        return greatest(prior_blocks, current_block)


class RunningSum(Measure):
    """The sum of the values over the preceding rows."""

    def summarize(self, name: str, order: Sequence[str]) -> Column:
        return F.sum(name)

    def combine(self, prior_blocks: Column, current_block: Column) -> Column:
        return coalesce(prior_blocks + current_block, prior_blocks, current_block)


def with_running_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, computed over the preceding rows of the same key, sorted by ``order``.

    Keys must not be null. If ``keys`` is empty, all rows form one sequence.
    ``order`` is one numeric column, or two where the second breaks ties; nulls sort first.
    The input is read up to four times, so materialize it first if it is expensive to compute.
    """
    df = with_measure_values(df, measures)
    blocks_df = with_hot_key_blocks(df, keys, order)
    if blocks_df is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                name: measure.before(name, key_window)
                for name, measure in measures.items()
            }
        )

    block_keys = [*keys, "_block"]
    within_block = Window.partitionBy(*block_keys).orderBy(*order)
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    prior_blocks_df = summarize(
        blocks_df.where("_hot"), block_keys, order, measures
    ).select(
        *block_keys,
        *(
            measure.before(name, across_blocks).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ),
    )
    return (
        blocks_df.withColumns(
            {
                name: measure.before(name, within_block)
                for name, measure in measures.items()
            }
        )
        .join(prior_blocks_df, block_keys, "left")
        .withColumns(
            {
                name: measure.combine(col(f"_carried_{name}"), col(name))
                for name, measure in measures.items()
            }
        )
        .select(*df.columns)
    )


def with_measure_values(df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Add each measure's input value as a column named after the measure."""
    return df.withColumns({name: measure.value for name, measure in measures.items()})


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate :func:`with_measure_values` output to one row per key, which can replace it in later calculations."""
    return df.groupBy(*keys).agg(
        *(
            measure.summarize(name, order).alias(name)
            for name, measure in measures.items()
        )
    )


def with_hot_key_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add a ``_hot`` flag and a ``_block`` ID that follows ``order`` within a hot key. Return None if no key is hot."""
    conf, row_count = df.sparkSession.conf, df.count()
    if keys and row_count <= int(
        conf.get(SPLIT_THRESHOLD, str(DEFAULT_SPLIT_THRESHOLD))
    ):
        return None
    num_blocks = min(
        BLOCKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")), MAX_BLOCKS
    )
    key_hash = F.hash(*keys) if keys else lit(0)
    sample_df = df.select(key_hash.alias("_hash"), *order)
    if row_count > PROBE_ROWS:
        sample_df = sample_df.sample(PROBE_ROWS / row_count, seed=0)
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    hash_quantiles, *order_quantiles = sample_df.approxQuantile(
        sample_df.columns, probabilities, 0.25 / num_blocks
    )
    # A key whose hash spans two or more quantiles has at least roughly one block's worth of rows.
    hot_hashes = [
        int(value)
        for value, occurrences in Counter(hash_quantiles).items()
        if occurrences > 1
    ]
    if not hot_hashes:
        return None

    df, on_boundary = _with_rank(df, "_major", order[0], order_quantiles[0])
    block_id = col("_major")
    if len(order) > 1:
        # A heavily tied value is itself a boundary, so it starts its block and can be split by the second column.
        df, _ = _with_rank(df, "_minor", order[1], order_quantiles[1])
        block_id = block_id * (num_blocks + 1) + when(
            on_boundary, col("_minor")
        ).otherwise(num_blocks)
    df = df.withColumn("_hot", key_hash.isin(hot_hashes))
    return df.withColumn("_block", when(col("_hot"), block_id).otherwise(0)).drop(
        "_major", "_minor"
    )


def _with_rank(
    df: DataFrame, name: str, column: str, boundaries: Sequence[float]
) -> tuple[DataFrame, Column]:
    """Add the number of distinct boundaries <= ``column`` by binary search; also return an exact-match predicate."""
    boundaries = sorted(set(boundaries))
    double_array = split(lit(",".join(map(repr, boundaries))), ",").try_cast(
        "array<double>"
    )
    boundary_array = double_array.try_cast(
        f"array<{df.schema[column].dataType.simpleString()}>"
    )
    df = df.withColumn(name, lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        at_or_above = get(boundary_array, col(name) + (2**power - 1)) <= col(column)
        df = df.withColumn(name, col(name) + one_if(at_or_above) * 2**power)
    return df, get(boundary_array, col(name) - 1) == col(column)
