"""Helpers for filtering, unioning, deduplicating and validating rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)


def all_not_null(*columns: str) -> Column:
    """Test that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down through joins and into scans."""
    return reduce(and_, map(isnotnull, columns))


def complete(rows: DataFrame) -> DataFrame:
    """Drop rows that have a null in any column."""
    return rows.where(all_not_null(*rows.columns))


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` and filling missing columns with null."""
    inputs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), inputs
    )


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus ``extra_aggs``. Hot keys are pre-aggregated before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, max_by, extra_aggs)


def earliest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus ``extra_aggs``."""
    return _deduplicate_by_key(rows, keys, order, min_by, extra_aggs)


def _deduplicate_by_key(rows, keys, order, agg_func, extra_aggs) -> DataFrame:
    non_key_struct = struct(*(name for name in rows.columns if name not in keys))
    aggregates = [value.alias(name) for name, value in extra_aggs.items()]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order)).alias("_chosen"), *aggregates
    )
    return deduplicated.select(*keys, "_chosen.*", *extra_aggs)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark applies the limit per partition before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def repartition_if_needed(lines: DataFrame) -> DataFrame:
    """Repartition a batch input that has too few partitions to use the available cores."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.isStreaming or 2 * lines.rdd.getNumPartitions() > parallelism:
        return lines
    return lines.repartition(parallelism, "seq")


def screen(rows: DataFrame, **reject_conditions: Column) -> DataFrame:
    """Add a ``reason`` column with the name of the first matching reject condition, or null for valid rows."""
    return rows.withColumn(
        "reason",
        coalesce(
            *(when(condition, name) for name, condition in reject_conditions.items())
        ),
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`screen`, without the ``reason`` column."""
    return validated_df.where(isnull("reason")).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed :func:`screen`, with their rejection ``reason``."""
    return validated_df.where(isnotnull("reason"))
