"""Operators for half-open intervals stored in the integer columns ``start`` and ``end``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
)


def split_by_grid(intervals: DataFrame, step: int, cell_col: str) -> DataFrame:
    """Split each interval into one clipped row per overlapping grid cell, storing the cell's start in ``cell_col``."""
    start, end = col("start"), col("end")
    return (
        intervals.where(start < end)
        .withColumn(
            cell_col,
            explode(sequence(start - pmod(start, lit(step)), end - 1, lit(step))),
        )
        .withColumns(
            {
                "start": greatest(start, cell_col),
                "end": least(end, col(cell_col) + step),
            }
        )
    )


def remove_overlaps(
    intervals: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Trim each key's intervals to remove overlaps while preserving coverage. Some intervals may become empty.

    Intervals with the same start are merged first, applying the aggregates in ``extra_aggs``. A task therefore sorts
    at most one row per key and distinct start, regardless of the number of duplicates.
    """
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    merged_intervals = intervals.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), *agg_exprs
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return merged_intervals.withColumn(
        "start", least("end", greatest("start", F.max("end").over(preceding_window)))
    )


def to_boundary_events(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each non-empty interval to two (``at``, ``change``) events: +1 at its start and -1 at its end."""
    start_event = struct(col("start").alias("at"), lit(1).alias("change"))
    end_event = struct(col("end").alias("at"), lit(-1).alias("change"))
    return intervals.where(col("start") < col("end")).select(
        *keys, inline(array(start_event, end_event))
    )
