"""Exact percentiles computed without collecting all of a group's values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from lyceum.operators.lookup import lookup
from lyceum.operators.rows import all_not_null

RANGE_BITS = 18


def exact_percentile(
    counts: DataFrame, key: str, value: str, percent: int
) -> DataFrame:
    """Return, per ``key``, the smallest integer ``value`` with at least ``percent``% of observations at or below it.

    The ``observations`` column of ``counts`` holds the frequency of each key and value. Bucketed counts first locate
    the bucket containing the percentile; only its distinct values, at most ``2 ** RANGE_BITS``, are then sorted.
    """
    histogram = (
        counts.where(all_not_null(value))
        .groupBy(key, value)
        .agg(F.sum("observations").alias("observations"))
        .withColumn("range", shiftright(value, RANGE_BITS))
    )
    frequency = col("observations")
    threshold = col("wanted")
    buckets = histogram.groupBy(key, "range").agg(
        F.sum(frequency).alias("observations")
    )
    target_buckets = (
        buckets.withColumn(
            "below",
            F.sum(frequency).over(Window.partitionBy(key).orderBy("range")) - frequency,
        )
        .withColumn("wanted", F.sum(frequency).over(Window.partitionBy(key)) * percent)
        .where(
            (col("below") * 100 < threshold)
            & ((col("below") + frequency) * 100 >= threshold)
        )
        .drop("observations")
    )
    return (
        lookup(histogram, target_buckets, [key, "range"], missing="drop")
        .withColumn(
            "reached",
            col("below")
            + F.sum(frequency).over(Window.partitionBy(key).orderBy(value)),
        )
        .where(col("reached") * 100 >= threshold)
        .groupBy(key)
        .agg(F.min(value).alias(value))
    )
