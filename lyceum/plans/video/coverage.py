"""Video completion, drop-off and peak concurrency metrics, computed from watched intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from lyceum.functions.numbers import parse_quantity
from lyceum.functions.times import HOUR, MILLIS, valid_epoch_or_null
from lyceum.operators.intervals import (
    split_by_grid,
    to_boundary_events,
    remove_overlaps,
)
from lyceum.operators.lookup import enrich, lookup
from lyceum.operators.rows import complete
from lyceum.sources.inputs import read_table

SEGMENT_SEC = 30
COMPLETION_THRESHOLD_TENTHS = 9


def extract_watched_intervals(
    reports: DataFrame, videos: DataFrame, viewer_col: str
) -> DataFrame:
    """Convert each valid report with a non-null ``viewer_col`` to a ``start`` to ``end`` interval within its video."""
    video_lengths = videos.select(
        "id", parse_quantity("during_sec").alias("length")
    ).transform(complete)
    valid_reports = reports.select(
        viewer_col,
        "video_id",
        parse_quantity("play_sec").alias("seconds"),
        parse_quantity("position_sec").alias("position"),
    ).transform(complete)
    start = least(greatest(col("position") - col("seconds"), lit(0)), "length")
    enriched = enrich(
        valid_reports, video_lengths, "video_id", "length", missing="drop"
    )
    return enriched.withColumns({"start": start, "end": least("position", "length")})


def compute_completion(reports: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute coverage per learner and video, counting rewatched intervals once and excluding skipped ones."""
    keys = ["uid", "video_id", "length"]
    intervals = extract_watched_intervals(reports, videos, "uid").where(
        col("length") > 0
    )
    covered = col("covered_sec")
    length = col("length")
    return (
        remove_overlaps(intervals, keys, seconds=F.sum("seconds"))
        .groupBy(*keys)
        .agg(
            F.sum("seconds").alias("played_sec"),
            F.sum(col("end") - col("start")).alias("covered_sec"),
        )
        .withColumns(
            {
                "covered_share": covered / length,
                "completed": 10 * covered >= COMPLETION_THRESHOLD_TENTHS * length,
            }
        )
        .drop("length")
    )


def compute_dropoff_curve(
    reports: DataFrame, videos: DataFrame, segment_sec: int = SEGMENT_SEC
) -> DataFrame:
    """Compute watch time, distinct viewers and share of the video's audience for each video segment."""
    split_intervals = split_by_grid(
        extract_watched_intervals(reports, videos, "mid"), segment_sec, "segment_start"
    )
    segments = split_intervals.groupBy("video_id", "segment_start").agg(
        F.sum(col("end") - col("start")).alias("watched_sec"),
        count_distinct("mid").alias("viewers"),
    )
    audiences = split_intervals.groupBy("video_id").agg(
        count_distinct("mid").alias("audience")
    )
    share = col("viewers") / col("audience")
    return (
        lookup(segments, audiences, "video_id")
        .withColumn("viewer_share", share)
        .drop("audience")
    )


def compute_peak_concurrency(reports: DataFrame) -> DataFrame:
    """Compute each hour's peak concurrent devices, the time the peak was first reached, and total play time.

    Intervals are split at hour boundaries and aggregated to net changes per millisecond, which limits each
    window partition to one row per millisecond of the hour.
    """
    end = valid_epoch_or_null("ts", MILLIS)
    intervals = reports.select(
        "mid",
        (end - parse_quantity("play_sec", digits=5) * MILLIS).alias("start"),
        end.alias("end"),
    )
    per_device = remove_overlaps(
        split_by_grid(complete(intervals), HOUR * MILLIS, "hour_start"),
        ["hour_start", "mid"],
    )
    deltas = (
        to_boundary_events(per_device, ["hour_start"])
        .groupBy("hour_start", "at")
        .agg(F.sum("change").alias("change"))
    )
    return (
        deltas.withColumn(
            "devices",
            F.sum("change").over(Window.partitionBy("hour_start").orderBy("at")),
        )
        .groupBy("hour_start")
        .agg(
            F.max("devices").alias("peak_devices"),
            max_by("at", struct("devices", -col("at"))).alias("peak_ts"),
            F.sum(col("change") * (col("hour_start") - col("at"))).alias("device_ms"),
        )
    )


def video_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completion metrics per learner and video."""
    return compute_completion(
        read_table(spark, data_dir, "video_feed"),
        read_table(spark, data_dir, "dim_video_info"),
    )


def video_dropoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-segment metrics that show where viewers leave, skip or rewatch each video."""
    return compute_dropoff_curve(
        read_table(spark, data_dir, "video_feed"),
        read_table(spark, data_dir, "dim_video_info"),
    )


def video_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly peak number of devices playing video, for capacity planning."""
    return compute_peak_concurrency(read_table(spark, data_dir, "video_feed"))
