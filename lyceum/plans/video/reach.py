"""Distinct viewer counts by period and catalog level. These are non-additive, so daily counts cannot be summed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    trunc,
    xxhash64,
)

from lyceum.functions.numbers import one_if, parse_quantity
from lyceum.functions.times import MILLIS, epoch_to_utc_date
from lyceum.operators.lookup import enrich
from lyceum.operators.rows import complete, all_not_null
from lyceum.plans.dimensions.catalog import reports_by_course
from lyceum.sources.inputs import ParquetSource, Source
from lyceum.sources.tables import DailyTable
from lyceum.streaming.job import Job

ROLLING_DAYS = 7

# An HLL sketch has at most 2 ** HLL_LG_CONFIG_K one-byte registers, for a standard error of about 1%.
HLL_LG_CONFIG_K = 13


def compute_catalog_rollup(source: Source) -> DataFrame:
    """Compute weekly watch time and exact distinct viewers at chapter, course, subject and site level."""
    reports = source.table("video_feed").select(
        trunc(epoch_to_utc_date("ts", MILLIS), "week").alias("week_start"),
        "mid",
        "video_id",
        parse_quantity("play_sec").alias("seconds"),
    )
    valid_reports = reports.where(all_not_null("week_start", "mid", "seconds"))
    reports = enrich(
        valid_reports, source.table("dim_video_info"), "video_id", "chapter_id"
    )
    viewing = reports.groupBy("week_start", "chapter_id", "mid").agg(
        F.sum("seconds").alias("seconds")
    )
    viewing = enrich(
        viewing, source.table("dim_chapter_info"), "chapter_id", "course_id"
    )
    viewing = enrich(
        viewing, source.table("dim_course_info"), "course_id", "subject_id"
    )
    grains = _to_map_column(
        chapter="chapter_id", course="course_id", subject="subject_id", site=lit(None)
    )
    return (
        viewing.select("*", explode(grains).alias("grain", "member_id"))
        .groupBy("week_start", "grain", "member_id")
        .agg(
            F.sum("seconds").alias("watch_sec"), count_distinct("mid").alias("viewers")
        )
        .withColumn("sec_per_viewer", col("watch_sec") / col("viewers"))
    )


def count_rolling_viewers(reports: DataFrame) -> DataFrame:
    """Count exact daily, rolling seven-day and cumulative distinct viewers per course.

    Each viewer contributes +1 on an active day and -1 seven days later or on their next active day, whichever
    comes first. The rolling count is the running sum of these deltas per course.
    """
    day = col("event_date")
    visits = complete(
        reports.select(
            "course_id", "mid", epoch_to_utc_date("ts", MILLIS).alias("event_date")
        )
    ).distinct()
    viewer_window = Window.partitionBy("course_id", "mid").orderBy("event_date")
    active_intervals = visits.withColumns(
        {
            "is_first": isnull(lag(day).over(viewer_window)),
            "leaves": least(date_add(day, ROLLING_DAYS), lead(day).over(viewer_window)),
        }
    )
    is_start = col("side") == 0
    daily_counts = (
        active_intervals.select(
            "course_id",
            "is_first",
            posexplode(array(day, "leaves")).alias("side", "event_date"),
        )
        .groupBy("course_id", "event_date")
        .agg(
            count_if(is_start).alias("viewers_1d"),
            F.sum(2 * one_if(is_start) - 1).alias("change"),
            count_if(is_start & col("is_first")).alias("first_time_viewers"),
        )
    )
    cumulative_window = Window.partitionBy("course_id").orderBy("event_date")
    return daily_counts.select(
        "course_id",
        "event_date",
        "viewers_1d",
        F.sum("change").over(cumulative_window).alias("viewers_7d"),
        F.sum("first_time_viewers").over(cumulative_window).alias("viewers_to_date"),
        "first_time_viewers",
    ).where(col("viewers_1d") > 0)


def store_viewer_sketches(job: Job) -> DailyTable:
    """Store one mergeable HLL sketch of viewers per chapter and day. A rerun overwrites the days it covers."""
    enriched = enrich(
        job.source.table("video_feed"),
        job.source.table("dim_video_info"),
        "video_id",
        "chapter_id",
    )
    reports = enriched.select(
        "chapter_id", epoch_to_utc_date("ts", MILLIS).alias("event_date"), "mid"
    ).transform(complete)
    # Hash the device ID first, because the sketch ignores empty strings.
    sketches = reports.groupBy("chapter_id", "event_date").agg(
        count("*").alias("reports"),
        hll_sketch_agg(xxhash64("mid"), HLL_LG_CONFIG_K).alias("sketch"),
    )
    return DailyTable(job.warehouse.dws / "chapter_viewer_sketches").replace_days(
        sketches
    )


def estimate_distinct_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct viewers per chapter by merging the daily sketches."""
    periods = _to_map_column(
        day="event_date",
        week=trunc("event_date", "week"),
        month=trunc("event_date", "month"),
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("chapter_id", "grain", "period_start")
        .agg(
            F.sum("reports").alias("reports"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers"),
        )
    )


def video_catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly watch time and distinct viewers at every catalog level."""
    return compute_catalog_rollup(ParquetSource(spark, data_dir))


def course_rolling_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling seven-day and cumulative distinct viewers per course."""
    return count_rolling_viewers(reports_by_course(ParquetSource(spark, data_dir)))


def approx_chapter_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily, weekly and monthly distinct viewers per chapter."""
    return estimate_distinct_viewers(
        store_viewer_sketches(Job.one_off(spark, "viewer_sketches", data_dir)).read()
    )


def _to_map_column(**entries: Column | str) -> Column:
    return create_map(
        *(expr for key, value in entries.items() for expr in (lit(key), value))
    )
