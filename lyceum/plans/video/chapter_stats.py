"""Daily plays, watch time, viewers and watch time per viewer for each chapter.

The legacy variant exists for migration reconciliation. Instead of summing a day's plays and viewers, it takes the
values from the day's first report and doubles them for each subsequent report, until they overflow 64 bits and become 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from lyceum.functions.times import MILLIS, epoch_to_timestamp
from lyceum.operators.lookup import enrich
from lyceum.operators.rows import filter_valid, filter_rejected, screen, union_all
from lyceum.plans.dimensions.current import update_dimensions
from lyceum.plans.video.plays import flag_plays, played_seconds
from lyceum.session import materialize
from lyceum.sources.behaviour_log import validate_log_lines
from lyceum.sources.tables import DailyTable
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import (
    WindowedAggregation,
    accept_timestamped_rows,
    publish_windows,
    read_published_metrics,
    with_window_date,
)

TABLE = "dws_video_display_window"

# Report columns that the aggregation needs in addition to the event time.
REPORT_COLUMNS = ("seq", "mid", "video_id", "chapter_id", "seconds")

# Aggregating per device makes viewers a plain row count and avoids skew from popular chapters.
DAILY_VIEWING = WindowedAggregation(
    "chapter_id string, mid string, play bigint, seconds bigint",
    measures={"play": F.sum, "seconds": F.sum},
)
DAILY_LEGACY_VIEWING = WindowedAggregation(
    "chapter_id string, reports bigint, seconds bigint, first_report struct<seq bigint, play int>",
    measures={"reports": F.sum, "seconds": F.sum, "first_report": F.min},
)


def validate_reports(reports: DataFrame, videos: DataFrame) -> DataFrame:
    """Add ``chapter_id``, ``event_time`` and ``seconds``, and tag invalid reports with a rejection reason."""
    enriched = enrich(reports, videos, "video_id", "chapter_id")
    return screen(
        enriched.withColumns(
            {
                "event_time": epoch_to_timestamp("ts", MILLIS),
                "seconds": played_seconds(),
            }
        ),
        no_chapter=isnull("chapter_id"),
        no_mid=isnull("mid"),
        bad_ts=isnull("event_time"),
        bad_play_sec=isnull("seconds"),
    )


def with_play_flags(reports: DataFrame, batch: Batch | None = None) -> DataFrame:
    """Select the required columns of valid reports and add play flags. A given ``batch`` must have persisted them."""
    return flag_plays(reports.select(*REPORT_COLUMNS, "event_time"), batch, kept=True)


def compute_chapter_metrics(device_totals: DataFrame, chapters: DataFrame) -> DataFrame:
    """Roll up per-device totals into metrics per window and chapter."""
    metrics = device_totals.groupBy("window", "chapter_id").agg(
        F.sum("play").alias("number_playback"),
        F.sum("seconds").alias("duration_playback"),
        count("*").alias("views"),
        (F.sum("seconds") / count("*")).alias("duration_capita"),
    )
    enriched = enrich(metrics, chapters, "chapter_id", "chapter_name")
    return enriched.select("window", "chapter_id", "chapter_name", *metrics.columns[2:])


def compute_legacy_metrics(totals: DataFrame, chapters: DataFrame) -> DataFrame:
    """Compute the doubled legacy metrics. A chapter stored with a null name gets the string "null" as its name."""
    exponent = col("reports") - 1
    power_of_two = call_function(
        "shiftleft", lit(1).cast("bigint"), exponent.cast("int")
    )
    views = when(exponent < 64, power_of_two).otherwise(0)
    return enrich(
        totals, chapters, "chapter_id", "chapter_name", found="is_stored"
    ).select(
        "window",
        "chapter_id",
        when(col("is_stored"), coalesce("chapter_name", lit("null"))).alias(
            "chapter_name"
        ),
        "reports",
        (views * col("first_report.play")).alias("number_playback"),
        col("seconds").alias("duration_playback"),
        views.alias("views"),
        try_divide("seconds", views).alias("duration_capita"),
    )


def publish_chapter_viewing(job: Job) -> DailyTable:
    """Publish daily chapter metrics from the video feed."""
    return publish_windows(
        job,
        job.source.stream("video_feed"),
        _accept_reports,
        DAILY_VIEWING,
        lambda device_totals: compute_chapter_metrics(
            device_totals, job.dimension("dim_chapter_info", "chapter_name")
        ),
        DailyTable(job.warehouse.dws / TABLE),
    )


def publish_legacy_chapter_viewing(job: Job) -> DailyTable:
    """Publish daily chapter metrics under the legacy rules."""
    measures = {"reports": lit(1), "first_report": struct("seq", "play")}
    return publish_windows(
        job,
        job.source.stream("video_feed"),
        lambda batch: _accept_reports(batch).withColumns(measures),
        DAILY_LEGACY_VIEWING,
        lambda totals: compute_legacy_metrics(
            totals, job.dimension("dim_chapter_info", "chapter_name")
        ),
        DailyTable(job.warehouse.legacy.dws / TABLE),
    )


def backfill_chapter_viewing(job: Job) -> DailyTable:
    """Rebuild daily chapter metrics from the raw behaviour log; a rerun overwrites the days it covers."""
    videos, chapters = update_dimensions(job, "dim_video_info", "dim_chapter_info")
    is_invalid = isnotnull("reason")
    lines = (
        validate_log_lines(
            job.source.table("ods_log"), "appVideo.video_id", "appVideo.play_sec"
        )
        .where(is_invalid | isnotnull("appVideo"))
        .select(
            "seq",
            when(is_invalid, col("payload")).alias("payload"),
            "mid",
            "appVideo.*",
            "ts",
            "reason",
        )
    )
    lines = materialize(lines)
    reports = validate_reports(filter_valid(lines), videos)
    job.set_aside(
        union_all(
            filter_rejected(lines), filter_rejected(reports).select(*lines.columns)
        )
    )
    metrics = compute_chapter_metrics(
        DAILY_VIEWING.totals(with_play_flags(filter_valid(reports))), chapters
    )
    return DailyTable(job.warehouse.backfill.dws / "chapter_viewing").replace_days(
        with_window_date(metrics)
    )


def chapter_video_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing metrics per chapter and UTC day."""
    return read_published_metrics(
        publish_chapter_viewing(Job.one_off(spark, "chapter_viewing", data_dir))
    )


def chapter_video_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing metrics per chapter and UTC day under the legacy rules."""
    return read_published_metrics(
        publish_legacy_chapter_viewing(
            Job.one_off(spark, "legacy_chapter_viewing", data_dir)
        )
    )


def chapter_video_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing metrics per chapter and UTC day, computed directly from the behaviour log."""
    return backfill_chapter_viewing(
        Job.one_off(spark, "chapter_viewing_backfill", data_dir)
    ).read()


def _accept_reports(batch: Batch) -> DataFrame:
    validated = validate_reports(
        batch.rows, batch.job.dimension("dim_video_info", "chapter_id")
    )
    return with_play_flags(
        accept_timestamped_rows(batch, validated, needed=REPORT_COLUMNS), batch
    )
