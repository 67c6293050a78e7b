"""Combined video and exam activity metrics: per course and day, per learner and course, and per learner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    min_by,
    struct,
    when,
)

from lyceum.functions.numbers import parse_quantity, sum_or_zero
from lyceum.functions.times import MILLIS, SECONDS, epoch_to_utc_date
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import complete, all_not_null, union_all
from lyceum.plans.dimensions.catalog import (
    exams_by_course,
    reports_by_course,
    with_course_name,
)
from lyceum.plans.video.plays import PLAY_THRESHOLD_SEC
from lyceum.sources.inputs import ParquetSource, Source

# Returning after at least this many inactive days counts as a reactivation.
REACTIVATION_GAP_DAYS = 7


def compute_daily_overview(source: Source) -> DataFrame:
    """Compute watch time, exam count, and distinct viewers, exam takers and active learners per day and course."""
    keys = ["event_date", "course_id"]
    reports = reports_by_course(source).select(
        epoch_to_utc_date("ts", MILLIS).alias("event_date"),
        "course_id",
        col("uid").alias("user_id"),
        parse_quantity("play_sec").alias("seconds"),
    )
    exams = (
        exams_by_course(source)
        .withColumn("event_date", epoch_to_utc_date("ts", SECONDS))
        .select(*keys, "user_id", "exam_id")
    )
    reports = reports.where(all_not_null(*keys, "seconds"))
    exams = exams.where(all_not_null(*keys, "exam_id"))
    learner_activity = union_all(reports, exams).groupBy(*keys, "user_id")
    learner_activity = learner_activity.agg(
        F.sum("seconds").alias("seconds"), count("exam_id").alias("attempts")
    )
    is_signed_in = isnotnull("user_id")
    metrics = (
        union_all(learner_activity, exams.drop("user_id").distinct())
        .groupBy(*keys)
        .agg(
            sum_or_zero("seconds").alias("watch_sec"),
            count("exam_id").alias("exams"),
            count_if(is_signed_in & isnotnull("seconds")).alias("viewers"),
            count_if(is_signed_in & (col("attempts") > 0)).alias("exam_takers"),
            count("user_id").alias("active_learners"),
        )
    )
    return with_course_name(metrics, source.table("dim_course_info"))


def compute_course_progress(source: Source) -> DataFrame:
    """Compute the share of each course's chapters and papers that each learner has played or taken."""
    plays = reports_by_course(source).where(
        parse_quantity("play_sec") > PLAY_THRESHOLD_SEC
    )
    events = union_all(
        plays.select(
            col("uid").alias("user_id"),
            "course_id",
            "chapter_id",
            epoch_to_utc_date("ts", MILLIS).alias("day"),
        ),
        exams_by_course(source).select(
            "user_id",
            "course_id",
            "paper_id",
            epoch_to_utc_date("ts", SECONDS).alias("day"),
        ),
    )
    learner_counts = (
        events.where(all_not_null("user_id", "day"))
        .groupBy("user_id", "course_id", "chapter_id", "paper_id")
        .agg(F.max("day").alias("day"))
        .groupBy("user_id", "course_id")
        .agg(
            count("chapter_id").alias("chapters_watched"),
            count("paper_id").alias("papers_taken"),
            F.max("day").alias("last_date"),
        )
    )
    course_items = union_all(
        source.table("dim_chapter_info").select(
            "course_id", col("id").alias("chapter_id")
        ),
        source.table("dim_test_paper").select("course_id", col("id").alias("paper_id")),
    )
    course_totals = course_items.groupBy("course_id").agg(
        count("chapter_id").alias("chapters_total"),
        count("paper_id").alias("papers_total"),
    )
    progress = (col("chapters_watched") + col("papers_taken")) / (
        col("chapters_total") + col("papers_total")
    )
    count_columns = (
        "chapters_watched",
        "chapters_total",
        "papers_taken",
        "papers_total",
    )
    joined = lookup(learner_counts, course_totals, "course_id")
    return joined.select(
        "user_id", "course_id", *count_columns, progress.alias("progress"), "last_date"
    )


def get_study_days(source: Source) -> DataFrame:
    """Return one row per ``user_id`` and UTC ``day`` with a video playback event or an exam."""
    video_days = source.table("video_feed").select(
        col("uid").alias("user_id"), epoch_to_utc_date("ts", MILLIS).alias("day")
    )
    exam_days = source.table("exam_paper_feed").select(
        "user_id", epoch_to_utc_date("ts", SECONDS).alias("day")
    )
    return union_all(video_days, exam_days).transform(complete).distinct()


def compute_streaks(study_days: DataFrame) -> DataFrame:
    """Compute each learner's longest streak of consecutive study days (earliest on ties) and reactivation count."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_days = col("days_off")
    return (
        study_days.withColumn(
            "days_off", datediff("day", lag("day").over(user_window)) - 1
        )
        .withColumn(
            "run_start",
            F.max(when(gap_days.isNull() | (gap_days > 0), col("day"))).over(
                user_window
            ),
        )
        .withColumn("run_length", (datediff("day", "run_start") + 1).cast("bigint"))
        .groupBy("user_id")
        .agg(
            count("*").alias("study_days"),
            F.max("day").alias("last_date"),
            F.max("run_length").alias("longest_streak"),
            min_by("run_start", struct(-col("run_length"), "run_start")).alias(
                "streak_start"
            ),
            count_if(gap_days >= REACTIVATION_GAP_DAYS).alias("comebacks"),
        )
    )


def course_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video and exam activity metrics per course and day."""
    return compute_daily_overview(ParquetSource(spark, data_dir))


def learner_course_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's progress in each course."""
    return compute_course_progress(ParquetSource(spark, data_dir))


def learner_study_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's longest study streak and number of reactivations after at least a week of inactivity."""
    return compute_streaks(get_study_days(ParquetSource(spark, data_dir)))
