"""Daily metrics per question: answers, correct answers, distinct users and success rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from lyceum.functions.numbers import one_if
from lyceum.functions.times import HOUR, SECONDS, epoch_to_timestamp
from lyceum.operators.rows import filter_valid, screen
from lyceum.sources.tables import DailyTable
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import (
    WindowedAggregation,
    accept_timestamped_rows,
    publish_windows,
    read_published_metrics,
    with_window_bounds,
)

TABLE = "dws_exam_question_window"
SITE_UTC_OFFSET = 8 * HOUR

# Aggregating per user turns the distinct user count into a row count and avoids skew on popular questions.
DAILY_ANSWERS = WindowedAggregation(
    "question_id string, user_id string, answers bigint, correct bigint",
    measures={"answers": F.sum, "correct": F.sum},
)
DAILY_LEGACY_ANSWERS = WindowedAggregation(
    "question_id string, answers bigint, correct bigint", DAILY_ANSWERS.measures
)


def correct_flag() -> Column:
    """Return 1 if ``is_correct`` is exactly ``'1'``, otherwise 0."""
    return one_if(col("is_correct") == "1")


def validate_answers(answers: DataFrame) -> DataFrame:
    """Add ``event_time``, the measure columns, and a rejection reason for invalid answers."""
    enriched = answers.withColumns(
        {
            "event_time": epoch_to_timestamp("ts", SECONDS),
            "answers": lit(1),
            "correct": correct_flag(),
        }
    )
    return screen(
        enriched,
        no_question=isnull("question_id"),
        no_user=isnull("user_id"),
        bad_ts=isnull("event_time"),
    )


def question_figures(totals: DataFrame) -> DataFrame:
    """Aggregate per-user totals into metrics per window and question.

    ``rate`` is the share of users with at least one correct answer; ``accuracy`` is the share of correct answers.
    """
    return (
        totals.groupBy("window", "question_id")
        .agg(
            F.sum("correct").alias("correct_count"),
            F.sum("answers").alias("answer_times"),
            count_if(col("correct") > 0).alias("correct_uct"),
            count("*").alias("answer_uct"),
        )
        .withColumn("rate", col("correct_uct") / col("answer_uct"))
        .withColumn("accuracy", col("correct_count") / col("answer_times"))
    )


def legacy_question_figures(totals: DataFrame) -> DataFrame:
    """Compute the legacy metrics, which do not deduplicate users: every answer counts as a separate user."""
    correct = col("correct")
    answers = col("answers")
    metrics = {
        "correct_count": correct,
        "answer_times": answers,
        "correct_uct": correct,
        "answer_uct": answers,
    }
    return totals.withColumns({**metrics, "rate": correct / answers}).drop(
        "correct", "answers"
    )


def publish_question_stats(job: Job) -> DailyTable:
    """Publish daily question metrics from the exam-question feed."""
    answers = job.source.stream("exam_question_feed")
    table = DailyTable(job.warehouse.dws / TABLE)
    return publish_windows(
        job, answers, _accept_answers, DAILY_ANSWERS, question_figures, table
    )


def publish_legacy_question_stats(job: Job) -> DailyTable:
    """Publish daily question metrics using the legacy logic, for migration reconciliation."""
    answers = job.source.stream("exam_question_feed")
    table = DailyTable(job.warehouse.legacy.dws / TABLE)
    return publish_windows(
        job,
        answers,
        _accept_answers,
        DAILY_LEGACY_ANSWERS,
        legacy_question_figures,
        table,
    )


def compute_local_day_metrics(answers: DataFrame, utc_offset: int) -> DataFrame:
    """Compute question metrics per local day in a time zone ``utc_offset`` seconds ahead of UTC."""
    local_time = timestamp_seconds(col("ts") + utc_offset)
    totals = DAILY_ANSWERS.totals(
        filter_valid(validate_answers(answers)).withColumn("event_time", local_time)
    )
    start_ts = (unix_seconds("window.start") - utc_offset).alias("start_ts")
    return with_window_bounds(
        question_figures(totals).select(start_ts, "*").drop("accuracy")
    )


def backfill_local_question_stats(
    job: Job, utc_offset: int = SITE_UTC_OFFSET
) -> DailyTable:
    """Backfill question metrics by local day. A rerun overwrites the daily partitions it covers."""
    metrics = compute_local_day_metrics(
        job.source.table("exam_question_feed"), utc_offset
    )
    return DailyTable(job.warehouse.backfill.dws / "question_stats_local").replace_days(
        metrics
    )


def question_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer metrics per question and UTC day."""
    return read_published_metrics(
        publish_question_stats(Job.one_off(spark, "question_stats", data_dir))
    )


def question_stats_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer metrics per question and UTC day using the legacy logic."""
    return read_published_metrics(
        publish_legacy_question_stats(
            Job.one_off(spark, "legacy_question_stats", data_dir)
        )
    )


def question_stats_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer metrics per question and day in the site's time zone."""
    return read_published_metrics(
        backfill_local_question_stats(
            Job.one_off(spark, "local_question_stats", data_dir)
        )
    )


def _accept_answers(batch: Batch) -> DataFrame:
    return accept_timestamped_rows(batch, validate_answers(batch.rows))
