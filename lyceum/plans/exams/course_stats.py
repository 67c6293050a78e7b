"""Daily exam metrics per course: number of exam takers, average score and average duration.

Each user is counted once per course and day, using their latest exam of that day.

The legacy variant exists for migration reconciliation. It counts each user once per course across all time. A retake
retracts the previous exam's duration but not its score, so the legacy averages can fall outside the valid range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    try_divide,
)

from lyceum.functions.numbers import one_if, parse_decimal
from lyceum.functions.times import SECONDS, epoch_to_timestamp
from lyceum.operators.lookup import enrich
from lyceum.operators.ordered import Previous
from lyceum.operators.rows import filter_valid, filter_rejected, screen
from lyceum.plans.changelog.facts import exam_facts
from lyceum.plans.dimensions.catalog import with_course_name
from lyceum.plans.dimensions.current import update_dimensions
from lyceum.session import materialize
from lyceum.sources.tables import DailyTable
from lyceum.streaming.history import with_history
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import (
    WindowedAggregation,
    accept_timestamped_rows,
    publish_windows,
    read_published_metrics,
    with_window_date,
)

TABLE = "dws_exam_course_window"

DAILY_LAST_EXAMS = WindowedAggregation(
    "course_id string, user_id string, exam struct<ts bigint, seq bigint, score double, duration double>",
    measures={"exam": F.max},
)
DAILY_LEGACY_TOTALS = WindowedAggregation(
    "course_id string, number_exam bigint, total_score double, total_duration double",
    measures=dict.fromkeys(["number_exam", "total_score", "total_duration"], F.sum),
)


def validate_exams(exams: DataFrame, papers: DataFrame) -> DataFrame:
    """Add ``course_id``, ``event_time`` and the parsed ``exam`` struct, with a rejection reason for invalid exams."""
    exam = struct(
        "ts",
        "seq",
        parse_decimal("score").alias("score"),
        parse_decimal("duration_sec").alias("duration"),
    )
    parsed_cols = {"event_time": epoch_to_timestamp("ts", SECONDS), "exam": exam}
    return screen(
        enrich(exams, papers, "paper_id", "course_id").withColumns(parsed_cols),
        no_course=isnull("course_id"),
        no_user=isnull("user_id"),
        bad_ts=isnull("event_time"),
        bad_score=isnull("exam.score"),
        bad_duration=isnull("exam.duration"),
    )


def compute_course_metrics(latest_exams: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute the exam taker count and averages per window and course from each user's latest exam."""
    metrics = latest_exams.groupBy("window", "course_id").agg(
        count("*").alias("number_exam"),
        avg("exam.score").alias("average_score"),
        avg("exam.duration").alias("average_duration"),
    )
    return with_course_name(metrics, courses)


def compute_legacy_increments(
    exams: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """Compute each valid exam's contribution to the daily totals using the legacy logic."""
    exams = exams.select(
        "course_id", "user_id", "seq", "event_time", "exam.score", "exam.duration"
    )
    prev_duration = Previous(col("duration"))
    with_previous = with_history(
        exams, ["course_id", "user_id"], batch, kept=True, duration_before=prev_duration
    )
    return with_previous.withColumns(
        {
            "number_exam": one_if(isnull("duration_before")),
            "total_score": col("score"),
            "total_duration": col("duration") - coalesce("duration_before", lit(0.0)),
        }
    )


def compute_legacy_metrics(totals: DataFrame, courses: DataFrame) -> DataFrame:
    """Add averages and the course name to the legacy totals. Averages are null on days that have only retakes."""
    averages = {
        f"average_{name}": try_divide(f"total_{name}", "number_exam")
        for name in ("score", "duration")
    }
    return with_course_name(totals.withColumns(averages), courses)


def publish_course_exams(job: Job) -> DailyTable:
    """Publish the daily course metrics from the exam-paper feed."""
    return publish_windows(
        job,
        job.source.stream("exam_paper_feed"),
        _accept_exams,
        DAILY_LAST_EXAMS,
        lambda totals: compute_course_metrics(
            totals, job.dimension("dim_course_info", "course_name")
        ),
        DailyTable(job.warehouse.dws / TABLE),
    )


def publish_legacy_course_exams(job: Job) -> DailyTable:
    """Publish the daily course metrics using the legacy logic."""
    return publish_windows(
        job,
        job.source.stream("exam_paper_feed"),
        lambda batch: compute_legacy_increments(_accept_exams(batch), batch),
        DAILY_LEGACY_TOTALS,
        lambda totals: compute_legacy_metrics(
            totals, job.dimension("dim_course_info", "course_name")
        ),
        DailyTable(job.warehouse.legacy.dws / TABLE),
    )


def backfill_course_exams(job: Job) -> DailyTable:
    """Rebuild the daily course metrics from the raw change log. A rerun overwrites the affected date partitions."""
    papers, courses = update_dimensions(job, "dim_test_paper", "dim_course_info")
    exams = materialize(exam_facts(job.source.table("ods_db")))
    validated = validate_exams(exams, papers)
    job.set_aside(filter_rejected(validated).select(*exams.columns, "reason"))
    metrics = compute_course_metrics(
        DAILY_LAST_EXAMS.totals(filter_valid(validated)), courses
    )
    return DailyTable(job.warehouse.backfill.dws / "course_exams").replace_days(
        with_window_date(metrics)
    )


def course_exam_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam metrics per course and UTC day."""
    return read_published_metrics(
        publish_course_exams(Job.one_off(spark, "course_exams", data_dir))
    )


def course_exam_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam metrics per course and UTC day using the legacy logic."""
    return read_published_metrics(
        publish_legacy_course_exams(Job.one_off(spark, "legacy_course_exams", data_dir))
    )


def course_exam_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam metrics per course and UTC day, computed directly from the change log."""
    return backfill_course_exams(
        Job.one_off(spark, "course_exam_backfill", data_dir)
    ).read()


def _accept_exams(batch: Batch) -> DataFrame:
    validated = validate_exams(
        batch.rows, batch.job.dimension("dim_test_paper", "course_id")
    )
    return accept_timestamped_rows(
        batch, validated, needed=["seq", "course_id", "user_id", "exam"]
    )
