"""Reconcile the exam and answer streams to flag exams whose answers are missing or do not sum to the exam score.

A stream-stream join would pair every duplicate of an exam with each of its answers. Instead, both streams are unioned
into the same sliding windows, where answers are pre-aggregated per exam and second. Windows overlap by the tolerance on
both sides, so the window that checks an exam contains all of its answers and closes only when no more can arrive.
Out-of-range timestamps are clamped into the first or last windows, where they are still matched by their own ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    sha2,
    struct,
    timestamp_seconds,
    to_json,
    unhex,
    unix_seconds,
    when,
)

from lyceum.functions.numbers import parse_decimal, sum_or_zero
from lyceum.functions.times import (
    MAX_EPOCH_SECONDS_EXCLUSIVE,
    MIN_EPOCH_SECONDS,
    DAY,
    MINUTE,
)
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import screen, union_all
from lyceum.plans.exams.question_stats import correct_flag
from lyceum.sources.schemas import FEEDS
from lyceum.sources.tables import DailyTable
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import (
    WindowedAggregation,
    accept_timestamped_rows,
    publish_windows,
    read_published_metrics,
)

TOLERANCE_SEC = 60
SCORE_TOLERANCE = 0.005
DIGEST_BYTES = 16

# Exam rows are keyed by seq and answers by a digest of all their columns, so duplicates are counted once.
ANSWER_CHECK_WINDOWS = WindowedAggregation(
    "exam_id string, ts bigint, seq bigint, answer_digest binary, correct int, points double",
    measures={"correct": F.max, "points": F.max},
    length=10 * MINUTE + 2 * TOLERANCE_SEC,
    slide=10 * MINUTE,
)


def validate_entries(entries: DataFrame, live: bool = False) -> DataFrame:
    """Parse and validate the union of both feeds, in which only exam rows have a ``seq``.

    A ``live`` run rejects out-of-range timestamps because the watermark could never close their windows on time.
    """
    digest = unhex(
        sha2(to_json(struct(*FEEDS["exam_question_feed"].names)), 256)
    ).substr(1, DIGEST_BYTES)
    parsed = entries.withColumns(
        {
            "event_time": timestamp_seconds(_clamped_ts()),
            "answer_digest": when(isnull("seq"), digest),
            "correct": correct_flag(),
            "points": parse_decimal("score"),
        }
    )
    is_invalid_ts = isnull("ts") | (lit(live) & (_clamped_ts() != col("ts")))
    return screen(parsed, no_exam=isnull("exam_id"), bad_ts=is_invalid_ts)


def verdicts(entries: DataFrame) -> DataFrame:
    """Check each exam against its answers in the one window where it is at least the tolerance from both boundaries."""
    group_keys = ["window", "exam_id", "ts"]
    is_answer = isnull("seq")
    per_second = entries.groupBy(*group_keys).agg(
        count_if(is_answer).alias("answers"),
        F.sum("correct").alias("correct_answers"),
        sum_or_zero(when(is_answer, col("points"))).alias("answer_score"),
    )
    # Cast to decimal so that adding or subtracting the tolerance cannot overflow at the limits of the 64-bit range.
    window_spec = Window.partitionBy("window", "exam_id").orderBy(
        col("ts").cast("decimal(20)")
    )
    tolerance_frame = window_spec.rangeBetween(-TOLERANCE_SEC, TOLERANCE_SEC)
    sums = {
        name: F.sum(name).over(tolerance_frame)
        for name in ("answers", "correct_answers", "answer_score")
    }

    offset = _clamped_ts() - unix_seconds("window.start") - TOLERANCE_SEC
    exams = entries.where(
        ~is_answer & offset.between(0, ANSWER_CHECK_WINDOWS.slide - 1)
    )
    score_diff = F.round(F.abs(col("points") - col("answer_score")), 9)
    status = (
        when(col("answers") == 0, "no_answers")
        .when(isnull("points"), "bad_score")
        .when(score_diff > SCORE_TOLERANCE, "mismatch")
        .otherwise("ok")
    )
    matched = lookup(exams, per_second.withColumns(sums), group_keys)
    return matched.select("window", "seq", "exam_id", *sums, status.alias("status"))


def check_exam_answers(job: Job) -> DailyTable:
    """Publish one reconciliation result per exam, regardless of which stream is ahead.

    In a live run, the job's allowed lateness must cover the maximum lag between the two streams.
    """

    def prepare_batch(batch: Batch) -> DataFrame:
        return accept_timestamped_rows(batch, validate_entries(batch.rows, job.live))

    entries = union_all(
        job.source.stream("exam_paper_feed"),
        job.source.stream("exam_question_feed").drop("seq"),
    )
    return publish_windows(
        job,
        entries,
        prepare_batch,
        ANSWER_CHECK_WINDOWS,
        verdicts,
        DailyTable(job.warehouse.dws / "exam_verdicts"),
    )


def exam_answers_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exam with its answer count, total answer score and whether that total matches the exam score."""
    return read_published_metrics(
        check_exam_answers(Job.one_off(spark, "answer_check", data_dir))
    ).drop("stt", "edt")


def _clamped_ts() -> Column:
    """Clamp ``ts`` to the range that can be windowed. Rows within the tolerance of each other remain so."""
    return least(
        greatest("ts", lit(MIN_EPOCH_SECONDS + DAY)),
        lit(MAX_EPOCH_SECONDS_EXCLUSIVE - 2 * DAY),
    )
