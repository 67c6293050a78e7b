"""Course video watch time per learner in the week before each exam.

A range join would pair every exam of a high-volume account with all of its player reports. Instead, this builds one
timeline of running totals per learner and course, and probes it twice per exam: at the exam time and a week earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    pmod,
    struct,
    try_multiply,
    try_subtract,
    when,
    xxhash64,
)

from lyceum.functions.numbers import floor_div, parse_quantity, sum_or_zero
from lyceum.functions.times import MILLIS, WEEK
from lyceum.operators.intervals import to_boundary_events, remove_overlaps
from lyceum.operators.ordered import RunningMax, RunningSum, with_running_measures
from lyceum.operators.rows import complete, all_not_null, union_all
from lyceum.plans.dimensions.catalog import exams_by_course, reports_by_course
from lyceum.session import materialize
from lyceum.sources.inputs import ParquetSource

LEARNER_KEY = ("user_id", "course_id")


def build_viewing_timeline(reports: DataFrame, lookback_sec: int) -> DataFrame:
    """Convert player reports to timeline events, effective ``at`` the first whole second after they occurred.

    An event carries either the ``seconds`` watched and the ``watched_at`` timestamp, or a ``change`` in the number of
    distinct videos watched within the last ``lookback_sec`` seconds.
    """
    watch_events = reports.select(
        col("uid").alias("user_id"),
        "course_id",
        "video_id",
        (floor_div("ts", MILLIS) + 1).alias("at"),
        parse_quantity("play_sec").alias("seconds"),
        col("ts").alias("watched_at"),
        (-_tiebreak_salt()).alias("turn"),
    ).transform(complete)
    # Reports in the same time bucket are less than one lookback apart, so they merge into one continuous interval.
    intervals = watch_events.groupBy(
        *LEARNER_KEY, "video_id", floor_div("at", lookback_sec)
    ).agg(F.min("at").alias("start"), (F.max("at") + lookback_sec).alias("end"))
    return union_all(
        watch_events.drop("video_id"),
        to_boundary_events(
            remove_overlaps(intervals, [*LEARNER_KEY, "video_id"]), LEARNER_KEY
        ),
    )


def with_prior_watch_time(
    exams: DataFrame, reports: DataFrame, lookback_sec: int = WEEK
) -> DataFrame:
    """Return each exam with watch time, distinct videos and idle time since the last view in its lookback window."""
    exam = struct("seq", "exam_id", *LEARNER_KEY, "score").alias("exam")
    window_bounds = create_map(
        lit(1), "ts", lit(-1), try_subtract("ts", lit(lookback_sec))
    )
    valid_exams = exams.where(all_not_null("user_id", "ts"))
    probes = valid_exams.select(
        *LEARNER_KEY,
        _tiebreak_salt().alias("turn"),
        exam,
        explode(window_bounds).alias("sign", "at"),
    )
    running_totals = with_running_measures(
        materialize(union_all(probes, build_viewing_timeline(reports, lookback_sec))),
        LEARNER_KEY,
        ["at", "turn"],
        watched=RunningSum(col("seconds")),
        recent=RunningSum(col("change")),
        latest=RunningMax(col("watched_at")),
    )
    is_exam_time = col("sign") == 1
    idle_ms = try_subtract(try_multiply("at", lit(MILLIS)), "latest")
    metrics = (
        running_totals.where(all_not_null("exam"))
        .groupBy("exam")
        .agg(
            sum_or_zero(col("sign") * col("watched")).alias("watch_sec"),
            sum_or_zero(when(is_exam_time, col("recent"))).alias("videos"),
            F.max(when(is_exam_time & (col("recent") > 0), idle_ms)).alias("idle_ms"),
        )
    )
    return metrics.select("exam.*", *metrics.columns[1:])


def watch_time_before_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exam with the learner's viewing metrics for that course over the preceding week."""
    source = ParquetSource(spark, data_dir)
    return with_prior_watch_time(exams_by_course(source), reports_by_course(source))


def _tiebreak_salt() -> Column:
    """Return a positive salt for splitting a skewed second. Timeline events negate it to sort before exam probes."""
    return pmod(xxhash64("seq"), lit(2**31)) + 1
