"""Exam result reports: retake summaries, learner ranks and percentiles per paper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_subtract,
)

from lyceum.functions.numbers import parse_decimal
from lyceum.operators.lookup import lookup
from lyceum.operators.ordered import RunningSum, with_running_measures
from lyceum.operators.rows import earliest_by_key, all_not_null
from lyceum.plans.exams.paper_scores import GOOD_SCORE
from lyceum.session import materialize
from lyceum.sources.inputs import read_table

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def filter_scored_exams(exams: DataFrame) -> DataFrame:
    """Parse ``score`` as a number and keep exams with a user ID, a paper ID and a non-negative score."""
    exams_with_keys = exams.where(all_not_null("user_id", "paper_id"))
    return exams_with_keys.withColumn("score", parse_decimal("score")).where(
        col("score") >= 0
    )


def summarize_retakes(exams: DataFrame) -> DataFrame:
    """Return the first, last and best score per learner and paper, and the attempts taken to reach ``GOOD_SCORE``."""
    keys = ["user_id", "paper_id"]
    sort_key = struct("ts", "seq")
    valid_exams = (
        filter_scored_exams(exams)
        .where(all_not_null("exam_id", "ts"))
        .select("exam_id", *keys, "score", "ts", "seq")
    )
    attempts = earliest_by_key(valid_exams, ["exam_id"], ["seq"])
    first_good_attempts = (
        attempts.where(col("score") >= GOOD_SCORE)
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("breakthrough"))
    )
    return (
        lookup(attempts, first_good_attempts, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("attempts"),
            min_by("score", sort_key).alias("first_score"),
            max_by("score", sort_key).alias("last_score"),
            F.max("score").alias("best_score"),
            F.sum((sort_key <= col("breakthrough")).cast("int")).alias(
                "attempts_to_75"
            ),
            try_subtract(F.max("ts"), F.min("ts")).alias("span_sec"),
        )
    )


def rank_learners(exams: DataFrame) -> DataFrame:
    """Rank each paper's learners by best score, using a running sum over distinct scores rather than learner rows."""
    best_scores = materialize(
        filter_scored_exams(exams)
        .groupBy("paper_id", "user_id")
        .agg(F.max("score").alias("best_score"))
    )
    score_counts = best_scores.groupBy("paper_id", "best_score").agg(
        count("*").alias("tied")
    )
    score_counts = with_running_measures(
        score_counts, ["paper_id"], ["best_score"], beaten=RunningSum(col("tied"))
    ).fillna({"beaten": 0})
    score_counts = lookup(
        score_counts,
        best_scores.groupBy("paper_id").agg(count("*").alias("learners")),
        "paper_id",
    )
    return lookup(best_scores, score_counts, ["paper_id", "best_score"]).select(
        *best_scores.columns,
        "learners",
        (col("learners") - col("beaten") - col("tied") + 1).alias("place"),
        (col("beaten") / col("learners")).alias("beaten_share"),
    )


def estimate_exam_percentiles(exams: DataFrame) -> DataFrame:
    """Compute approximate score and duration percentiles per paper using mergeable sketches."""
    values = (
        exams.where(all_not_null("paper_id"))
        .unpivot("paper_id", ["score", "duration_sec"], "measure", "text")
        .withColumn("value", parse_decimal("text"))
        .where(col("value") >= 0)
    )
    estimates = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        values.groupBy("paper_id", "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn(
            "point",
            explode(arrays_zip(lit(list(PERCENTILES)).alias("pct"), "estimate")),
        )
        .select("paper_id", "measure", "point.pct", "value_count", "point.estimate")
    )


def exam_retake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of attempts per learner and paper."""
    return summarize_retakes(read_table(spark, data_dir, "exam_paper_feed"))


def paper_learner_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's rank per paper, with the share of learners who scored lower."""
    return rank_learners(read_table(spark, data_dir, "exam_paper_feed"))


def approx_exam_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score and duration percentiles per paper."""
    return estimate_exam_percentiles(read_table(spark, data_dir, "exam_paper_feed"))
