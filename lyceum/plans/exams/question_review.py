"""Question quality reports for paper authors: item analysis and the most common wrong answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    sqrt,
    try_divide,
    when,
)

from lyceum.functions.text import normalize_answer
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import complete, all_not_null, top_n_per_key
from lyceum.plans.exams.question_stats import correct_flag
from lyceum.sources.inputs import read_table

TOP_N_WRONG_ANSWERS = 3


def normalized_wrong_answer() -> Column:
    """Return the normalized answer text if ``is_correct`` is exactly ``'0'``; null for other or blank answers."""
    return when(col("is_correct") == "0", normalize_answer("answer"))


def compute_item_analysis(answers: DataFrame) -> DataFrame:
    """Compute each question's easiness and discrimination (its correlation with the rest of the exam score).

    The correlation uses exact integer sums, so zero variance is detected without floating-point error.
    """
    exam_keys = ["paper_id", "exam_id"]
    valid_answers = answers.where(all_not_null(*exam_keys, "question_id"))
    responses = valid_answers.groupBy(*exam_keys, "question_id").agg(
        F.max(correct_flag()).alias("point")
    )
    exam_totals = responses.groupBy(*exam_keys).agg(F.sum("point").alias("total"))
    item_score = col("point")
    rest_score = col("total") - col("point")

    def scaled_covariance(x: Column, y: Column) -> Column:
        terms = (lit(1), x * y, x, y)
        n, sum_xy, sum_x, sum_y = (F.sum(term).cast("decimal(19,0)") for term in terms)
        return (n * sum_xy - sum_x * sum_y).cast("double")

    denominator = sqrt(
        scaled_covariance(item_score, item_score)
        * scaled_covariance(rest_score, rest_score)
    )
    return (
        lookup(responses, exam_totals, exam_keys)
        .groupBy("paper_id", "question_id")
        .agg(
            count("*").alias("responses"),
            avg(item_score).alias("easiness"),
            try_divide(scaled_covariance(item_score, rest_score), denominator).alias(
                "discrimination"
            ),
        )
    )


def get_top_wrong_answers(
    answers: DataFrame, top_n: int = TOP_N_WRONG_ANSWERS
) -> DataFrame:
    """Return each question's top wrong answers by distinct users, with their share of users who answered wrongly."""
    wrong_answers = (
        answers.select(
            "question_id", "user_id", normalized_wrong_answer().alias("answer")
        )
        .transform(complete)
        .distinct()
    )
    answer_counts = wrong_answers.groupBy("question_id", "answer").agg(
        count("*").alias("users")
    )
    incorrect_user_counts = wrong_answers.groupBy("question_id").agg(
        count_distinct("user_id").alias("erring")
    )
    top_answers = top_n_per_key(
        answer_counts, ["question_id"], [desc("users"), "answer"], top_n
    )
    share = (col("users") / col("erring")).alias("share")
    return lookup(top_answers, incorrect_user_counts, "question_id").select(
        "question_id", "place", "answer", "users", share
    )


def question_item_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return easiness and discrimination per paper and question."""
    return compute_item_analysis(read_table(spark, data_dir, "exam_question_feed"))


def question_top_wrong_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's three most common wrong answers."""
    return get_top_wrong_answers(read_table(spark, data_dir, "exam_question_feed"))
