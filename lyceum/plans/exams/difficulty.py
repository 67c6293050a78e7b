"""Estimate question difficulty and learner ability with the Rasch model, and predict answer correctness.

A learner of ability ``a`` answers a question of difficulty ``d`` correctly with probability ``1 / (1 + exp(d - a))``.
The fit minimizes the negative log-likelihood plus an L2 penalty (half the sum of squared parameters), which keeps the
parameters finite. There is one parameter per learner, so they stay in DataFrames and each iteration runs as joins and
aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, greatest, least, lit, log

from lyceum.functions.times import epoch_seconds
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import all_not_null, union_all
from lyceum.plans.exams.question_stats import correct_flag
from lyceum.plans.learners import MODEL_CUTOFF
from lyceum.session import materialize
from lyceum.sources.inputs import read_table

# Convergence criteria: the maximum distance of any parameter from the optimum, and the iteration limit.
TOLERANCE = 0.019
MAX_ITERATIONS = 300

# Newton steps overshoot far from the optimum, so they are clipped to this size.
MAX_STEP = 1.0


class RaschFit(NamedTuple):
    abilities: DataFrame
    difficulties: DataFrame


def pass_probability(ability: Column, difficulty: Column) -> Column:
    return 1 / (1 + exp(difficulty - ability))


def iter_rasch_fits(response_counts: DataFrame) -> Iterator[tuple[RaschFit, float]]:
    """Yield successive fits, each with its maximum absolute gradient.

    The input holds ``responses`` and ``correct`` counts per user and question. The L2 penalty makes the objective
    strongly convex, so that gradient bounds the distance of every parameter from its optimum.

    Each iteration takes one Newton step for every ability and then for every difficulty. Coordinate-wise steps
    converge slowly when groups of parameters need to shift together, so each iteration also mean-centres all
    parameters, and steps are scaled by a factor that grows with the iteration count (successive over-relaxation).
    """
    failure_odds = (F.sum("responses") - F.sum("correct") + 2) / (F.sum("correct") + 2)
    difficulties = materialize(
        response_counts.groupBy("question_id").agg(
            log(failure_odds).alias("difficulty")
        )
    )
    abilities = (
        response_counts.select("user_id").distinct().withColumn("ability", lit(0.0))
    )
    for iteration in count():
        relaxation = 1 + iteration / (iteration + 15)
        fit = RaschFit(
            _newton_step(
                response_counts,
                RaschFit(abilities, difficulties),
                "user_id",
                "ability",
                relaxation,
            ),
            difficulties,
        )
        updated_difficulties = _newton_step(
            response_counts, fit, "question_id", "difficulty", relaxation
        )
        all_params = union_all(fit.abilities, updated_difficulties)
        param_mean, max_gradient = (
            all_params.agg(
                avg(coalesce("ability", "difficulty")), F.max(F.abs("slope"))
            )
            .fillna(0)
            .first()
        )
        yield fit, max_gradient
        abilities = fit.abilities.withColumn("ability", col("ability") - param_mean)
        difficulties = updated_difficulties.select(
            "question_id", (col("difficulty") - param_mean).alias("difficulty")
        )


def fit_until_converged(
    response_counts: DataFrame, tolerance: float = TOLERANCE
) -> RaschFit:
    """Return the first fit that is within ``tolerance`` of the optimum."""
    for fit, max_gradient in islice(iter_rasch_fits(response_counts), MAX_ITERATIONS):
        if max_gradient <= tolerance:
            return fit
    raise RuntimeError(
        f"the fit could still be off by {max_gradient:.2g} after {MAX_ITERATIONS} sweeps"
    )


def estimate_question_difficulties(answers: DataFrame) -> DataFrame:
    """Fit each question's difficulty. Rows with the same exam, user and question count as one response."""
    response_keys = ["exam_id", "user_id", "question_id"]
    responses = (
        answers.where(all_not_null(*response_keys))
        .groupBy(*response_keys)
        .agg(F.max(correct_flag()).alias("correct"))
    )
    response_counts = materialize(_aggregate_responses(responses))
    question_counts = response_counts.groupBy("question_id").agg(
        F.sum("responses").alias("responses"),
        F.sum("correct").alias("correct_responses"),
    )
    fitted = question_counts.join(
        fit_until_converged(response_counts).difficulties, "question_id"
    )
    return fitted.withColumn(
        "pass_chance", pass_probability(lit(0.0), col("difficulty"))
    )


def predict_correctness(answers: DataFrame, cutoff: date = MODEL_CUTOFF) -> DataFrame:
    """Train on answers before ``cutoff`` and return predictions and actual outcomes for those on or after it.

    Learners and questions absent from the training data are imputed with the mean ability or difficulty.
    """
    valid_answers = answers.where(
        all_not_null("user_id", "question_id", "ts")
    ).withColumn("correct", correct_flag())
    is_training = col("ts") < epoch_seconds(cutoff)
    fit = fit_until_converged(
        materialize(_aggregate_responses(valid_answers.where(is_training)))
    )
    param_means = {
        name: params.agg(avg(name)).first()[0] or 0.0
        for params, name in zip(fit, ("ability", "difficulty"))
    }
    return (
        _with_parameters(_aggregate_responses(valid_answers.where(~is_training)), fit)
        .fillna(param_means)
        .select(
            "user_id",
            "question_id",
            col("responses").alias("answers"),
            col("correct").alias("correct_answers"),
            pass_probability(col("ability"), col("difficulty")).alias("p_correct"),
        )
    )


def question_difficulty_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's difficulty, adjusted for the ability of the learners who answered it."""
    return estimate_question_difficulties(
        read_table(spark, data_dir, "exam_question_feed")
    )


def answer_correctness_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the probability of a correct answer per learner and question, from the cutoff onward."""
    return predict_correctness(
        read_table(spark, data_dir, "exam_question_feed"), cutoff
    )


def _aggregate_responses(responses: DataFrame) -> DataFrame:
    grouped = responses.groupBy("user_id", "question_id")
    return grouped.agg(
        F.count("*").alias("responses"), F.sum("correct").alias("correct")
    )


def _with_parameters(response_counts: DataFrame, fit: RaschFit) -> DataFrame:
    return lookup(
        lookup(response_counts, fit.abilities.drop("slope"), "user_id"),
        fit.difficulties,
        "question_id",
    )


def _newton_step(
    response_counts: DataFrame,
    fit: RaschFit,
    key: str,
    param_name: str,
    relaxation: float,
) -> DataFrame:
    """Update either abilities or difficulties, holding the other fixed. ``slope`` is the gradient before the step."""
    probability = pass_probability(col("ability"), col("difficulty"))
    residual = F.sum(col("correct") - col("responses") * probability)
    derivatives = (
        _with_parameters(response_counts, fit)
        .groupBy(key, param_name)
        .agg(
            (
                (residual if param_name == "ability" else -residual) - col(param_name)
            ).alias("slope"),
            (F.sum(col("responses") * probability * (1 - probability)) + 1).alias(
                "curvature"
            ),
        )
    )
    step = greatest(
        lit(-MAX_STEP),
        least(lit(MAX_STEP), relaxation * col("slope") / col("curvature")),
    )
    return materialize(
        derivatives.select(key, (col(param_name) + step).alias(param_name), "slope")
    )
