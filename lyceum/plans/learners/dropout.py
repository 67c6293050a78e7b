"""Predict which learners will have no study activity in the coming week.

The model is trained on features as of one week earlier, whose labels are known by the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, exp, lit, log, when

from lyceum.functions.numbers import sum_or_zero
from lyceum.operators.rows import all_not_null
from lyceum.plans.learners import MODEL_CUTOFF
from lyceum.plans.learners.activity import get_study_days
from lyceum.session import materialize, materialize_with_metrics
from lyceum.sources.inputs import ParquetSource

HORIZON_DAYS = 7

# Idle days added to the denominator of a learner's study pace, so a single visit does not imply daily activity.
PACE_SMOOTHING_DAYS = 3

REGULARIZATION = 0.01


def build_learner_features(days: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time ``features`` and the ``dropped`` label for each learner active before ``as_of``."""
    days_ago = datediff(lit(as_of), "day")
    learner_stats = days.groupBy("user_id").agg(
        F.min(when(days_ago > 0, days_ago)).alias("idle_days"),
        F.max(days_ago).alias("known_days"),
        count_if(days_ago > 0).alias("study_days"),
        (count_if(days_ago.between(1 - HORIZON_DAYS, 0)) == 0).alias("dropped"),
    )
    idle_days = col("idle_days")
    pace = col("study_days") / (col("known_days") - idle_days + 1 + PACE_SMOOTHING_DAYS)
    # Inactivity is a stronger signal for frequent learners: the interaction term estimates missed study days.
    features = array(log(pace), (idle_days - 1) * pace)
    return learner_stats.where(all_not_null("idle_days")).select(
        "user_id", "idle_days", "dropped", features.alias("features")
    )


def dropout_risks(days: DataFrame, cutoff: date = MODEL_CUTOFF) -> DataFrame:
    """Return each learner's predicted dropout ``risk`` as of ``cutoff``, with the actual outcome.

    Learners with identical features and labels are grouped into one weighted example, which keeps the training set
    small regardless of learner count. If the history is too short to contain both classes, every learner gets the
    Laplace-smoothed historical dropout rate.
    """
    days = materialize(days)
    training_data = build_learner_features(
        days.where(col("day") < cutoff), cutoff - timedelta(HORIZON_DAYS)
    )
    examples, counts = materialize_with_metrics(
        training_data.groupBy(
            "features", col("dropped").cast("double").alias("label")
        ).count(),
        learners=sum_or_zero("count"),
        dropouts=sum_or_zero(col("count") * col("label")),
    )
    if 0 < counts["dropouts"] < counts["learners"]:
        estimator = LogisticRegression(
            weightCol="count", regParam=REGULARIZATION, tol=1e-4
        )
        model = estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        terms = (
            col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients.toArray())
        )
        risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        risk = lit((counts["dropouts"] + 1) / (counts["learners"] + 2))
    return build_learner_features(days, cutoff).select(
        "user_id", "idle_days", "dropped", risk.alias("risk")
    )


def learner_dropout_model(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each learner's risk of not studying in the week starting at the cutoff."""
    return dropout_risks(get_study_days(ParquetSource(spark, data_dir)), cutoff)
