"""K-means segmentation of learners by active days, distinct videos and watch time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
)

from lyceum.functions.numbers import parse_quantity
from lyceum.functions.times import MILLIS, epoch_to_utc_date
from lyceum.operators.rows import complete
from lyceum.session import run_concurrently, materialize_with_metrics
from lyceum.sources.inputs import read_table

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("active_days", "videos", "watch_sec")

# K-means can converge to a poor local optimum, so fit with this many seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 500


def build_viewing_features(reports: DataFrame) -> DataFrame:
    """Compute active days, distinct videos and watch time per learner."""
    valid_reports = reports.select(
        "uid",
        "video_id",
        epoch_to_utc_date("ts", MILLIS).alias("day"),
        parse_quantity("play_sec").alias("seconds"),
    ).transform(complete)
    daily_watch_time = valid_reports.groupBy("uid", "video_id", "day").agg(
        F.sum("seconds").alias("seconds")
    )
    return daily_watch_time.groupBy("uid").agg(
        count_distinct("day").alias("active_days"),
        count_distinct("video_id").alias("videos"),
        F.sum("seconds").alias("watch_sec"),
    )


def segment_learners(
    features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add ``segment`` by running k-means on the standardized log features; segment 0 holds the least active viewers."""
    features, stats = materialize_with_metrics(
        features,
        learners=count("*"),
        means=array(*(avg(log1p(name)) for name in FEATURE_COLUMNS)),
        deviations=array(*(stddev_pop(log1p(name)) for name in FEATURE_COLUMNS)),
    )
    if not stats["learners"]:
        return features.withColumn("segment", lit(0))
    scaled_columns = [
        (log1p(name) - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for name, mean, stddev in zip(
            FEATURE_COLUMNS, stats["means"], stats["deviations"]
        )
    ]
    training_data = features.withColumn(
        "features", array_to_vector(array(*scaled_columns))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, seed=seed, tol=0.01, maxIter=MAX_ITERATIONS, solver="row"
        ).fit(training_data)

    model = min(
        run_concurrently(features.sparkSession, fit_kmeans, range(NUM_INITIALIZATIONS)),
        key=lambda m: m.summary.trainingCost,
    )
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the segments were still moving after {MAX_ITERATIONS} iterations"
        )
    sort_keys = [
        (centroid.sum(), cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    segment_by_cluster = lit(
        [sorted(sort_keys).index(sort_key) for sort_key in sort_keys]
    )
    return model.transform(training_data).select(
        *features.columns, segment_by_cluster[col("prediction")].alias("segment")
    )


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's viewing features and segment."""
    return segment_learners(
        build_viewing_features(read_table(spark, data_dir, "video_feed"))
    )
