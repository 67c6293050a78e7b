"""Item-based collaborative filtering: related courses and per-learner recommendations from audience overlap."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from lyceum.functions.numbers import parse_quantity
from lyceum.functions.times import MILLIS, epoch_seconds
from lyceum.operators.lookup import lookup
from lyceum.operators.overlap import distinct_baskets, item_overlaps
from lyceum.operators.rows import complete, top_n_per_key
from lyceum.plans.dimensions.catalog import reports_by_course
from lyceum.plans.learners import MODEL_CUTOFF
from lyceum.plans.video.plays import PLAY_THRESHOLD_SEC
from lyceum.session import materialize
from lyceum.sources.inputs import ParquetSource

TOP_N_COURSES = 5


def build_course_baskets(reports: DataFrame) -> DataFrame:
    """Collect the watched courses of each ``uid`` into a ``basket``, whose size is bounded by the catalogue."""
    user_courses = reports.select("uid", "course_id").transform(complete).distinct()
    return user_courses.groupBy("uid").agg(
        sort_array(collect_list("course_id")).alias("basket")
    )


def find_similar_courses(reports: DataFrame, count: int = TOP_N_COURSES) -> DataFrame:
    """Return the top ``count`` related courses for each course, ranked by Jaccard similarity of their audiences."""
    plays = reports.where(parse_quantity("play_sec") > PLAY_THRESHOLD_SEC)
    shared_learners = col("shared")
    pairs = (
        item_overlaps(distinct_baskets(build_course_baskets(plays)))
        .where(col("item") != col("other"))
        .withColumn(
            "similarity",
            shared_learners
            / (col("item_owners") + col("other_owners") - shared_learners),
        )
    )
    return top_n_per_key(
        pairs, ["item"], [desc("similarity"), desc("shared"), "other"], count
    ).select(
        col("item").alias("course_id"),
        col("other").alias("related_course_id"),
        "place",
        shared_learners.alias("shared_learners"),
        "similarity",
    )


def recommend(
    reports: DataFrame, cutoff: date = MODEL_CUTOFF, count: int = TOP_N_COURSES
) -> DataFrame:
    """Recommend to each learner the unwatched courses most similar to those they watched before ``cutoff``.

    A course's score is the sum of its cosine similarities to the learner's courses. If too few score above zero, the
    most popular courses pad the list with a score of 0. Scores are computed once per distinct basket.
    """
    learner_baskets = materialize(
        build_course_baskets(reports.where(col("ts") < epoch_seconds(cutoff) * MILLIS))
    )
    baskets = distinct_baskets(learner_baskets)
    overlaps = item_overlaps(baskets)
    # An unpartitioned window is safe here: there is only one row per course.
    popularity_rank = (
        row_number().over(Window.orderBy(desc("other_owners"), "other")) - 1
    )
    course_ranks = materialize(
        overlaps.where(col("item") == col("other")).select(
            "other", popularity_rank.alias("chart")
        )
    )

    basket_id = unhex(sha2(to_json("basket"), 256)).alias("basket_id")
    item_vectors = lookup(
        baskets.select(basket_id, explode("basket").alias("item")),
        _build_similarity_vectors(overlaps, course_ranks),
        "item",
    )
    scores = item_vectors.groupBy("basket_id").agg(
        vector_to_array(Summarizer.sum(col("vector"))).alias("scores")
    )
    top_entries = scores.select(
        "basket_id",
        posexplode(_top_scores(col("scores"), count)).alias("ahead", "entry"),
    )
    top_courses = lookup(
        top_entries.select("basket_id", "ahead", "entry.*"), course_ranks, "chart"
    )
    return lookup(
        learner_baskets.select("uid", basket_id),
        top_courses,
        "basket_id",
        missing="drop",
    ).select(
        "uid",
        (col("ahead") + 1).alias("place"),
        col("other").alias("course_id"),
        "score",
    )


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five courses with the highest audience overlap for each course."""
    return find_similar_courses(reports_by_course(ParquetSource(spark, data_dir)))


def course_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend five unwatched courses to each learner."""
    return recommend(reports_by_course(ParquetSource(spark, data_dir)), cutoff)


def _build_similarity_vectors(
    overlaps: DataFrame, course_ranks: DataFrame
) -> DataFrame:
    """Build one ``vector`` per ``item`` of its cosine similarities to all courses, indexed by popularity rank.

    The item's own entry is a negative sentinel large enough to keep any sum negative, which masks watched courses.
    """
    num_courses = course_ranks.count()
    cosine = col("shared") / (sqrt("item_owners") * sqrt("other_owners"))
    value = (
        when(col("item") == col("other"), -float(num_courses))
        .otherwise(cosine)
        .alias("value")
    )
    similarities = lookup(overlaps, course_ranks, "other").select(
        "item", "chart", value
    )
    all_pairs = course_ranks.select(
        "other", explode(sequence(lit(0), lit(num_courses - 1)))
    ).toDF("item", "chart")
    entries = sort_array(
        collect_list(struct("chart", coalesce("value", lit(0.0)).alias("value")))
    )
    dense_similarities = all_pairs.join(similarities, ["item", "chart"], "left")
    return materialize(
        dense_similarities.groupBy("item").agg(
            array_to_vector(entries["value"]).alias("vector")
        )
    )


def _top_scores(scores: Column, count: int) -> Column:
    """Return the index (``chart``) and ``score`` of the top non-negative entries, breaking ties by lowest index."""

    def to_entry(score: Column, index: Column) -> Column:
        return struct(
            (-F.round(score, 9)).alias("order"),
            index.alias("chart"),
            F.round(score, 9).alias("score"),
        )

    return F.slice(
        sort_array(
            F.filter(transform(scores, to_entry), lambda entry: entry.score >= 0)
        ),
        1,
        count,
    )
