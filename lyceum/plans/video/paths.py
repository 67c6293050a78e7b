"""PageRank centrality of videos in the graph of learners' video-to-video transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_subtract, when

from lyceum.functions.numbers import sum_or_zero
from lyceum.functions.times import MILLIS, MINUTE
from lyceum.operators.graph import page_rank
from lyceum.operators.ordered import Previous, with_running_measures
from lyceum.operators.rows import complete, all_not_null, union_all
from lyceum.session import materialize
from lyceum.sources.inputs import read_table

MAX_TRANSITION_GAP_MS = 30 * MINUTE * MILLIS

# Probability that the PageRank random walk follows an edge instead of teleporting to a random video.
DAMPING_FACTOR = 0.85


def count_video_transitions(reports: DataFrame) -> DataFrame:
    """Count transitions from video ``source`` to video ``target`` as the edge ``weight``.

    Reports that do not follow a report of another video within ``MAX_TRANSITION_GAP_MS`` have a null ``source``.
    """
    valid_reports = reports.select("uid", "video_id", "ts", "seq").transform(complete)
    with_previous = with_running_measures(
        valid_reports, ["uid"], ["ts", "seq"], before=Previous(struct("video_id", "ts"))
    )
    is_transition = (col("before.video_id") != col("video_id")) & (
        try_subtract("ts", "before.ts") <= MAX_TRANSITION_GAP_MS
    )
    source = when(is_transition, col("before.video_id")).alias("source")
    return with_previous.groupBy(source, col("video_id").alias("target")).agg(
        count("*").alias("weight")
    )


def rank_videos(reports: DataFrame) -> DataFrame:
    """Compute inbound and outbound transition counts and PageRank for every watched video."""
    transitions = materialize(count_video_transitions(reports))
    edges = transitions.where(all_not_null("source"))
    ranks = page_rank(
        transitions.select(col("target").alias("node")).distinct(),
        edges,
        DAMPING_FACTOR,
    )
    inbound = edges.select(col("target").alias("node"), col("weight").alias("moves_in"))
    outbound = edges.select(
        col("source").alias("node"), col("weight").alias("moves_out")
    )
    return (
        union_all(ranks, inbound, outbound)
        .groupBy(col("node").alias("video_id"))
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("moves_in", "moves_out")),
            F.sum("rank").alias("centrality"),
        )
    )


def video_path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's centrality in learners' viewing paths."""
    return rank_videos(read_table(spark, data_dir, "video_feed"))
