"""Rules for classifying player reports as plays.

A report longer than 20 seconds counts as a play. After a device's first play, a short report also counts if it
follows a short report of a different video, because this indicates that the viewer is browsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from lyceum.functions.numbers import one_if, parse_quantity
from lyceum.operators.ordered import RunningMax, Previous
from lyceum.operators.rows import screen
from lyceum.sources.tables import PlainTable
from lyceum.streaming.history import with_history
from lyceum.streaming.job import Batch, Job

PLAY_THRESHOLD_SEC = 20


def played_seconds() -> Column:
    """Parse ``play_sec`` as a signed integer, as the play rules expect."""
    return parse_quantity("play_sec", signed=True)


def flag_plays(
    reports: DataFrame, batch: Batch | None = None, kept: bool = False
) -> DataFrame:
    """Add a ``play`` flag (1 or 0) to reports with ``seq``, ``mid``, ``video_id`` and numeric ``seconds``.

    Set ``kept`` if ``batch`` has already cached the reports, to avoid caching them again.
    """
    is_long = col("seconds") > PLAY_THRESHOLD_SEC
    report = struct("video_id", is_long.alias("is_long"))
    history_df = with_history(
        reports,
        ["mid"],
        batch,
        kept,
        before=Previous(report),
        has_played=RunningMax(is_long),
    )
    is_browsing = (
        col("has_played")
        & ~col("before.is_long")
        & (col("before.video_id") != col("video_id"))
    )
    return history_df.withColumn("play", one_if(is_long | is_browsing)).drop(
        "before", "has_played"
    )


def publish_play_marks(job: Job) -> PlainTable:
    """Append every valid report with its play flag to a feed for downstream jobs."""
    table = PlainTable(job.warehouse.dwd / "play_marks")

    def process_batch(batch: Batch) -> None:
        validated = screen(
            batch.rows.withColumn("seconds", played_seconds()),
            no_mid=isnull("mid"),
            no_video=isnull("video_id"),
            bad_play_sec=isnull("seconds"),
        )
        flagged = flag_plays(
            batch.accept(validated).select("seq", "mid", "video_id", "seconds"), batch
        )
        batch.write(table.append, flagged.withColumnRenamed("seconds", "play_sec"))

    job.each_batch(job.source.stream("video_feed"), process_batch)
    return table


def video_play_marks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid player report with its play flag."""
    return publish_play_marks(Job.one_off(spark, "play_marks", data_dir)).read()
