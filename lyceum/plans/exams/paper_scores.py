"""Daily exam counts per paper, bucketed into three score bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from lyceum.functions.numbers import one_if, parse_decimal
from lyceum.functions.times import SECONDS, epoch_to_timestamp
from lyceum.operators.rows import screen
from lyceum.sources.tables import DailyTable
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import (
    WindowedAggregation,
    accept_timestamped_rows,
    read_published_metrics,
    publish_windows,
)

TABLE = "dws_exam_paper_score_window"

# Inclusive lower bounds of the middle and top bands, and the band names in ascending score order.
GOOD_SCORE = 75
TOP_SCORE = 95
BANDS = ("cheer_up", "better_up", "super_up")

DAILY_BANDS = WindowedAggregation(
    "paper_id string, cheer_up bigint, better_up bigint, super_up bigint",
    measures=dict.fromkeys(BANDS, F.sum),
)


def banding_score() -> Column:
    """Parse ``score`` as a 32-bit float, the precision used to assign bands, so 94.9999999 rounds to 95."""
    return parse_decimal("score", "float")


def validate_scores(exams: DataFrame) -> DataFrame:
    """Add ``event_time``, and a rejection reason for exams without a valid paper, timestamp or score."""
    return screen(
        exams.withColumn("event_time", epoch_to_timestamp("ts", SECONDS)),
        no_paper=isnull("paper_id"),
        bad_ts=isnull("event_time"),
        bad_score=isnull(banding_score()),
    )


def with_score_bands(exams: DataFrame) -> DataFrame:
    """Keep exams with a non-negative score and one-hot encode their score band."""
    score = col("points")
    band_index = one_if(score >= GOOD_SCORE) + one_if(score >= TOP_SCORE)
    scored_exams = exams.withColumn("points", banding_score()).where(score >= 0)
    return scored_exams.withColumns(
        {name: one_if(band_index == index) for index, name in enumerate(BANDS)}
    ).drop("points")


def publish_paper_scores(job: Job) -> DailyTable:
    """Publish daily score band counts from the exam-paper feed. Retakes and resent exams are not deduplicated."""

    def prepare_batch(batch: Batch) -> DataFrame:
        return with_score_bands(
            accept_timestamped_rows(batch, validate_scores(batch.rows))
        )

    table = DailyTable(job.warehouse.dws / TABLE)
    exams = job.source.stream("exam_paper_feed")
    return publish_windows(
        job, exams, prepare_batch, DAILY_BANDS, lambda totals: totals, table
    )


def paper_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score band counts per paper and UTC day."""
    return read_published_metrics(
        publish_paper_scores(Job.one_off(spark, "paper_scores", data_dir))
    )
