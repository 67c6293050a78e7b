"""Live dashboard metrics: trending videos and cumulative daily viewers and watch time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
)

from lyceum.functions.numbers import parse_quantity, sum_or_zero
from lyceum.functions.times import (
    DAY,
    HOUR,
    MILLIS,
    MINUTE,
    epoch_to_timestamp,
    epoch_to_utc_date,
)
from lyceum.operators.rows import screen, top_n_per_key, union_all
from lyceum.sources.tables import DailyTable, KeyedTable
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import (
    WindowedAggregation,
    accept_timestamped_rows,
    publish_windows,
    read_published_metrics,
)

TOP_N_VIDEOS = 5
LAST_HOUR = 23

HOURLY_VIEWING = WindowedAggregation(
    "video_id string, mid string, seconds bigint",
    measures={"seconds": F.sum},
    length=HOUR,
    slide=15 * MINUTE,
)


def validate_viewing_reports(reports: DataFrame, *required_cols: str) -> DataFrame:
    """Add ``event_time`` and ``seconds``, and a rejection reason where either or any of ``required_cols`` is null."""
    return screen(
        reports.withColumns(
            {
                "event_time": epoch_to_timestamp("ts", MILLIS),
                "seconds": parse_quantity("play_sec"),
            }
        ),
        **{f"no_{name}": isnull(name) for name in required_cols},
        bad_ts=isnull("event_time"),
        bad_play_sec=isnull("seconds"),
    )


def trending(viewing: DataFrame) -> DataFrame:
    """Return the top videos per window by viewer count, breaking ties by watch time."""
    video_stats = viewing.groupBy("window", "video_id").agg(
        count("*").alias("viewers"), F.sum("seconds").alias("watch_sec")
    )
    top_videos = top_n_per_key(
        video_stats,
        ["window"],
        [desc("viewers"), desc("watch_sec"), "video_id"],
        TOP_N_VIDEOS,
    )
    return top_videos.select("window", "place", "video_id", "viewers", "watch_sec")


def publish_trending_videos(job: Job) -> DailyTable:
    """Publish the top videos over a one-hour window that slides every 15 minutes."""

    def prepare_batch(batch: Batch) -> DataFrame:
        return accept_timestamped_rows(
            batch, validate_viewing_reports(batch.rows, "mid", "video_id")
        )

    table = DailyTable(job.warehouse.dws / "trending_videos")
    return publish_windows(
        job,
        job.source.stream("video_feed"),
        prepare_batch,
        HOURLY_VIEWING,
        trending,
        table,
    )


def track_viewers_today(job: Job) -> KeyedTable:
    """Upsert each day's cumulative viewers and watch time by hour on every batch, with no lateness cutoff.

    A state table holds each device's first-seen hour per day. Each batch adds its watch time and its devices'
    first-seen hours to the published totals, and retracts the first-seen hours that it replaces.
    """
    table = KeyedTable(job.warehouse.dws / "viewers_today", ["event_date", "hour_no"])
    first_seen_table = KeyedTable(job.state / "first_hours", ["event_date", "mid"])

    def get_first_seen_hours(df: DataFrame) -> DataFrame:
        return df.groupBy(*first_seen_table.keys).agg(F.min("hour_no").alias("hour_no"))

    def process_batch(batch: Batch) -> None:
        hour = floor(pmod("ts", lit(DAY * MILLIS)) / (HOUR * MILLIS)).cast("int")
        reports = batch.accept(validate_viewing_reports(batch.rows, "mid"))
        reports = reports.withColumns(
            {"event_date": epoch_to_utc_date("ts", MILLIS), "hour_no": hour}
        )
        viewing = batch.keep(
            reports.groupBy(*table.keys, "mid").agg(
                F.sum("seconds").alias("watch_sec_so_far")
            )
        )
        prior_state = first_seen_table.recall(
            viewing.select(*first_seen_table.keys), batch.number
        )
        first_seen = get_first_seen_hours(union_all(viewing, prior_state))
        retractions = (
            None
            if prior_state is None
            else batch.keep(prior_state).withColumn("viewers_so_far", lit(-1))
        )
        deltas = _add_up(
            union_all(
                first_seen.withColumn("viewers_so_far", lit(1)), retractions, viewing
            )
        )
        deltas = deltas.withColumn(
            "hour_no", explode(sequence("hour_no", lit(LAST_HOUR)))
        )
        batch.write(first_seen_table.upsert, first_seen)
        batch.write(
            table.upsert,
            _add_up(
                union_all(
                    deltas, table.recall(viewing.select("event_date"), batch.number)
                )
            ),
        )

    job.each_batch(job.source.stream("video_feed"), process_batch)
    return table


def trending_videos_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five videos for each one-hour window, sliding every 15 minutes."""
    return read_published_metrics(
        publish_trending_videos(Job.one_off(spark, "trending_videos", data_dir))
    )


def viewers_today_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cumulative viewers and watch time by hour."""
    return track_viewers_today(Job.one_off(spark, "viewers_today", data_dir)).read()


def _add_up(df: DataFrame) -> DataFrame:
    sums = [
        sum_or_zero(name).alias(name) for name in ("viewers_so_far", "watch_sec_so_far")
    ]
    return df.groupBy("event_date", "hour_no").agg(*sums)
