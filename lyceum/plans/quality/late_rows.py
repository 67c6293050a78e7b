"""Rows that arrive out of order: what a summary without any allowed lateness would lose, and by how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    struct,
    try_subtract,
    unix_seconds,
    when,
)

from lyceum.functions.times import MILLIS, SECONDS, epoch_to_utc_date
from lyceum.operators.lookup import lookup
from lyceum.operators.ordered import RunningMax, with_running_measures
from lyceum.operators.percentile import exact_percentile
from lyceum.operators.rows import all_not_null, repartition_if_needed, union_all
from lyceum.session import run_concurrently, materialize
from lyceum.sources.change_log import parse_changes
from lyceum.sources.inputs import read_table
from lyceum.sources.tables import PlainTable
from lyceum.streaming.job import Job

FEED_TIME_UNITS = {"exam_paper_feed": SECONDS, "video_feed": MILLIS}

# How far the change log is expected to run out of order.
ALLOWED_LATENESS_SEC = 3


def with_lateness(feed: DataFrame, unit: int) -> DataFrame:
    """The dated rows of a feed with ``closed_by_seq``, the first arrival from any later day, and ``is_late``."""
    dated = feed.withColumn("event_date", epoch_to_utc_date("ts", unit)).where(
        all_not_null("event_date")
    )
    days = dated.groupBy("event_date").agg(F.min("seq").alias("opened_by"))
    # This window spans one row per calendar day, not the feed.
    later_days = Window.orderBy(desc("event_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closings = materialize(
        days.select(
            "event_date", F.min("opened_by").over(later_days).alias("closed_by_seq")
        )
    )
    is_late = coalesce(col("closed_by_seq") < col("seq"), lit(False))
    return lookup(dated, closings, "event_date").withColumn("is_late", is_late)


def late_rows(feed: DataFrame, unit: int) -> DataFrame:
    """The late rows of a feed, whole, with how far they were behind the newest row that had arrived before them."""
    marked = with_lateness(feed, unit)
    whole = when(col("is_late"), struct(*feed.columns, "event_date", "closed_by_seq"))
    timed = with_running_measures(
        marked.select("seq", "ts", whole.alias("late")),
        [],
        ["seq"],
        newest=RunningMax(col("ts")),
    )
    behind_ms = (col("newest") - col("ts")) * (MILLIS // unit)
    return timed.where(all_not_null("late")).select(
        "late.*", behind_ms.alias("behind_ms")
    )


def collect_late_rows(job: Job) -> dict[str, PlainTable]:
    """Write each fact feed's late rows to a side table, from which they can be replayed."""

    def collect(feed: str) -> PlainTable:
        rows = late_rows(job.source.table(feed), FEED_TIME_UNITS[feed])
        return PlainTable(job.warehouse.quarantine / f"late_{feed}").replace(rows)

    return dict(
        zip(FEED_TIME_UNITS, run_concurrently(job.spark, collect, FEED_TIME_UNITS))
    )


def build_latency_report(lines: DataFrame) -> DataFrame:
    """Per source table and day: lines behind the allowance, the worst lag, and the 99th percentile of delay.

    Lag is measured against the newest change that arrived earlier, delay against the line's own arrival.
    """
    changes = parse_changes(repartition_if_needed(lines), images=[]).select(
        "seq",
        "ts",
        struct(
            col("table").alias("source_table"),
            epoch_to_utc_date("ts", SECONDS).alias("event_date"),
        ).alias("group"),
        try_subtract(unix_seconds("arrived_at"), "ts").alias("p99_delay_sec"),
    )
    dated = materialize(changes.where(isnotnull("group.event_date")))
    timed = with_running_measures(dated, [], ["seq"], newest=RunningMax(col("ts")))
    lag = greatest(col("newest") - col("ts"), lit(0))
    delays = timed.groupBy("group", "p99_delay_sec").agg(
        count("*").alias("observations"),
        count_if(lag > ALLOWED_LATENESS_SEC).alias("behind"),
        F.max(lag).alias("lag"),
    )
    delays = materialize(delays)
    counts = delays.groupBy("group").agg(
        F.sum("observations").alias("line_count"),
        F.sum("behind").alias("behind_count"),
        F.max("lag").alias("max_lag_sec"),
    )
    report = counts.join(
        exact_percentile(delays, "group", "p99_delay_sec", 99), "group"
    )
    return report.select("group.*", *report.columns[1:])


def late_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exams and player reports that arrived after their day had closed."""
    tables = collect_late_rows(Job.one_off(spark, "late_rows", data_dir))
    columns = ("seq", "event_date", "closed_by_seq", "behind_ms")
    return union_all(
        *(
            table.read().select(lit(feed).alias("feed"), *columns)
            for feed, table in tables.items()
        )
    )


def change_log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the change log runs out of order and how long it takes to arrive."""
    return build_latency_report(read_table(spark, data_dir, "ods_db"))
