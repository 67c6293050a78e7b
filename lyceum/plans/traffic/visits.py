"""Sessionize each device's events into visits, which end after 30 minutes of inactivity.

Each batch is first pre-aggregated into partial visits (``pieces``): a device's events within one fixed 30-minute
bucket, which cannot contain a session gap. A live run merges them with Spark's session window and appends each visit
once it has ended. A catch-up run merges them with nearby stored visits, which a late event may extend or bridge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    exists,
    isnull,
    lit,
    posexplode,
    session_window,
    struct,
    when,
)

from lyceum.functions.numbers import floor_div, parse_quantity, sum_or_zero
from lyceum.functions.times import MILLIS, MINUTE, epoch_to_timestamp
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import union_all
from lyceum.sources.behaviour_log import validate_log_lines
from lyceum.sources.tables import KeyedTable, PlainTable
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import accept_timestamped_rows, append_closed_windows

SESSION_GAP_MS = 30 * MINUTE * MILLIS
COUNT_COLUMNS = ("line_count", "page_views", "errors", "watch_sec")
PARTIAL_VISIT_SCHEMA = "mid string, " + ", ".join(
    f"{name} bigint" for name in ("start_ts", "end_ts", *COUNT_COLUMNS)
)


def build_partial_visits(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per device and 30-minute bucket, with the same schema as a visit."""
    partial_visits = events.groupBy(
        "mid", floor_div("ts", SESSION_GAP_MS).alias("slot")
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("line_count"),
        count("page").alias("page_views"),
        count("err").alias("errors"),
        sum_or_zero(parse_quantity("appVideo.play_sec")).alias("watch_sec"),
    )
    return partial_visits.drop("slot")


def merge_pieces(pieces: DataFrame) -> DataFrame:
    """Merge each device's partial or full visits that overlap or are less than the session gap apart."""
    device_window = Window.partitionBy("mid").orderBy("start_ts")
    gap = col("start_ts") - F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "opens", when(gap.isNull() | (gap >= SESSION_GAP_MS), col("start_ts"))
        )
        .withColumn("visit", F.max("opens").over(device_window))
        .groupBy("mid", "visit")
        .agg(*_visit_aggregates())
        .drop("visit")
    )


def find_affected_visits(visits: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the visits less than the session gap from a partial visit of the same device. Only these can change."""

    def is_within_gap(partial_visit: Column) -> Column:
        return (partial_visit.start_ts - col("end_ts") < SESSION_GAP_MS) & (
            col("start_ts") - partial_visit.end_ts < SESSION_GAP_MS
        )

    by_device = pieces.groupBy("mid").agg(
        collect_list(struct("start_ts", "end_ts")).alias("pieces")
    )
    return (
        lookup(visits, by_device, "mid", missing="drop")
        .where(exists("pieces", is_within_gap))
        .drop("pieces")
    )


def publish_visits(job: Job) -> PlainTable | KeyedTable:
    """Incrementally update the visits table from the behaviour log."""
    return _append_ended_visits(job) if job.live else _upsert_visits(job)


def visit_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device's visits, including those still open."""
    return publish_visits(Job.one_off(spark, "visits", data_dir)).read()


def _upsert_visits(job: Job) -> KeyedTable:
    table = KeyedTable(job.warehouse.dws / "visits", ["mid", "start_ts"])

    def upsert_batch(batch: Batch) -> None:
        partial_visits = _partial_visits_from_batch(batch)
        if not table.exists(batch.number):
            batch.write(table.upsert, merge_pieces(partial_visits))
            return
        time_filter = _overlaps_time_range(batch.keep(partial_visits))
        existing = batch.keep(
            find_affected_visits(
                table.recall(partial_visits.select("mid"), batch.number, time_filter),
                partial_visits,
            )
        )
        merged = batch.keep(merge_pieces(union_all(partial_visits, existing)))
        deleted_keys = existing.select(*table.keys).join(
            merged, table.keys, "left_anti"
        )
        changed = merged.join(existing, merged.columns, "left_anti")
        batch.write(
            table.upsert, union_all(changed, deleted_keys), deleted=isnull("end_ts")
        )

    job.each_batch(job.source.stream("ods_log"), upsert_batch)
    return table


def _overlaps_time_range(pieces: DataFrame) -> Column:
    """Build a predicate for visits within the session gap of the time range of ``pieces``, to enable file skipping."""
    lower_bound, upper_bound = pieces.agg(
        F.min("start_ts") - SESSION_GAP_MS, F.max("end_ts") + SESSION_GAP_MS
    ).first()
    # A visit's end_ts never decreases, and it is null in a tombstone row.
    return (col("start_ts") < lit(upper_bound)) & (
        (col("end_ts") > lit(lower_bound)) | isnull("end_ts")
    )


def _append_ended_visits(job: Job) -> PlainTable:
    table = PlainTable(job.warehouse.dws / "visits")
    staging_table = PlainTable(job.state / "pieces")
    job.each_batch(
        job.source.stream("ods_log"),
        lambda batch: batch.write(
            staging_table.append, _partial_visits_from_batch(batch)
        ),
    )

    # Explode each partial visit into a start and an end event; only the end event carries the counts.
    endpoints = staging_table.stream(PARTIAL_VISIT_SCHEMA).select(
        "*", posexplode(array("start_ts", "end_ts")).alias("weight", "ts")
    )
    counts = {name: endpoints[name] * endpoints.weight for name in COUNT_COLUMNS}
    endpoints = endpoints.withColumns(
        {"event_time": epoch_to_timestamp("ts", MILLIS), **counts}
    ).withWatermark("event_time", job.lateness)
    # Subtract 1 ms because Spark extends a session for an event exactly at the end of the gap.
    session = session_window("event_time", f"{SESSION_GAP_MS - 1} milliseconds").alias(
        "session"
    )
    closed_visits = (
        endpoints.groupBy("mid", session).agg(*_visit_aggregates()).drop("session")
    )
    append_closed_windows(job, closed_visits, table)
    return table


def _partial_visits_from_batch(batch: Batch) -> DataFrame:
    events = validate_log_lines(
        batch.rows, "page", "err", "appVideo.play_sec"
    ).withColumn("event_time", epoch_to_timestamp("ts", MILLIS))
    return build_partial_visits(accept_timestamped_rows(batch, events, raw_lines=True))


def _visit_aggregates() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *sums]
