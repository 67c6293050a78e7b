"""Determine each device's first-visit date.

Clients report new visitors in ``is_new``, but returning devices set it again after a reinstall. Only the first flag to
arrive is trusted: '1' sets the first-visit date to the event date, and '0' sets it to the day before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, min_by, struct, when

from lyceum.operators.lookup import lookup
from lyceum.operators.ordered import RunningMax
from lyceum.operators.rows import complete, union_all
from lyceum.sources.behaviour_log import parse_log_events, validate_log_lines
from lyceum.sources.tables import KeyedTable, PlainTable
from lyceum.streaming.history import with_history
from lyceum.streaming.job import Batch, Job

NEW_FLAG = "1"
RETURNING_FLAG = "0"


def implied_first_visit() -> Column:
    """Return a struct of a line's ``seq`` and the ``first_day`` its flag implies; null for a missing or invalid flag."""
    flag = col("is_new")
    event_date = col("event_date")
    first_day = when(flag == NEW_FLAG, event_date).otherwise(date_sub(event_date, 1))
    return when(
        flag.isin(NEW_FLAG, RETURNING_FLAG), struct("seq", first_day.alias("first_day"))
    )


def parse_flagged_events(lines: DataFrame, *wanted: str) -> DataFrame:
    """Parse valid log lines, exposing the client-reported flag as ``is_new``."""
    return parse_log_events(lines, "common.is_new", *wanted).withColumn(
        "is_new", col("common.is_new")
    )


def accept_flagged_events(
    batch: Batch, dated: bool = True, **extra_columns: Column
) -> DataFrame:
    """Quarantine a batch's invalid lines and return ``seq``, device ID, date and reported flag for the valid ones.

    Any ``extra_columns`` derived from the line are included. They may be large, so passing any persists rows to disk.
    """
    validated = validate_log_lines(
        batch.rows, "common.is_new", dated=dated
    ).withColumns(extra_columns)
    flags = validated.select(
        *batch.rows.columns,
        "reason",
        "mid",
        "event_date",
        "common.is_new",
        *extra_columns,
    )
    persisted = batch.keep_parsed(flags, on_disk=bool(extra_columns))
    return batch.accept(persisted).select(
        "seq", "mid", "event_date", "is_new", *extra_columns
    )


def aggregate_device_days(
    events: DataFrame, *keys: str, **metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` by device, day and any additional ``keys``, adding the device's ``first_day`` to each row.

    ``new_on`` equals ``first_day`` if the device really was new, and is null otherwise.
    Lines are pre-aggregated by day before the per-device window, so high-volume devices do not cause skew.
    """
    device_days = events.groupBy("mid", "event_date", *keys).agg(
        F.min(implied_first_visit().seq).alias("claim_seq"),
        min_by(implied_first_visit().first_day, implied_first_visit().seq).alias(
            "first_day"
        ),
        *(value.alias(name) for name, value in metrics.items()),
    )
    device_days = device_days.withColumn(
        "new_on", when(col("first_day") == col("event_date"), col("event_date"))
    )
    first_values = {
        name: min_by(name, "claim_seq").over(Window.partitionBy("mid"))
        for name in ("first_day", "new_on")
    }
    return device_days.withColumns(first_values).drop("claim_seq")


def summarize_devices(events: DataFrame) -> DataFrame:
    """Return each device's first and last day, line count and number of incorrect new-visitor flags."""
    device_days = aggregate_device_days(
        events, lines=count("*"), new_claims=count_if(col("is_new") == NEW_FLAG)
    )
    false_new_count = when(
        col("event_date") != col("first_day"), col("new_claims")
    ).otherwise(0)
    return device_days.groupBy("mid").agg(
        F.min("first_day").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.sum("lines").alias("line_count"),
        F.sum(false_new_count).alias("false_new_count"),
    )


def get_device_table(job: Job) -> KeyedTable:
    """Return the table that :func:`rebuild_devices` writes."""
    return KeyedTable(job.warehouse.backfill.dim / "devices", ["mid"])


def rebuild_devices(job: Job) -> KeyedTable:
    """Rebuild every device's first day from the full log. A new traffic job bootstraps its state from this table."""
    return get_device_table(job).replace(
        summarize_devices(parse_flagged_events(job.source.table("ods_log")))
    )


def find_false_new_flags(events: DataFrame, batch: Batch) -> DataFrame:
    """Return the ``seq`` of lines flagged new on any day but their device's first, which is stored across batches."""
    state_table = KeyedTable(batch.job.state / "first_days", ["mid"])
    new_devices = (
        events.groupBy("mid")
        .agg(
            min_by(implied_first_visit().first_day, implied_first_visit().seq).alias(
                "first_day"
            )
        )
        .transform(complete)
    )
    known_devices = state_table.recall(new_devices.select("mid"), batch.number)
    if known_devices is not None:
        new_devices = new_devices.join(batch.keep(known_devices), "mid", "left_anti")
    elif get_device_table(batch.job).exists():
        backfilled = (
            get_device_table(batch.job)
            .read()
            .select("mid", "first_day")
            .transform(complete)
        )
        new_devices = union_all(
            backfilled, new_devices.join(backfilled, "mid", "left_anti")
        )
    new_devices = batch.keep(new_devices)
    batch.write(state_table.upsert, new_devices)
    flagged_new = lookup(
        events.where(col("is_new") == NEW_FLAG),
        union_all(new_devices, known_devices),
        "mid",
        missing="drop",
    )
    return flagged_new.where(col("event_date") != col("first_day")).select("seq")


def correct_flags_legacy(events: DataFrame, batch: Batch | None = None) -> DataFrame:
    """Reset ``is_new`` unless the previous flag implied this event date, so a device's first flag is never left set."""
    with_previous = with_history(
        events, ["mid"], batch, claim_before=RunningMax(implied_first_visit())
    )
    should_reset = (col("is_new") == NEW_FLAG) & ~col(
        "claim_before.first_day"
    ).eqNullSafe(col("event_date"))
    return with_previous.withColumn(
        "is_new", when(should_reset, RETURNING_FLAG).otherwise(col("is_new"))
    ).drop("claim_before")


def publish_legacy_flags(job: Job) -> PlainTable:
    """Append each line's reported flag and its legacy-corrected value, for migration reconciliation."""
    table = PlainTable(job.warehouse.legacy.dwd / "visitor_flags")

    def process_batch(batch: Batch) -> None:
        flags = accept_flagged_events(batch).select(
            "seq", "mid", col("is_new").alias("is_new_sent"), "is_new", "event_date"
        )
        batch.write(table.append, correct_flags_legacy(flags, batch).drop("event_date"))

    job.each_batch(job.source.stream("ods_log"), process_batch)
    return table


def device_first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first-visit date, derived from the behaviour log."""
    return rebuild_devices(Job.one_off(spark, "devices", data_dir)).read()


def new_visitor_flag_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's new-visitor flag under the legacy rules."""
    return publish_legacy_flags(
        Job.one_off(spark, "legacy_visitor_flags", data_dir)
    ).read()
