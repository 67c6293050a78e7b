"""Client error metrics: daily health per app version, and alerts when one error affects many devices at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    struct,
    when,
)

from lyceum.functions.numbers import parse_quantity
from lyceum.functions.times import MILLIS, MINUTE, epoch_to_timestamp
from lyceum.operators.lookup import lookup
from lyceum.operators.percentile import exact_percentile
from lyceum.operators.rows import complete, all_not_null, top_n_per_key
from lyceum.session import materialize
from lyceum.sources.behaviour_log import parse_log_events, validate_log_lines
from lyceum.sources.inputs import read_table
from lyceum.sources.tables import DailyTable
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import (
    WindowedAggregation,
    accept_timestamped_rows,
    publish_windows,
    read_published_metrics,
)

# An error code triggers an alert when it affects at least this many devices and this share of active devices.
BURST_MIN_DEVICES = 2
BURST_MIN_SHARE = 0.25

DEVICE_ERROR_WINDOWS = WindowedAggregation(
    "mid string, error_code string, ts bigint",
    measures={"ts": F.min},
    length=10 * MINUTE,
)


def compute_version_health(lines: DataFrame) -> DataFrame:
    """Compute starts, errors, affected devices, the top error code and p95 loading time per day and app version."""
    events = parse_log_events(
        lines, "common.app_version", "start.loading_time", "err.code"
    )
    partial_counts = events.groupBy(
        struct("event_date", "common.app_version").alias("release"),
        when(isnotnull("err"), col("mid")).alias("failing_mid"),
        col("err.code").alias("top_error_code"),
        parse_quantity("start.loading_time").alias("p95_loading_ms"),
    ).agg(
        count("*").alias("observations"),
        count("start").alias("starts"),
        count("err").alias("errors"),
    )
    partial_counts = materialize(partial_counts)
    release_counts = partial_counts.groupBy("release").agg(
        F.sum("observations").alias("line_count"),
        F.sum("starts").alias("starts"),
        F.sum("errors").alias("errors"),
        (F.sum("errors") / F.sum("observations")).alias("error_rate"),
        count_distinct("failing_mid").alias("error_devices"),
    )
    code_counts = (
        partial_counts.groupBy("release", "top_error_code")
        .agg(F.sum("errors").alias("hits"))
        .transform(complete)
    )
    top_errors = top_n_per_key(
        code_counts, ["release"], [desc("hits"), "top_error_code"], 1
    ).drop("hits", "place")
    p95_loading = exact_percentile(partial_counts, "release", "p95_loading_ms", 95)
    report = release_counts.join(top_errors, "release", "left").join(
        p95_loading, "release", "left"
    )
    return report.select("release.*", *report.columns[1:])


def bursts(device_errors: DataFrame) -> DataFrame:
    """Return the windows and error codes that meet both alert thresholds."""
    active_counts = device_errors.groupBy("window").agg(
        count_distinct("mid").alias("active_devices")
    )
    error_counts = (
        device_errors.where(all_not_null("error_code"))
        .groupBy("window", "error_code")
        .agg(count("*").alias("error_devices"), F.min("ts").alias("first_ts"))
        .where(col("error_devices") >= BURST_MIN_DEVICES)
    )
    share = col("error_devices") / col("active_devices")
    return (
        lookup(error_counts, active_counts, "window")
        .where(share >= BURST_MIN_SHARE)
        .select(
            "window",
            "error_code",
            "error_devices",
            "active_devices",
            share.alias("device_share"),
            "first_ts",
        )
    )


def alert_on_error_bursts(job: Job) -> DailyTable:
    """Publish an alert for each ten-minute window in which one error code affects a large share of active devices."""

    def prepare_events(batch: Batch) -> DataFrame:
        events = validate_log_lines(batch.rows, "err.code")
        events = events.withColumns(
            {
                "event_time": epoch_to_timestamp("ts", MILLIS),
                "error_code": col("err.code"),
            }
        )
        return accept_timestamped_rows(batch, events, raw_lines=True)

    table = DailyTable(job.warehouse.dws / "error_bursts")
    return publish_windows(
        job,
        job.source.stream("ods_log"),
        prepare_events,
        DEVICE_ERROR_WINDOWS,
        bursts,
        table,
    )


def app_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health metrics for each app version."""
    return compute_version_health(read_table(spark, data_dir, "ods_log"))


def error_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the error burst job over the behaviour log and return all alerts."""
    return read_published_metrics(
        alert_on_error_bursts(Job.one_off(spark, "error_bursts", data_dir))
    ).drop("edt")
