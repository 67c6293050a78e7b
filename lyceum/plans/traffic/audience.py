"""Audience metrics: traffic by channel and cohort retention of first-time devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnotnull, isnull

from lyceum.functions.numbers import parse_quantity, sum_or_zero
from lyceum.plans.traffic.first_visits import (
    aggregate_device_days,
    parse_flagged_events,
)
from lyceum.sources.inputs import read_table


def compute_channel_traffic(lines: DataFrame) -> DataFrame:
    """Aggregate page views, visitors, new visitors, entries and time on page per day and channel."""
    is_page_view = isnotnull("page")
    device_days = aggregate_device_days(
        parse_flagged_events(
            lines, "common.channel", "page.last_page_id", "page.during_time"
        ),
        "common.channel",
        page_views=count_if(is_page_view),
        entries=count_if(is_page_view & isnull("page.last_page_id")),
        stay_ms=sum_or_zero(parse_quantity("page.during_time")),
    )
    return (
        device_days.where(col("page_views") > 0)
        .groupBy("event_date", "channel")
        .agg(
            F.sum("page_views").alias("page_views"),
            count("*").alias("visitors"),
            count_if(col("event_date") == col("new_on")).alias("new_visitors"),
            F.sum("entries").alias("entries"),
            F.sum("stay_ms").alias("stay_ms"),
        )
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute the retained count and retention rate by day offset for each daily cohort of new devices."""
    day_offset = datediff("event_date", "new_on")
    retained_counts = (
        aggregate_device_days(parse_flagged_events(lines))
        .where(day_offset >= 0)
        .groupBy(col("new_on").alias("cohort_date"), day_offset.alias("day_offset"))
        .agg(count("*").alias("retained"))
    )
    # Every member is active on day 0, so the maximum retained count equals the cohort size.
    with_cohort_size = retained_counts.withColumn(
        "cohort_size", F.max("retained").over(Window.partitionBy("cohort_date"))
    )
    retention_rate = (col("retained") / col("cohort_size")).alias("retention")
    return with_cohort_size.select(
        "cohort_date", "day_offset", "cohort_size", "retained", retention_rate
    )


def traffic_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic by channel."""
    return compute_channel_traffic(read_table(spark, data_dir, "ods_log"))


def new_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cohort retention of first-time devices."""
    return compute_cohort_retention(read_table(spark, data_dir, "ods_log"))
