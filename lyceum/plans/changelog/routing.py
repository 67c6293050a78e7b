"""Route each database change to the feed named by its routing rule, keeping only the configured fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    map_filter,
    replace,
    size,
    struct,
    to_json,
)

from lyceum.functions.text import split_distinct_names
from lyceum.plans.changelog.rulebook import RoutingConfig, read_rules_and_changes
from lyceum.sources.change_log import BOOTSTRAP_PREFIX
from lyceum.sources.tables import JsonFeeds
from lyceum.streaming.job import Batch, Job

FEEDS = "routed"


def build_routed_records(routed: DataFrame) -> DataFrame:
    """Build the ``topic`` and JSON ``value`` for each routed change with data. Bootstrap inserts become inserts."""
    record = struct(
        "seq",
        replace("type", lit(BOOTSTRAP_PREFIX)).alias("op_type"),
        map_filter("data", lambda name, _: array_contains("wanted", name)).alias(
            "kept_values"
        ),
    )
    return (
        routed.where(size("data") > 0)
        .withColumn("wanted", split_distinct_names("sink_columns"))
        .select(col("sink_table").alias("topic"), to_json(record).alias("value"))
    )


def route_changes(job: Job) -> JsonFeeds:
    """Write each change to its rule's feed. A new rule takes effect from the batch in which it arrives."""
    feeds = JsonFeeds(job.warehouse.dwd / FEEDS)

    def process_batch(batch: Batch) -> None:
        routed = batch.accept(
            RoutingConfig(batch).latest().screen(batch.rows), raw_lines=True
        )
        batch.write(feeds.append, build_routed_records(routed))

    job.each_batch(read_rules_and_changes(job), process_batch)
    return feeds


def routed_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job and return the records from all routed feeds."""
    feeds = route_changes(Job.one_off(spark, "change_routing", data_dir))
    records = feeds.parsed("seq bigint, op_type string, kept_values map<string,string>")
    return records.select("seq", "topic", "op_type", "kept_values")
