"""Compute the keys that applications must evict from their lookup caches after dimension updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, to_json, upper

from lyceum.functions.json import may_contain_string
from lyceum.operators.lookup import lookup
from lyceum.sources.change_log import is_site_change, parse_changes
from lyceum.sources.rules import DIMENSION_SINK_TYPE, get_latest_routing_rules
from lyceum.sources.tables import JsonFeeds
from lyceum.streaming.job import Job

FEED = "cache_invalidation"


def build_invalidation_records(routed_changes: DataFrame) -> DataFrame:
    """Build one feed record per updated row. Cache keys are ``TABLE:id`` even if the table has another primary key."""
    cache_key = concat(upper("sink_table"), lit(":"), col("data")["id"])
    return (
        routed_changes.where((col("type") == "update") & cache_key.isNotNull())
        .groupBy(cache_key.alias("cache_key"))
        .agg(count("*").alias("update_count"), F.max("seq").alias("last_seq"))
        .select(lit(FEED).alias("topic"), to_json(struct("*")).alias("value"))
    )


def publish_stale_keys(job: Job) -> JsonFeeds:
    """Overwrite the feed with the cache keys invalidated by the full change log under the current routing rules."""
    rules = get_latest_routing_rules(job.source.table("config_changes")).where(
        col("sink_type") == DIMENSION_SINK_TYPE
    )
    raw_changes = job.source.table("ods_db").where(
        may_contain_string(col("payload"), ["update"])
    )
    updates = (
        parse_changes(raw_changes)
        .where(is_site_change(["update"]))
        .withColumnRenamed("table", "source_table")
    )
    feed = JsonFeeds(job.warehouse.backfill.dwd / FEED)
    feed.publish(
        build_invalidation_records(
            lookup(updates, rules, "source_table", missing="drop")
        )
    )
    return feed


def cache_invalidation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stale cache key with its update count and the ``seq`` of its latest update."""
    feed = publish_stale_keys(Job.one_off(spark, "stale_keys", data_dir))
    return feed.parsed("cache_key string, update_count bigint, last_seq bigint").drop(
        "topic"
    )
