"""Relay warehouse outputs (feeds, dimension releases and summary tables) to external sinks.

Jobs write only to the warehouse, with exactly-once semantics. Each relay consumes one output and keeps its own
checkpoint, so an external outage never blocks a job. Delivery is at-least-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from lyceum.functions.names import rename_columns, snake_case
from lyceum.operators.rows import latest_by_key, all_not_null
from lyceum.plans.changelog import exam_upserts, routing
from lyceum.plans.changelog.facts import FACT_FEEDS
from lyceum.plans.dimensions import invalidation, releases
from lyceum.plans.traffic import legacy_split, split
from lyceum.sources.connectors import Sink
from lyceum.sources.tables import DailyTable, JsonFeeds, PlainTable
from lyceum.streaming.job import Batch, Job
from lyceum.streaming.windows import REVISION_COLUMN

MULTI_TOPIC_FEEDS = (split.FEEDS, routing.FEEDS, invalidation.FEED)
LEGACY_TRAFFIC = "legacy_traffic"
FEEDS = (
    *FACT_FEEDS,
    *MULTI_TOPIC_FEEDS,
    LEGACY_TRAFFIC,
    exam_upserts.FEED,
    releases.FEED,
)


def relay_feed(job: Job, feed: str, sink: Sink, topic_prefix: str = "") -> None:
    """Stream one of :data:`FEEDS` to ``sink`` as ``topic`` and ``value`` columns, plus ``key`` for keyed feeds."""

    def send_batch(batch: Batch) -> None:
        records = batch.rows.withColumn("topic", concat(lit(topic_prefix), "topic"))
        if "key" in records.columns:
            # Write order across tasks is not guaranteed, so send only the batch's latest record per key.
            records = latest_by_key(records, ["topic", "key"], ["seq"])
        sink.append(records.where(all_not_null("topic")).drop("seq"))

    job.each_batch(_read_feed_records(job, feed), send_batch)


def relay_summary(
    job: Job, table: str, sink: Sink, exclude: Sequence[str] = ("event_date",)
) -> None:
    """Append to ``sink`` the current rows of a daily summary table that are new or updated since the last checkpoint.

    Versions superseded between runs are never sent. If a row is resent, the version with the highest ``ts`` is current.
    """
    summary = DailyTable(job.warehouse.dws / table)
    checkpoint_dir = job.state / "relayed"
    if not checkpoint_dir.names():
        (checkpoint_dir / "-1").create()

    def send_updates() -> None:
        while (sent_batch_id := int(checkpoint_dir.names()[0])) < (
            latest_batch_id := summary.last_batch()
        ):
            try:
                rows = summary.read(after=sent_batch_id)
                if REVISION_COLUMN in rows.columns:
                    rows = rows.where(col(REVISION_COLUMN) > sent_batch_id).drop(
                        REVISION_COLUMN
                    )
                if summary.last_batch() == latest_batch_id:
                    sink.append(rename_columns(rows.drop(*exclude), snake_case))
                    (checkpoint_dir / str(sent_batch_id)).move_to(
                        checkpoint_dir / str(latest_batch_id)
                    )
            except (PySparkException, Py4JJavaError):
                # Retry if a newer batch was committed: the writer may have archived a daily partition mid-read.
                if summary.last_batch() == latest_batch_id:
                    raise

    job.repeat(send_updates)


def _read_feed_records(job: Job, feed: str) -> DataFrame:
    feed_dir = job.warehouse.dwd / feed
    if feed in FACT_FEEDS:
        return (
            PlainTable(feed_dir, file_format="text")
            .stream("value string")
            .withColumn("topic", lit(feed))
        )
    if feed in MULTI_TOPIC_FEEDS:
        return JsonFeeds(feed_dir).stream("value string, topic string")
    if feed == LEGACY_TRAFFIC:
        return legacy_split.get_legacy_feed_table(job).stream(
            "value string, topic string"
        )
    if feed == exam_upserts.FEED:
        return (
            PlainTable(feed_dir)
            .stream(exam_upserts.RECORD_SCHEMA)
            .withColumn("topic", lit(feed))
        )
    if feed == releases.FEED:
        return releases.to_keyed_records(PlainTable(feed_dir).stream(releases.RECORD))
    raise KeyError(f"there is no feed named {feed}; choose from {', '.join(FEEDS)}")
