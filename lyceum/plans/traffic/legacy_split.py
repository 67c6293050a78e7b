"""The six traffic feeds in their legacy record formats, for consumers that still depend on them.

These formats are lossy: the elements of an array are merged into one record, a page record has none of the
page's fields, and a start record has no device ID or timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    sort_array,
    transform,
    when,
)

from lyceum.functions.json import with_object
from lyceum.functions.numbers import parse_integer
from lyceum.functions.records import (
    object_or_null,
    build_member,
    extract_members,
    build_object,
    with_json_value,
)
from lyceum.operators.rows import all_not_null
from lyceum.plans.traffic.first_visits import (
    accept_flagged_events,
    correct_flags_legacy,
)
from lyceum.plans.traffic.split import FEEDS, TOPICS, parse_full_events
from lyceum.sources.tables import PlainTable
from lyceum.streaming.job import Batch, Job


def build_legacy_records(events: DataFrame) -> DataFrame:
    """Build at most one record per line and topic, with its ``topic`` and JSON ``value``.

    Later fields overwrite earlier ones with the same name, and null fields are dropped.
    """
    common = col("common")
    ts = build_member("ts", col("ts"))

    def extract_array_members(part: str) -> Column:
        return transform(part, lambda element: extract_members(object_or_null(element)))

    records_by_topic = {
        "start": col("start"),
        "display": build_object(extract_array_members("displays"), ts, common),
        "action": build_object(extract_array_members("actions"), common),
        "video": build_object(common, ts, extract_members(col("appVideo"))),
        "page": build_object(common, ts),
        "err": col("err"),
    }
    records = array(
        *(
            when(isnotnull(TOPICS[name].part), record)
            for name, record in records_by_topic.items()
        )
    )
    exploded = events.select(
        "seq",
        inline(arrays_zip(lit(list(records_by_topic)), records)).alias(
            "topic", "record"
        ),
    )
    return with_json_value(
        exploded.where(all_not_null("record")), col("record"), keep_nulls=False
    ).drop("record")


def get_legacy_feed_table(job: Job) -> PlainTable:
    """Return the feed table, partitioned by topic. The legacy formats have no ``seq`` field, so it is a separate column."""
    return PlainTable(job.warehouse.legacy.dwd / FEEDS, ["topic"])


def split_legacy_traffic(job: Job, correct_flags: bool = False) -> PlainTable:
    """Write the six traffic feeds in their legacy formats.

    With ``correct_flags``, records carry the legacy-corrected new-visitor flag instead of the client-reported one.
    """
    feeds = get_legacy_feed_table(job)

    def process_batch(batch: Batch) -> None:
        flags = accept_flagged_events(batch, dated=correct_flags)
        reset_seqs = None
        if correct_flags:
            corrected = correct_flags_legacy(
                flags.withColumn("sent", col("is_new")), batch
            )
            reset_seqs = batch.keep(
                corrected.where(col("is_new") != col("sent")).select("seq")
            )
        batch.write(
            feeds.append,
            build_legacy_records(
                parse_full_events(batch.rows, reset_seqs, dated=correct_flags)
            ),
        )

    job.each_batch(job.source.stream("ods_log"), process_batch)
    return feeds


def traffic_split_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field names and main fields of every legacy record."""
    records = split_legacy_traffic(
        Job.one_off(spark, "legacy_traffic_split", data_dir)
    ).read()
    field_names = array_join(sort_array(json_object_keys("value")), ",").alias(
        "field_names"
    )
    parsed = with_object(
        records, "struct<mid string, item string, ts string>", text="value"
    )
    return parsed.select(
        "seq",
        "topic",
        field_names,
        "line.mid",
        "line.item",
        parse_integer("line.ts").alias("ts"),
    )
