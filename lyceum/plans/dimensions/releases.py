"""Publish dimensions to downstream systems as plain current-state tables and a keyed feed of changed rows.

The stored snapshot is the initial release and has a null date. Each day on which changes arrive adds a release. A
day's release can grow during that day, in which case the feed receives only the delta from what was already published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    from_json,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    to_json,
    when,
)

from lyceum.functions.times import timestamp_to_utc_date
from lyceum.operators.rows import latest_by_key, union_all
from lyceum.plans.dimensions.current import dimension_changes
from lyceum.sources.schemas import DIMENSIONS
from lyceum.sources.tables import KeyedTable, PlainTable
from lyceum.streaming.job import Batch, Job

FEED = "dimension_releases"
RECORD = "dim_table string, id string, release_date date, action string, value string, revision bigint"
ROW_KEY = ("dim_table", "id")


def daily_versions(change_log: DataFrame) -> DataFrame:
    """Return the latest version of each dimension row per arrival date, with its columns as a JSON ``value``."""
    changes = dimension_changes(
        change_log, list(DIMENSIONS), keep=("seq", "arrived_at")
    )
    dim_table = concat(lit("dim_"), "table")
    value = coalesce(
        *(when(dim_table == name, _to_json_value(name)) for name in DIMENSIONS)
    )
    versions = changes.withColumns(
        {
            "dim_table": dim_table,
            "release_date": timestamp_to_utc_date("arrived_at"),
            "value": value,
        }
    )
    return latest_by_key(
        versions.select(*ROW_KEY, "release_date", "seq", "value"),
        [*ROW_KEY, "release_date"],
        ["seq"],
    )


def filter_changed_versions(
    versions: DataFrame, sent_records: DataFrame | None = None
) -> DataFrame:
    """Return the versions that differ from the previous one, with their ``action``.

    If ``sent_records`` is given, return only versions that still need to be published.
    Each row has at most one version per day, which bounds the size of the window partitions.
    """
    versions = versions.withColumn("is_sent", lit(False))
    if sent_records is not None:
        last_sent = latest_by_key(
            sent_records, ROW_KEY, ["release_date", "revision"]
        ).withColumn("is_sent", lit(True))
        sent_until = F.max(when(col("is_sent"), col("release_date"))).over(
            Window.partitionBy(*ROW_KEY)
        )
        versions = union_all(versions, last_sent).withColumn("sent_until", sent_until)
        versions = versions.where(
            isnull("sent_until") | (col("release_date") >= col("sent_until"))
        )
    prev_value = lag("value").over(
        Window.partitionBy(*ROW_KEY).orderBy("release_date", desc("is_sent"))
    )
    action = when(prev_value.isNull(), "insert").when(
        prev_value != col("value"), "update"
    )
    changed = versions.withColumn("action", action).where(
        isnotnull("action") & ~col("is_sent")
    )
    return changed.select(*ROW_KEY, "release_date", "action", "value")


def publish_dimensions(job: Job) -> PlainTable:
    """Export the current dimensions as plain Parquet, publish their change feed and maintain the releases table."""
    version_state = KeyedTable(
        job.state / "versions", [*ROW_KEY, "release_date"], order=["seq"]
    )
    releases = PlainTable(job.warehouse.dws / FEED)
    feed = PlainTable(job.warehouse.dwd / FEED)

    def publish() -> None:
        if (last_batch_id := version_state.last_batch()) == releases.last_batch():
            return
        snapshots = (
            job.source.table(name).select(lit(name), "id", _to_json_value(name))
            for name in DIMENSIONS
        )
        versions = union_all(
            version_state.read().drop("seq"),
            *(df.toDF(*ROW_KEY, "value") for df in snapshots),
        )
        with Batch(job, versions, last_batch_id) as batch:
            _publish_versions(Batch(job, batch.keep(versions), last_batch_id), feed)
            # Write the releases table last because it acts as the commit marker.
            batch.write(releases.publish, filter_changed_versions(versions))

    job.gather_then(
        job.source.stream("ods_db"),
        lambda batch: batch.write(version_state.upsert, daily_versions(batch.rows)),
        publish,
    )
    return releases


def to_keyed_records(feed: DataFrame) -> DataFrame:
    """Convert the feed to keyed records, one topic per dimension. A key's current record has the highest ``seq``."""
    key = to_json(struct("id")).alias("key")
    seq = struct("release_date", "revision").alias("seq")
    return feed.select(
        col("dim_table").alias("topic"), key, "value", "release_date", "action", seq
    )


def dim_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the initial release, plus the rows inserted or updated in each daily release."""
    releases = publish_dimensions(
        Job.one_off(spark, "dimension_releases", data_dir)
    ).read()
    return releases.withColumn(
        "row_values", from_json("value", "map<string,string>")
    ).drop("value")


def _to_json_value(dimension: str) -> Column:
    return to_json(
        struct(*DIMENSIONS[dimension].names[1:]), {"ignoreNullFields": "false"}
    )


def _publish_versions(batch: Batch, feed: PlainTable) -> None:
    """Write the change feed and the current-state export tables for downstream systems."""
    with batch:
        sent_records = feed.read(batch.number) if feed.batches(batch.number) else None
        revision = lit(batch.number).cast("bigint")
        batch.write(
            feed.append,
            filter_changed_versions(batch.rows, sent_records).withColumn(
                "revision", revision
            ),
        )
        for name, schema in DIMENSIONS.items():
            current = latest_by_key(
                batch.rows.where(col("dim_table") == name), ["id"], ["release_date"]
            )
            export_df = current.select(
                "id", from_json("value", schema[1:]).alias("row")
            ).select("id", "row.*")
            batch.write(
                PlainTable(batch.job.warehouse.root / "export" / name).publish,
                export_df,
            )
