"""Compact the small files that streaming writes accumulate in a feed into a few files per closed day.

Each compacted file reuses the path and modification time of one of the oldest files it replaces. Streams that have
already read those files therefore skip it, new readers see every row once, and the feed's writer is unaffected. This
requires that every stream consuming the feed is past the cutoff, and that a closed day is not read during its swap.
Replaced files are moved to the feed's archive.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date
from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    input_file_name,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    unix_millis,
    when,
)

from lyceum.functions.numbers import floor_div
from lyceum.functions.times import (
    HOUR,
    MILLIS,
    timestamp_to_utc_date,
    valid_epoch_or_null,
    epoch_to_utc_date,
)
from lyceum.session import run_concurrently
from lyceum.sources.folders import Folder
from lyceum.sources.tables import PlainTable, Table
from lyceum.streaming.job import Batch, Job

FIRST_OPEN_DAY = date(2025, 3, 2)
ROWS_PER_FILE = 1_000_000

# Paths within a feed: staged files awaiting a swap, their swap plan, and a marker for each compacted file set.
SWAPS = "_swaps"
PLAN = "_plan.json"
MARKS = "_compact"


def store_video_feed(job: Job) -> PlainTable:
    """Store raw player reports partitioned by date, with one sub-partition per batch and hour."""
    feed = PlainTable(job.warehouse.dwd / "video_reports", ["event_date", "piece"])
    partition_columns = {
        "event_date": epoch_to_utc_date("ts", MILLIS),
        "piece": floor_div(valid_epoch_or_null("ts", MILLIS), HOUR * MILLIS),
    }

    def process_batch(batch: Batch) -> None:
        batch.write(
            feed.append,
            batch.rows.withColumns(partition_columns).hint("rebalance", "piece"),
        )

    job.each_batch(job.source.stream("video_feed"), process_batch)
    return feed


def compact_feed(feed: Table, cutoff: date, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Finish any interrupted swaps, then compact the days before ``cutoff`` that have more files than needed.

    Feeds not partitioned by date are grouped by file modification date. Topics are compacted separately.
    """
    if not feed.only_grows():
        raise ValueError(f"{feed.folder.path} is not a table that is only appended to")
    for name in (feed.folder / SWAPS).names():
        if not name.startswith("_"):
            _swap_files(feed, feed.folder / SWAPS / name)

    closed_partitions = (
        _list_data_files(feed).where(col("day") < cutoff).groupBy("day", "partition")
    )
    file_groups = closed_partitions.agg(
        sort_array(collect_list(struct("batch", "path", "written"))).alias("pieces")
    )
    markers = set((feed.folder / MARKS).names())
    pending_groups = (
        group.pieces
        for group in file_groups.where(size("pieces") > 1).collect()
        if _hash_paths(group.pieces) not in markers
    )
    run_concurrently(
        feed.folder.spark,
        lambda files: _merge(feed, files, rows_per_file),
        pending_groups,
    )

    # Keep the last batch even if it is empty, since its writer may need to find it again.
    earlier_batches = feed.batches()[:-1]
    feed.archive(
        set(earlier_batches)
        - {
            row.batch
            for row in _list_data_files(feed).select("batch").distinct().collect()
        }
    )


def feed_compaction_job(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_OPEN_DAY
) -> DataFrame:
    """Store the video feed, compact the days before ``cutoff``, and return daily row, device and file counts."""
    feed = store_video_feed(Job.one_off(spark, "video_reports", data_dir))
    compact_feed(feed, cutoff)
    is_compacted = coalesce(col("event_date") < cutoff, lit(False)).alias("compacted")
    return (
        feed.read()
        .withColumn("file", input_file_name())
        .groupBy("event_date", is_compacted)
        .agg(
            count("*").alias("row_count"),
            count_distinct("mid").alias("devices"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count_distinct("file").alias("files"),
        )
    )


def _list_data_files(feed: Table) -> DataFrame:
    """List each data file's relative ``path``, ``batch``, ``partition``, ``day`` and modification time (``written``)."""
    files_df = feed.folder.spark.read.format("binaryFile").load(
        feed.folder.path, recursiveFileLookup=True
    )
    path = regexp_extract("path", r".*/(batch=[0-9]+/.*)", 1)
    partition_date = regexp_extract(path, "/event_date=([^/]*)/", 1)
    return files_df.select(
        path.alias("path"),
        regexp_extract(path, "[0-9]+", 0).cast("bigint").alias("batch"),
        regexp_replace(path, r"\Abatch=[0-9]+|/piece=[^/]*|/[^/]*\z", "").alias(
            "partition"
        ),
        when(partition_date == "", timestamp_to_utc_date("modificationTime"))
        .otherwise(partition_date.try_cast("date"))
        .alias("day"),
        unix_millis("modificationTime").alias("written"),
    )


def _merge(feed: Table, files: Sequence[Row], rows_per_file: int) -> None:
    # Copy JSON lines as text to preserve them byte for byte.
    file_format = "parquet" if feed.file_format == "parquet" else "text"
    paths = [(feed.folder / file.path).path for file in files]
    df = feed.folder.spark.read.load(paths, file_format, mergeSchema=True)
    target_files = files[: max(1, ceil(df.count() / rows_per_file))]
    if len(target_files) == len(files):
        (feed.folder / MARKS / _hash_paths(files)).create()
        return

    def write_staged_files(staging: Folder) -> None:
        df.coalesce(len(target_files)).write.save(staging.path, file_format)
        staged_to_target = dict(
            zip(
                sorted(name for name in staging.names() if name.startswith("part-")),
                target_files,
            )
        )
        targets = {
            name: [file.path, file.written] for name, file in staged_to_target.items()
        }
        plan = {
            "pieces": [file.path for file in files],
            "targets": targets,
            "mark": _hash_paths(staged_to_target.values()),
        }
        staging.write_note(PLAN, json.dumps(plan))

    (feed.folder / SWAPS).publish(_hash_paths(files), write_staged_files)
    _swap_files(feed, feed.folder / SWAPS / _hash_paths(files))


def _swap_files(feed: Table, swap_dir: Folder) -> None:
    """Replace the original files with the compacted ones. Safe to retry, as files already moved are skipped."""
    plan = json.loads(swap_dir.read_note(PLAN))
    staged_names = set(swap_dir.names())
    for index, path in enumerate(plan["pieces"]):
        if f"replaced-{index}" not in staged_names:
            (feed.folder / path).move_to(swap_dir / f"replaced-{index}")
    for name, (path, modified_time) in plan["targets"].items():
        if name in staged_names:
            (swap_dir / name).set_modified(modified_time)
            (swap_dir / name).move_to(feed.folder / path)
    (feed.folder / MARKS / plan["mark"]).create()
    feed.move_to_archive(swap_dir, "pieces")


def _hash_paths(files: Iterable[Row]) -> str:
    return sha256("\n".join(file.path for file in files).encode()).hexdigest()
