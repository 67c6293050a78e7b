"""Exam upsert feed with compacted-topic semantics: the latest record per key wins, and a null value is a tombstone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, isnull, struct, to_json, when

from lyceum.operators.rows import latest_by_key, all_not_null
from lyceum.plans.changelog.facts import EXAM_FIELDS, EXAM_TABLE
from lyceum.sources.change_log import ROW_CHANGE_TYPES, parse_table_changes
from lyceum.sources.tables import PlainTable
from lyceum.streaming.job import Job

FEED = "exam_upserts"
RECORD_SCHEMA = "seq bigint, key string, value string"


def keyed_exam_records(lines: DataFrame) -> DataFrame:
    """Convert each exam change to a record with a JSON ``key`` and a JSON ``value``, which is null for deletes."""
    changes = parse_table_changes(
        lines, [EXAM_TABLE], ROW_CHANGE_TYPES, ["id", *EXAM_FIELDS]
    ).withColumnRenamed("id", "exam_id")
    return changes.where(all_not_null("exam_id")).select(
        "seq",
        to_json(struct("exam_id")).alias("key"),
        when(col("type") != "delete", to_json(struct("exam_id", *EXAM_FIELDS))).alias(
            "value"
        ),
    )


def latest_exams(records: DataFrame) -> DataFrame:
    """Return the latest record for each exam in the upsert feed, with deleted exams flagged."""
    latest = latest_by_key(records, ["key"], ["seq"], record_count=count("*"))
    return latest.withColumn("exam", from_json("value", "map<string,string>")).select(
        from_json("key", "exam_id string").exam_id.alias("exam_id"),
        col("seq").alias("last_seq"),
        isnull("value").alias("is_deleted"),
        *(col("exam")[name].alias(name) for name in EXAM_FIELDS),
        "record_count",
    )


def publish_exam_upserts(job: Job) -> PlainTable:
    """Append every exam change to the upsert feed."""
    return job.append_each(
        job.source.stream("ods_db"),
        keyed_exam_records,
        PlainTable(job.warehouse.dwd / FEED),
    )


def exam_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exam upsert feed and return the latest record for each exam."""
    return latest_exams(
        publish_exam_upserts(Job.one_off(spark, "exam_upserts", data_dir)).read()
    )
