"""Exam and answer fact feeds, with one JSON record per exam or answer inserted in the change log.

Values are passed through as unvalidated strings. Each downstream aggregation applies its own validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lyceum.sources.change_log import parse_table_changes
from lyceum.sources.tables import PlainTable
from lyceum.sources.warehouse import ANSWER_FEED, EXAM_FEED
from lyceum.streaming.job import Job

FACT_FEEDS = (EXAM_FEED, ANSWER_FEED)

EXAM_TABLE = "test_exam"
ANSWER_TABLE = "test_exam_question"

EXAM_FIELDS = ("user_id", "paper_id", "score", "duration_sec", "submit_time")
ANSWER_FIELDS = (
    "exam_id",
    "paper_id",
    "question_id",
    "user_id",
    "answer",
    "is_correct",
    "score",
    "create_time",
)


def exam_facts(lines: DataFrame) -> DataFrame:
    """Return one row per inserted exam, ignoring bootstrap inserts, updates (regrades) and deletes."""
    inserts = parse_table_changes(lines, [EXAM_TABLE], ["insert"], ["id", *EXAM_FIELDS])
    return inserts.select("seq", inserts.id.alias("exam_id"), *EXAM_FIELDS, "ts")


def answer_facts(lines: DataFrame) -> DataFrame:
    """Return one row per inserted answer."""
    return parse_table_changes(lines, [ANSWER_TABLE], ["insert"], ANSWER_FIELDS).select(
        "seq", *ANSWER_FIELDS, "ts"
    )


def publish_exam_facts(job: Job) -> PlainTable:
    """Append inserted exams to the exam-paper feed."""
    feed = PlainTable(job.warehouse.dwd / EXAM_FEED, file_format="json")
    return job.append_each(job.source.stream("ods_db"), exam_facts, feed)


def publish_answer_facts(job: Job) -> PlainTable:
    """Append inserted answers to the exam-question feed."""
    feed = PlainTable(job.warehouse.dwd / ANSWER_FEED, file_format="json")
    return job.append_each(job.source.stream("ods_db"), answer_facts, feed)


def exam_paper_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exam-paper feed from the change log and return it."""
    job = Job.one_off(spark, "exam_facts", data_dir)
    publish_exam_facts(job)
    return job.warehouse.table("exam_paper_feed")


def exam_question_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exam-question feed from the change log and return it."""
    job = Job.one_off(spark, "answer_facts", data_dir)
    publish_answer_facts(job)
    return job.warehouse.table("exam_question_feed")
