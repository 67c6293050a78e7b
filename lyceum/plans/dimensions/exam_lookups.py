"""Enrich exams with dimension attributes, using either current values or the values at the exam's arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, struct, when

from lyceum.operators.lookup import MissingPolicy, enrich, lookup
from lyceum.operators.ordered import RunningMax
from lyceum.plans.changelog.facts import EXAM_TABLE
from lyceum.sources.change_log import UPSERT_TYPES, parse_table_changes
from lyceum.sources.inputs import Source
from lyceum.sources.tables import PlainTable
from lyceum.streaming.history import with_history
from lyceum.streaming.job import Batch, Job

PAPER_TABLE = "test_paper"

# Lookup name -> (dimension table, join key, *attributes to add). Lookups are applied in this order.
LOOKUPS = {
    "paper": ("dim_test_paper", "paper_id", "paper_title", "course_id"),
    "course": ("dim_course_info", "course_id", "course_name"),
    "user": ("dim_user_info", "user_id", "user_level", "gender"),
}


def wide_exams(source: Source, missing: MissingPolicy = "keep") -> DataFrame:
    """Return exams with their paper, course and user attributes, plus a match flag for each lookup.

    ``missing`` controls whether an exam with no matching dimension row is kept, is dropped or fails the job.
    """
    exams = source.table("exam_paper_feed").select(
        "seq", "exam_id", "user_id", "paper_id", "score"
    )
    for name, (dimension, join_key, *attributes) in LOOKUPS.items():
        exams = enrich(
            exams,
            source.table(dimension),
            join_key,
            *attributes,
            missing=missing,
            found=name,
        )
    return exams.withColumn(
        "first_missing", coalesce(*(when(~col(name), name) for name in LOOKUPS))
    )


def count_lookup_misses(source: Source) -> DataFrame:
    """Count the unmatched exams for each ``lookup``."""
    counts = wide_exams(source).agg(
        *(count_if(~col(name)).alias(name) for name in LOOKUPS)
    )
    return counts.unpivot([], list(LOOKUPS), "lookup", "misses")


def widen_exams(job: Job, missing: MissingPolicy = "keep") -> PlainTable:
    """Write the lookup miss counts, then the wide table of exams with their dimension attributes."""
    PlainTable(job.warehouse.dws / "exam_lookup_misses").replace(
        count_lookup_misses(job.source)
    )
    return PlainTable(job.warehouse.dwd / "exam_wide").replace(
        wide_exams(job.source, missing).drop(*LOOKUPS)
    )


def exams_with_paper_versions(
    change_log: DataFrame, papers: DataFrame, batch: Batch | None = None
) -> DataFrame:
    """As-of join each inserted exam to its paper's latest preceding change, falling back to the ``papers`` snapshot."""
    changes = parse_table_changes(
        change_log,
        [EXAM_TABLE, PAPER_TABLE],
        UPSERT_TYPES,
        ["id", "paper_id", "course_id", "paper_title"],
    )
    is_exam = col("table") == EXAM_TABLE
    events = changes.where(~is_exam | (col("type") == "insert")).withColumn(
        "paper_id", when(is_exam, col("paper_id")).otherwise(col("id"))
    )
    paper = struct("course_id", "paper_title")
    latest_version = RunningMax(when(~is_exam, struct("seq", paper.alias("paper"))))
    exams = with_history(
        events.where(is_exam | isnotnull("id")),
        ["paper_id"],
        batch,
        version=latest_version,
    ).where(is_exam)
    snapshot = papers.select(col("id").alias("paper_id"), paper.alias("stored"))
    origin = (
        when(isnotnull("version"), "change")
        .when(isnotnull("stored"), "stored")
        .otherwise("missing")
    )
    return (
        lookup(exams, snapshot, "paper_id")
        .withColumns(
            {
                "exam_id": col("id"),
                "paper": coalesce("version.paper", "stored"),
                "origin": origin,
            }
        )
        .select(
            "seq",
            "exam_id",
            "paper_id",
            "paper.*",
            "origin",
            col("version.seq").alias("version_seq"),
        )
    )


def attach_current_papers(job: Job) -> PlainTable:
    """Append each incoming exam with its paper's course as of the exam's arrival."""
    table = PlainTable(job.warehouse.dwd / "exam_courses")

    def process_batch(batch: Batch) -> None:
        papers = job.dimension("dim_test_paper", "course_id", "paper_title")
        batch.write(table.append, exams_with_paper_versions(batch.rows, papers, batch))

    job.each_batch(job.source.stream("ods_db"), process_batch)
    return table


def exam_wide_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exam with its paper, course and user attributes, which are null if no dimension row matches."""
    return widen_exams(Job.one_off(spark, "wide_exams", data_dir)).read()


def exam_lookup_fresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exam in the change log with the paper version that was current when it arrived."""
    return attach_current_papers(Job.one_off(spark, "current_papers", data_dir)).read()
