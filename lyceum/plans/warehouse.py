"""Orchestration of the eight core warehouse jobs, from the raw topics to the summary tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lyceum.operators.rows import complete, union_all
from lyceum.plans.changelog.facts import (
    FACT_FEEDS,
    publish_answer_facts,
    publish_exam_facts,
)
from lyceum.plans.dimensions.sync import sync_dimensions
from lyceum.plans.exams import course_stats, paper_scores, question_stats
from lyceum.plans.traffic import split
from lyceum.plans.video import chapter_stats
from lyceum.session import run_concurrently
from lyceum.sources.dimension_table import DimensionTable
from lyceum.sources.inputs import create_local_df
from lyceum.sources.rules import DIMENSION_SINK_TYPE, get_latest_routing_rules
from lyceum.sources.schemas import DIMENSIONS
from lyceum.sources.tables import DailyTable, JsonFeeds
from lyceum.streaming.job import Job

# Jobs that read the raw topics.
DETAIL_JOBS = {
    "dimension_sync": sync_dimensions,
    "exam_facts": publish_exam_facts,
    "answer_facts": publish_answer_facts,
    "traffic_split": split.split_traffic,
}

# Jobs that read the output of the detail jobs.
SUMMARY_JOBS = {
    "paper_scores": paper_scores.publish_paper_scores,
    "question_stats": question_stats.publish_question_stats,
    "course_exams": course_stats.publish_course_exams,
    "chapter_viewing": chapter_stats.publish_chapter_viewing,
}

SUMMARY_TABLES = (
    paper_scores.TABLE,
    question_stats.TABLE,
    course_stats.TABLE,
    chapter_stats.TABLE,
)


def run_all(job: Job, seed: Sequence[str] = tuple(DIMENSIONS)) -> None:
    """Run the detail jobs concurrently, then the summary jobs. Each job checkpoints and resumes independently.

    ``seed`` names the stored dimensions to bootstrap from. When running continuously, the detail jobs process
    their backlog first, so that the summary jobs never join against dimensions that are still empty.
    """
    detail_jobs = {**DETAIL_JOBS, "dimension_sync": partial(sync_dimensions, seed=seed)}
    _run_jobs_concurrently(replace(job, every=None), detail_jobs)
    if job.every:
        _run_jobs_concurrently(job, detail_jobs)
    _run_jobs_concurrently(replace(job, source=job.warehouse), SUMMARY_JOBS)


def count_table_rows(job: Job) -> DataFrame:
    """Count the rows in every configured dimension, fact feed and summary table."""
    warehouse = job.warehouse
    outputs = {
        ("dim", table.name): table.read()
        for table in DimensionTable.all_in(warehouse.dim)
    }
    outputs |= {
        ("dwd", name): job.spark.read.text((warehouse.dwd / name).path)
        for name in FACT_FEEDS
    }
    summaries = {name: DailyTable(warehouse.dws / name) for name in SUMMARY_TABLES}
    outputs |= {
        ("dws", name): table.read()
        for name, table in summaries.items()
        if table.batches()
    }
    labeled_dfs = [df.select(*map(lit, label)) for label, df in outputs.items()]
    labeled_dfs.append(
        JsonFeeds(warehouse.dwd / split.FEEDS).read().select(lit("dwd"), "topic")
    )
    keys = ["layer", "output_name"]
    counts = (
        union_all(*(df.toDF(*keys) for df in labeled_dfs))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )

    static_outputs = {"dwd": (*FACT_FEEDS, *split.TOPICS), "dws": SUMMARY_TABLES}
    static_rows = [
        {"layer": layer, "output_name": name}
        for layer, names in static_outputs.items()
        for name in names
    ]
    rules = get_latest_routing_rules(job.source.table("config_changes")).where(
        col("sink_type") == DIMENSION_SINK_TYPE
    )
    configured_dims = (
        rules.select("sink_type", "sink_table")
        .transform(complete)
        .distinct()
        .toDF(*keys)
    )
    expected_outputs = union_all(
        configured_dims,
        create_local_df(job.spark, static_rows, "layer string, output_name string"),
    )
    return expected_outputs.join(counts, keys, "left").fillna({"row_count": 0})


def warehouse_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all warehouse jobs and return the row count of each output."""
    job = Job.one_off(spark, "warehouse", data_dir)
    run_all(job)
    return count_table_rows(job)


def _run_jobs_concurrently(
    base_job: Job, jobs: Mapping[str, Callable[[Job], object]]
) -> None:
    run_concurrently(
        base_job.spark, lambda name: jobs[name](replace(base_job, name=name)), jobs
    )
