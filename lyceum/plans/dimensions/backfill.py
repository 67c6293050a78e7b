"""Backfill the dimension table for a newly added rule from the full change history.

Composite keys are supported. The job reads the change log as a stream, so the first run processes the full history
and later runs upsert only new changes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, forall, isnotnull, lit, to_json, when

from lyceum.plans.changelog.rulebook import Route, Routing
from lyceum.plans.dimensions.sync import get_latest_changes, with_row_key
from lyceum.sources.dimension_table import DimensionTable, rows_from_changes
from lyceum.streaming.job import Batch, Job

COURSE_REVIEWS = Route(
    source_table="review_info",
    sink_table="dim_course_review",
    sink_columns="user_id,course_id,id,review_stars,review_txt,deleted",
    sink_pk="user_id,course_id",
)


def composite_key(fields: str) -> Column:
    """Encode a change's comma-separated ``fields`` as an unambiguous JSON key, or null if any field is null."""
    values = array(*(col("data")[name] for name in fields.split(",")))
    return when(forall(values, isnotnull), to_json(values))


def backfill_dimension(job: Job, rule: Route = COURSE_REVIEWS) -> DimensionTable:
    """Upsert the latest change per key into the rule's table; quarantine malformed lines and incomplete keys."""
    table = DimensionTable(job.warehouse.backfill.dim, rule.sink_table)

    def process_batch(batch: Batch) -> None:
        routed = Routing.always(job.spark, [rule]).screen(
            batch.rows.withColumn("is_config", lit(False))
        )
        keyed_changes = batch.accept(
            with_row_key(routed, composite_key(rule.sink_pk)), raw_lines=True
        )
        batch.write(
            table.upsert,
            rows_from_changes(get_latest_changes(keyed_changes), rule.columns),
        )

    # Use a separate checkpoint per table, so that each new rule reads the log from the beginning.
    replace(job, name=f"{job.name}_{rule.sink_table}").each_batch(
        job.source.stream("ods_db"), process_batch
    )
    return table


def dim_backfill_job(
    spark: SparkSession, data_dir: str, rule: Route = COURSE_REVIEWS
) -> DataFrame:
    """Backfill and return the table for ``rule``; by default, the latest review per learner and course."""
    return backfill_dimension(
        Job.one_off(spark, "dimension_backfill", data_dir), rule
    ).attributes()
