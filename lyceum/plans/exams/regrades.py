"""All-time score band counts per paper, updated incrementally as exams are regraded, moved or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lyceum.functions.numbers import one_if
from lyceum.operators.rows import latest_by_key, all_not_null, union_all
from lyceum.plans.changelog.facts import EXAM_TABLE
from lyceum.plans.exams.paper_scores import BANDS, with_score_bands
from lyceum.sources.change_log import ROW_CHANGE_TYPES, parse_table_changes
from lyceum.sources.tables import KeyedTable
from lyceum.streaming.job import Batch, Job

COUNT_COLUMNS = (*BANDS, "regraded")


def compute_count_deltas(exams: DataFrame, sign: int = 1) -> DataFrame:
    """Return each exam's contribution to its paper's counts, or its retraction when ``sign`` is -1."""
    active_exams = with_score_bands(
        exams.where(col("type") != "delete").where(all_not_null("paper_id"))
    )
    active_exams = active_exams.withColumn("regraded", one_if(col("type") == "update"))
    return active_exams.select(
        "paper_id", *((col(name) * sign).alias(name) for name in COUNT_COLUMNS)
    )


def track_regrades(job: Job) -> KeyedTable:
    """Upsert totals for papers whose exams changed, and delete papers with no remaining exams.

    An exam's state is its change with the highest ``ts``, so an out-of-order change never overwrites a newer one.
    Each batch retracts the previous contributions of its exams and adds the new ones; other exams are not recomputed.
    """
    paper_totals = KeyedTable(job.warehouse.dws / "paper_score_totals", ["paper_id"])
    exam_state = KeyedTable(job.state / "exams", ["id"])

    def process_batch(batch: Batch) -> None:
        changes = parse_table_changes(
            batch.rows, [EXAM_TABLE], ROW_CHANGE_TYPES, ["id", "paper_id", "score"]
        )
        changes = changes.where(all_not_null("id", "ts")).drop("database", "table")
        current = batch.keep(latest_by_key(changes, ["id"], ["ts", "seq"]))
        retractions = None
        if (
            previous := exam_state.recall(current.select("id"), batch.number)
        ) is not None:
            retractions = compute_count_deltas(batch.keep(previous), -1)
            current = batch.keep(
                latest_by_key(union_all(previous, current), ["id"], ["ts", "seq"])
            )
        deltas = union_all(compute_count_deltas(current), retractions)
        totals = union_all(
            deltas, paper_totals.recall(deltas.select("paper_id"), batch.number)
        )
        totals = totals.groupBy("paper_id").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
        batch.write(exam_state.upsert, current)
        batch.write(paper_totals.upsert, totals, deleted=sum(map(col, BANDS)) == 0)

    job.each_batch(job.source.stream("ods_db"), process_batch)
    return paper_totals


def paper_score_regrade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score band counts per paper from the latest state of each exam in the change log."""
    return track_regrades(Job.one_off(spark, "regrades", data_dir)).read()
