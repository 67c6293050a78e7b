"""Merge late-arriving exams into previously published daily score band counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from lyceum.functions.numbers import one_if
from lyceum.functions.times import SECONDS
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import all_not_null, union_all
from lyceum.plans.exams.paper_scores import BANDS, with_score_bands
from lyceum.plans.quality.late_rows import with_lateness
from lyceum.session import materialize
from lyceum.sources.tables import DailyTable
from lyceum.streaming.job import Job

KEY_COLUMNS = ("event_date", "paper_id")


def to_summary_rows(exams: DataFrame) -> DataFrame:
    """Map each valid exam to a summary row. Late exams get a ``late_count`` of 1 and a ``merged_seq``."""
    is_late = col("is_late")
    banded_exams = with_score_bands(
        with_lateness(exams, SECONDS).where(all_not_null("paper_id"))
    )
    merged_seq = when(is_late, col("seq")).alias("merged_seq")
    return banded_exams.select(
        *KEY_COLUMNS, *BANDS, one_if(is_late).alias("late_count"), merged_seq
    )


def aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    """Aggregate summary rows to one row per day and paper."""
    sums = [F.sum(name).alias(name) for name in (*BANDS, "late_count")]
    return counts.groupBy(*KEY_COLUMNS).agg(
        *sums, F.max("merged_seq").alias("merged_seq")
    )


def merge_late_exams(table: DailyTable, late_exams: DataFrame) -> None:
    """Merge late exams into the published rows, overwriting only the affected daily partitions.

    Each row stores the highest merged ``seq`` as a high-water mark, so replayed exams are not double-counted.
    """
    published = table.read()
    high_water_marks = published.select(*KEY_COLUMNS, col("merged_seq").alias("mark"))
    unmerged = lookup(late_exams, high_water_marks, KEY_COLUMNS).where(
        isnull("mark") | (col("merged_seq") > col("mark"))
    )
    deltas = materialize(aggregate_daily_counts(unmerged))
    if not deltas.isEmpty():
        affected_rows = published.join(
            deltas.select("event_date").distinct(), "event_date", "left_semi"
        )
        table.replace_days(aggregate_daily_counts(union_all(affected_rows, deltas)))


def repair_paper_scores(job: Job) -> DailyTable:
    """Publish on-time exams from the last published day onward, then merge late exams.

    The last published day is recomputed because it may have been incomplete when it was written.
    """
    table = DailyTable(job.warehouse.backfill.dws / "paper_scores")
    exams = to_summary_rows(job.source.table("exam_paper_feed"))
    on_time_exams = exams.where(col("late_count") == 0)
    if last_day := max(table.days(), default=None):
        on_time_exams = on_time_exams.where(col("event_date") >= last_day)
    table.replace_days(aggregate_daily_counts(on_time_exams))
    merge_late_exams(table, exams.where(col("late_count") == 1))
    return table


def paper_score_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired score band counts, labelling each row as unchanged, inserted or updated."""
    late_count = col("late_count")
    repair_status = (
        when(late_count == 0, "unchanged")
        .when(late_count == sum(map(col, BANDS)), "inserted")
        .otherwise("updated")
    )
    table = repair_paper_scores(Job.one_off(spark, "paper_score_repair", data_dir))
    return table.read().select(
        *KEY_COLUMNS, *BANDS, "late_count", repair_status.alias("repair")
    )
