"""Deduplicate the exam-paper feed so that downstream aggregations count each exam once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from lyceum.operators.rows import earliest_by_key, all_not_null
from lyceum.sources.tables import KeyedTable, PlainTable
from lyceum.streaming.job import Batch, Job


def deduplicate_exams(exams: DataFrame) -> DataFrame:
    """Keep the first row to arrive for each ``exam_id``. Rows with a null id cannot be matched and are all kept."""
    keyed_exams = exams.withColumn("unmatched", when(isnull("exam_id"), col("seq")))
    return earliest_by_key(keyed_exams, ["exam_id", "unmatched"], ["seq"]).select(
        *exams.columns
    )


def dedupe_exams(job: Job) -> PlainTable:
    """Append each exam's first row to the clean feed. Seen ids never expire, as a duplicate can arrive at any time."""
    clean_table = PlainTable(job.warehouse.dwd / "exam_paper_clean")
    seen_table = KeyedTable(job.state / "seen", ["exam_id"])

    def process_batch(batch: Batch) -> None:
        deduplicated = batch.keep(deduplicate_exams(batch.rows))
        new_exams = deduplicated.where(all_not_null("exam_id"))
        if (
            seen_ids := seen_table.recall(new_exams.select("exam_id"), batch.number)
        ) is not None:
            new_exams = batch.keep(new_exams.join(seen_ids, "exam_id", "left_anti"))
        batch.write(seen_table.upsert, new_exams.select("exam_id"))
        batch.write(
            clean_table.append,
            deduplicated.where(isnull("exam_id")).unionByName(new_exams),
        )

    job.each_batch(job.source.stream("exam_paper_feed"), process_batch)
    return clean_table


def exam_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated exam-paper feed."""
    return dedupe_exams(Job.one_off(spark, "exam_dedupe", data_dir)).read()
