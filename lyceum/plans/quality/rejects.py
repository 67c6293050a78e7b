"""Rejection counts and rates for each daily summary, by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lyceum.operators.rows import filter_rejected, union_all
from lyceum.plans.exams.course_stats import validate_exams
from lyceum.plans.exams.paper_scores import validate_scores
from lyceum.plans.exams.question_stats import validate_answers
from lyceum.plans.video.chapter_stats import validate_reports
from lyceum.sources.inputs import ParquetSource, Source


def count_rejected_rows(source: Source) -> DataFrame:
    """Count rejected rows and their share of the feed per summary ``job`` and ``reason``, without running the jobs."""
    exams = source.table("exam_paper_feed")
    validated_by_job = {
        "paper_scores": validate_scores(exams),
        "question_stats": validate_answers(source.table("exam_question_feed")),
        "course_exams": validate_exams(exams, source.table("dim_test_paper")),
        "chapter_viewing": validate_reports(
            source.table("video_feed"), source.table("dim_video_info")
        ),
    }
    validation_results = union_all(
        *(
            df.select(lit(job).alias("job"), "reason")
            for job, df in validated_by_job.items()
        )
    )
    counts = validation_results.groupBy("job", "reason").agg(
        count("*").alias("row_count")
    )
    return filter_rejected(
        counts.withColumn(
            "share",
            col("row_count") / F.sum("row_count").over(Window.partitionBy("job")),
        )
    )


def summary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows rejected by each daily summary, by reason."""
    return count_rejected_rows(ParquetSource(spark, data_dir))
