"""Migration impact: compare key metrics under the legacy and regular rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lyceum.functions.numbers import sum_or_zero
from lyceum.operators.rows import filter_valid, union_all
from lyceum.plans.exams.course_stats import (
    DAILY_LAST_EXAMS,
    DAILY_LEGACY_TOTALS,
    compute_legacy_increments,
    validate_exams,
)
from lyceum.plans.exams.question_stats import DAILY_ANSWERS, validate_answers
from lyceum.plans.traffic.first_visits import (
    NEW_FLAG,
    correct_flags_legacy,
    aggregate_device_days,
    parse_flagged_events,
)
from lyceum.session import materialize
from lyceum.sources.inputs import ParquetSource, Source
from lyceum.streaming.windows import with_window_date


def compare_daily_metrics(source: Source) -> DataFrame:
    """Compute the site-wide daily total of each metric (``figure``) under both rule sets, and their difference.

    The metrics are devices flagged as new, users summed over questions, and exam takers summed over courses.
    """
    events = materialize(
        parse_flagged_events(source.table("ods_log")).select(
            "seq", "mid", "is_new", "event_date"
        )
    )
    new_devices = aggregate_device_days(events).where(
        col("event_date") == col("new_on")
    )
    legacy_new_devices = (
        correct_flags_legacy(events)
        .where(col("is_new") == NEW_FLAG)
        .drop("seq")
        .distinct()
    )
    answer_totals = with_window_date(
        DAILY_ANSWERS.totals(
            filter_valid(validate_answers(source.table("exam_question_feed")))
        )
    )
    exams = filter_valid(
        validate_exams(source.table("exam_paper_feed"), source.table("dim_test_paper"))
    )
    legacy_takers = with_window_date(
        DAILY_LEGACY_TOTALS.totals(compute_legacy_increments(exams))
    )

    one = lit(1)
    metric_rows = union_all(
        _select_metric(new_devices, "new_visitors", regular=one),
        _select_metric(legacy_new_devices, "new_visitors", legacy=one),
        _select_metric(
            answer_totals, "question_users", regular=one, legacy=col("answers")
        ),
        _select_metric(
            with_window_date(DAILY_LAST_EXAMS.totals(exams)), "exam_takers", regular=one
        ),
        _select_metric(legacy_takers, "exam_takers", legacy=col("number_exam")),
    )
    agg_exprs = [
        sum_or_zero(rule_set).alias(rule_set) for rule_set in ("regular", "legacy")
    ]
    totals = metric_rows.groupBy("event_date", "figure").agg(*agg_exprs)
    return totals.withColumn("difference", col("regular") - col("legacy"))


def legacy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily new visitors, question users and exam takers under the regular and legacy rules."""
    return compare_daily_metrics(ParquetSource(spark, data_dir))


def _select_metric(
    df: DataFrame, metric_name: str, **value_columns: Column
) -> DataFrame:
    return df.withColumns({"figure": lit(metric_name), **value_columns}).select(
        "event_date", "figure", *value_columns
    )
