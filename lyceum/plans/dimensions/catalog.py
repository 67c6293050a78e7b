"""Lookups along the catalogue hierarchy: a video belongs to a chapter, and a chapter or a paper to a course."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lyceum.operators.lookup import enrich
from lyceum.operators.rows import all_not_null
from lyceum.sources.inputs import Source


def reports_by_course(source: Source) -> DataFrame:
    """Return player reports with ``chapter_id`` and ``course_id``, dropping those whose video has no course."""
    # Join each stored table directly so Spark knows its size; pre-joining the two would hide that they are small.
    reports = enrich(
        source.table("video_feed"),
        source.table("dim_video_info"),
        "video_id",
        "chapter_id",
    )
    chapters_with_course = source.table("dim_chapter_info").where(
        all_not_null("course_id")
    )
    return enrich(
        reports, chapters_with_course, "chapter_id", "course_id", missing="drop"
    )


def exams_by_course(source: Source) -> DataFrame:
    """Return exams with ``course_id``, dropping those whose paper has no course."""
    papers_with_course = source.table("dim_test_paper").where(all_not_null("course_id"))
    return enrich(
        source.table("exam_paper_feed"),
        papers_with_course,
        "paper_id",
        "course_id",
        missing="drop",
    )


def with_course_name(
    df: DataFrame, courses: DataFrame, after: str = "course_id"
) -> DataFrame:
    """Insert ``course_name`` after the column named by ``after``. Call this last, when the row count is small."""
    position = df.columns.index(after) + 1
    enriched = enrich(df, courses, "course_id", "course_name")
    return enriched.select(
        *df.columns[:position], "course_name", *df.columns[position:]
    )
