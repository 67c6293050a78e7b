"""Tests for live mode: the watermark closes windows, each window is published once, and late rows are dropped."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lyceum.functions.times import DAY
from lyceum.plans.changelog.facts import publish_exam_facts
from lyceum.plans.crosscheck import equivalent_sql
from lyceum.plans.exams.course_stats import publish_course_exams
from lyceum.plans.exams.paper_scores import publish_paper_scores
from lyceum.plans.registry import QUERIES, STREAMING_JOBS
from lyceum.plans.traffic.visits import publish_visits
from lyceum.sources.schemas import SCHEMAS
from tests.support import (
    T0,
    PipelineHarness,
    make_change_line,
    computed_ahead,
    connect_duckdb,
    make_event_line,
    collect_rows,
)

WINDOWED_JOBS = {
    "paper_scores": "paper_score_job",
    "question_stats": "question_stats_job",
    "course_exams": "course_exam_job",
    "chapter_viewing": "chapter_video_job",
    "legacy_course_exams": "course_exam_as_coded",
    "legacy_question_stats": "question_stats_as_coded",
    "legacy_chapter_viewing": "chapter_video_as_coded",
    "answer_check": "exam_answers_join_stream",
    "trending_videos": "trending_videos_stream",
    "error_bursts": "error_burst_stream",
    "visits": "visit_sessions_stream",
}


def make_exam(day_offset: float, score: str = "80", **fields) -> dict:
    return {
        "paper_id": "p",
        "user_id": "u",
        "score": score,
        "duration_sec": "60",
        "ts": T0 + int(day_offset * DAY),
        **fields,
    }


@pytest.fixture(scope="module")
def live_answers(request, spark, sample_dir, tmp_path_factory):
    sample = {
        name: pq.read_table(Path(sample_dir) / f"{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    paper_id = next(row["id"] for row in sample["dim_test_paper"] if row["course_id"])
    video_id = next(row["id"] for row in sample["dim_video_info"] if row["chapter_id"])
    now = int(time.time())
    site = PipelineHarness(spark, tmp_path_factory.mktemp("live")).deliver(**sample)
    site.deliver(
        exam_paper_feed=[
            make_exam(0, seq=2**62, exam_id="e", paper_id=paper_id, ts=now)
        ],
        exam_question_feed=[
            {"exam_id": "e", "question_id": "q", "user_id": "u", "ts": now}
        ],
        video_feed=[
            {
                "seq": 2**62,
                "mid": "m",
                "video_id": video_id,
                "play_sec": "30",
                "ts": now * 1000,
            }
        ],
        ods_log=[make_event_line("m", now - T0)],
    )

    def compute_actual_and_expected(name: str):
        table = STREAMING_JOBS[name](site.job(name, live=True))
        with connect_duckdb(sample_dir) as connection:
            expected = connection.sql(equivalent_sql(QUERIES[WINDOWED_JOBS[name]]))
            return collect_rows(table.read(), *expected.columns), expected.fetchall()

    with computed_ahead(request, compute_actual_and_expected) as results:
        yield results


def test_daily_window_closes_when_next_day_starts_and_drops_late_rows(site):
    def run_job(*exams):
        table = publish_paper_scores(
            site.deliver(exam_paper_feed=exams).job(live=True, max_ahead=DAY)
        )
        return collect_rows(table.read(), "stt", "cheer_up", "better_up", "super_up")

    assert (
        run_job(make_exam(0.1, "10"), make_exam(0.2, "NaN"), make_exam(500_000)) == []
    )
    assert run_job(make_exam(0.05, "99"), make_exam(1)) == [
        ("2024-01-01 00:00:00", 1, 0, 1)
    ]
    assert run_job(make_exam(0.9), make_exam(1.5), make_exam(3)) == [
        ("2024-01-01 00:00:00", 1, 0, 1),
        ("2024-01-02 00:00:00", 0, 2, 0),
    ]
    assert collect_rows(site.job().quarantine.read(), "seq", "reason") == [
        (2, "bad_score"),
        (3, "future_ts"),
    ]


def test_future_timestamps_are_accepted_when_max_ahead_is_unset(site):
    job = site.deliver(exam_paper_feed=[make_exam(500_000), make_exam(500_001)]).job(
        live=True
    )
    assert collect_rows(publish_paper_scores(job).read(), "stt", "better_up") == [
        ("3392-12-14 00:00:00", 1)
    ]


def test_allowed_lateness_keeps_daily_window_open(site):
    job = site.job(live=True, lateness="6 hours")
    for exams in (
        [make_exam(0.5), make_exam(1.1)],
        [make_exam(0.6)],
        [make_exam(1.3)],
        [make_exam(0.7)],
    ):
        site.deliver(exam_paper_feed=exams)
        table = publish_paper_scores(job)
    assert collect_rows(table.read(), "stt", "better_up") == [
        ("2024-01-01 00:00:00", 2)
    ]
    assert abs(table.read().first().ts / 1000 - time.time()) < 600


def test_visit_session_survives_restart_and_closes_after_exactly_thirty_idle_minutes(
    site,
):
    def run_job(*lines):
        visits_df = publish_visits(site.deliver(ods_log=lines).job(live=True)).read()
        return [
            (start_ts / 1000 - T0, line_count)
            for start_ts, line_count in collect_rows(
                visits_df, "start_ts", "line_count"
            )
        ]

    assert run_job(make_event_line("m", 0), make_event_line("m", 100)) == []
    closed_visits = run_job(
        make_event_line("m", 1899.999),
        make_event_line("m", 3699.999),
        make_event_line("other", DAY),
    )
    assert closed_visits == [(0, 3), (pytest.approx(3699.999), 1)]


def test_running_job_picks_up_new_rows_and_dimension_changes(spark, site):
    def process_all_available():
        queries = {query.name: query for query in spark.streams.active}
        for name in ("courses.main", "courses.close"):
            queries[name].processAllAvailable()

    site.deliver(
        dim_test_paper=[{"id": "p", "course_id": "c"}],
        dim_course_info=[],
        exam_paper_feed=[make_exam(0)],
    )
    table = publish_course_exams(
        site.job("courses", live=True, every="100 milliseconds")
    )
    try:
        process_all_available()
        site.deliver(dim_test_paper=[{"id": "new", "course_id": "d"}])
        site.deliver(dim_course_info=[{"id": "d", "course_name": "D"}])
        site.deliver(exam_paper_feed=[make_exam(0.5, paper_id="new"), make_exam(1)])
        process_all_available()
    finally:
        for query in spark.streams.active:
            query.stop()
    assert collect_rows(table.read(), "course_id", "course_name") == [
        ("c", None),
        ("d", "D"),
    ]


def test_rejects_restarts_that_would_lose_data(site):
    publish_paper_scores(site.deliver(exam_paper_feed=[make_exam(0)]).job())
    with pytest.raises(ValueError, match="catch-up mode"):
        publish_paper_scores(site.job(live=True))
    with pytest.raises(StreamingQueryException, match="another progress record"):
        publish_paper_scores(site.job(checkpoint=str(site.root / "fresh")))
    publish_exam_facts(
        site.deliver(ods_db=[make_change_line("test_exam", id=1)]).job("facts")
    )
    with pytest.raises(ValueError, match="another progress record"):
        publish_exam_facts(site.job("renamed"))
    with pytest.raises(ValueError, match="another target"):
        publish_paper_scores(site.job(target=str(site.root / "elsewhere")))
