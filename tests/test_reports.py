"""Test reports against hand-computed results, including window boundaries and tied timestamps."""

from __future__ import annotations

from datetime import date

from lyceum.functions.times import DAY, HOUR, WEEK
from lyceum.plans.dimensions.exam_lookups import exam_lookup_fresh_stream
from lyceum.plans.dimensions.users import user_dim_history
from lyceum.plans.learners.erasure import erase_closed_accounts
from lyceum.plans.learners.feedback import track_course_feedback
from lyceum.plans.learners.preparation import watch_time_before_exam
from lyceum.plans.quality.migration import legacy_differences
from lyceum.plans.quality.rejects import summary_rejects
from lyceum.plans.traffic.journeys import page_transitions, purchase_funnel
from lyceum.plans.video.coverage import video_peak_concurrency
from lyceum.plans.video.dashboard import viewers_today_stream
from lyceum.plans.video.reach import course_rolling_viewers
from lyceum.sources.inputs import read_table
from tests.support import T0, make_change_line, make_event_line, collect_rows

CATALOGUE = {
    "dim_video_info": [{"id": video, "chapter_id": "chapter"} for video in "vw"],
    "dim_chapter_info": [{"id": "chapter", "course_id": "c"}],
    "dim_test_paper": [{"id": "p", "course_id": "c", "paper_title": "Stored"}],
    "dim_course_info": [{"id": "c", "course_name": "Course"}],
}
MONDAY = date(2024, 1, 1)


def make_report(
    offset_sec: float, play_sec: int | str = 10, mid: str = "m", video: str = "v"
) -> dict:
    return {
        "mid": mid,
        "uid": "u",
        "video_id": video,
        "play_sec": str(play_sec),
        "ts": round((T0 + offset_sec) * 1000),
    }


def make_exam(offset_sec: int = 0, **overrides) -> dict:
    return {
        "user_id": "u",
        "paper_id": "p",
        "score": "80",
        "duration_sec": "60",
        "ts": T0 + offset_sec,
        **overrides,
    }


def test_funnel_steps_must_be_strictly_ordered_within_one_day(site):
    paths = {
        "buyer": [
            ("cart", 0),
            ("course_detail", 1),
            ("cart", 2),
            ("home", 3),
            ("checkout", 4),
            ("payment", 5),
        ],
        "same instant": [("course_detail", 0), ("cart", 0), ("checkout", 1)],
        "skips a step": [("course_detail", 0), ("cart", 1), ("payment", 2)],
        "at midnight": [("course_detail", DAY - 1), ("cart", DAY)],
    }
    course = {"item_type": "course_id", "item": "c"}
    site.deliver(
        ods_log=[
            make_event_line(mid, offset, page={**course, "page_id": page_id})
            for mid in paths
            for page_id, offset in paths[mid]
        ]
    )
    assert site.query(purchase_funnel) == [(MONDAY, "c", 4, 2, 1, 1, 0.25)]


def test_page_transitions_include_thirty_minute_boundary_and_break_ties_by_arrival(
    site,
):
    views = [("b", 0), ("a", 0), ("b", 0), ("b", 1800), ("a", 3600.001)]
    site.deliver(
        ods_log=[
            make_event_line("m", offset, page={"page_id": page_id})
            for page_id, offset in views
        ]
    )
    assert site.query(page_transitions) == [
        ("a", None, 1, 1, 0.5, None),
        ("a", "b", 1, 1, 0.5, 1_800_000),
        ("b", None, 1, 1, 0.5, None),
        ("b", "a", 1, 1, 0.5, 0),
    ]


def test_watch_time_window_includes_seven_day_boundary_and_excludes_exam_time(site):
    reports = [
        make_report(-0.001, 1),
        make_report(0, 2),
        make_report(0, 2),
        make_report(WEEK - 0.001, 8, video="w"),
        make_report(WEEK, 16),
    ]
    site.deliver(
        **CATALOGUE,
        video_feed=[*reports, make_report(5, "-3")],
        exam_paper_feed=[make_exam(WEEK), make_exam(-1)],
    )
    assert site.query(watch_time_before_exam, "watch_sec", "videos", "idle_ms") == [
        (0, 0, None),
        (12, 2, 1),
    ]


def test_peak_concurrency_deduplicates_devices_and_splits_playback_at_hour_boundaries(
    site,
):
    reports = [
        make_report(HOUR + 10, 30),
        make_report(HOUR + 5, 10),
        make_report(HOUR, 5, "n"),
        make_report(HOUR + 20, 10, "o"),
    ]
    first_hour_ms = T0 * 1000
    second_hour_ms = (T0 + HOUR) * 1000
    site.deliver(video_feed=[*reports, make_report(HOUR, 0, "idle")])
    assert site.query(video_peak_concurrency) == [
        (first_hour_ms, 2, second_hour_ms - 5000, 25_000),
        (second_hour_ms, 1, second_hour_ms, 20_000),
    ]


def test_user_history_orders_by_event_time_then_arrival_and_allows_zero_length_versions(
    site,
):
    levels = [(20, "3"), (10, "2"), (10, None), (5, "1"), (30, "3")]
    changes = [
        make_change_line("user_info", "update", T0 + offset, id=1, user_level=level)
        for offset, level in levels
    ]
    site.deliver(
        dim_user_info=[{"id": "1", "user_level": "1"}],
        ods_db=[*changes, make_change_line("user_info", "delete", id=1)],
    )
    assert site.query(
        user_dim_history, "version_no", "user_level", "valid_from", "valid_to"
    ) == [
        (1, "1", None, T0 + 10),
        (2, "2", T0 + 10, T0 + 10),
        (3, None, T0 + 10, T0 + 20),
        (4, "3", T0 + 20, None),
    ]


def test_cumulative_viewers_fill_gaps_between_first_and_last_active_hour(site):
    site.deliver(
        video_feed=[
            make_report(23 * HOUR),
            make_report(23 * HOUR, 5, "n"),
            make_report(22 * HOUR - 0.001),
            make_report(0, "1.5"),
        ]
    )
    assert site.query(viewers_today_stream) == [
        (MONDAY, 21, 1, 10),
        (MONDAY, 22, 1, 10),
        (MONDAY, 23, 2, 25),
    ]


def test_exam_lookup_uses_paper_version_as_of_arrival_regardless_of_event_time(site):
    exam_insert = make_change_line("test_exam", paper_id="p")
    paper_update = make_change_line(
        "test_paper", "update", T0 + WEEK, id="p", course_id="d"
    )
    lines = [
        exam_insert,
        paper_update,
        make_change_line("test_paper", "delete", id="p"),
        exam_insert,
        make_change_line("test_exam", paper_id="unknown"),
    ]
    site.deliver(ods_db=lines, **CATALOGUE)
    assert site.query(
        exam_lookup_fresh_stream,
        "seq",
        "course_id",
        "paper_title",
        "origin",
        "version_seq",
    ) == [
        (1, "c", "Stored", "stored", None),
        (4, "d", None, "change", 2),
        (5, None, None, "missing", None),
    ]


def test_rolling_week_includes_six_preceding_days_but_not_seventh(site):
    visits = [(0, "m"), (0, "m"), (6, "n"), (7, "o"), (20, "m")]
    site.deliver(
        **CATALOGUE,
        video_feed=[make_report(day * DAY, "any", mid) for day, mid in visits],
    )
    actual = [
        (day.day, *counts) for _, day, *counts in site.query(course_rolling_viewers)
    ]
    assert actual == [
        (1, 1, 1, 1, 1),
        (7, 1, 2, 2, 1),
        (8, 1, 2, 3, 1),
        (21, 1, 1, 3, 0),
    ]


def test_legacy_rules_miss_first_visit_count_every_answer_and_deduplicate_exam_takers_across_days(
    site,
):
    answers = [{"question_id": "q", "user_id": "u", "ts": T0}] * 3
    site.deliver(
        **CATALOGUE,
        exam_question_feed=answers,
        exam_paper_feed=[make_exam(), make_exam(DAY)],
    )
    site.deliver(ods_log=[make_event_line("m", 0, "1")])
    assert [(day.day, *rest) for day, *rest in site.query(legacy_differences)] == [
        (1, "exam_takers", 1, 1, 0),
        (1, "new_visitors", 1, 0, 1),
        (1, "question_users", 1, 3, -2),
        (2, "exam_takers", 1, 0, 1),
    ]


def test_rejected_rows_count_under_first_failed_check_per_summary(site):
    exams = [
        make_exam(),
        make_exam(paper_id=None, score="NaN"),
        make_exam(score="NaN"),
        make_exam(duration_sec="12:40"),
    ]
    site.deliver(
        **CATALOGUE,
        exam_paper_feed=exams,
        exam_question_feed=[],
        video_feed=[make_report(0), make_report(0, "1.5")],
    )
    assert site.query(summary_rejects) == [
        ("chapter_viewing", "bad_play_sec", 1, 0.5),
        ("course_exams", "bad_duration", 1, 0.25),
        ("course_exams", "bad_score", 1, 0.25),
        ("course_exams", "no_course", 1, 0.25),
        ("paper_scores", "bad_score", 1, 0.25),
        ("paper_scores", "no_paper", 1, 0.25),
    ]


def test_feedback_counts_reviewer_until_last_review_is_deleted_and_ignores_stale_changes(
    site,
):
    def apply_changes(*changes):
        shared_fields = {"user_id": 7, "course_id": "c"}
        lines = [
            make_change_line("review_info", op, T0 + offset, **shared_fields, **data)
            for op, offset, data in changes
        ]
        feedback_df = track_course_feedback(site.deliver(ods_db=lines).job()).read()
        return collect_rows(
            feedback_df, "course_name", "reviewers", "ratings", "average_stars"
        )

    site.deliver(**CATALOGUE)
    first_review = {"id": 1, "review_stars": 5}
    second_review = {"id": 2, "review_stars": 2}
    assert apply_changes(("insert", 0, first_review), ("insert", 0, second_review)) == [
        ("Course", 1, 2, 3.5)
    ]
    assert apply_changes(
        ("update", 9, {**first_review, "deleted": "1"}), ("update", 5, first_review)
    ) == [("Course", 1, 1, 2.0)]
    assert apply_changes(("delete", 0, second_review)) == []


def test_erasure_removes_only_currently_deleted_accounts_and_output_is_readable_as_input(
    spark, site
):
    account_changes = [
        ("delete", 0, "u"),
        ("update", -5, "u"),
        ("delete", 0, "back"),
        ("insert", 0, "back"),
    ]
    lines = [
        make_change_line("user_info", op, T0 + offset, id=user_id)
        for op, offset, user_id in account_changes
    ]
    truncated_line = make_change_line("cart_info", user_id="u")[:-1]
    site.deliver(
        ods_db=[
            *lines,
            make_change_line("cart_info", id="back", user_id="u"),
            make_change_line("cart_info", id="u"),
            truncated_line,
        ],
        ods_log=['{"common":{"uid":"u"}}', make_event_line("u")],
        dim_user_info=[{"id": "u"}, {"id": "back"}],
        video_feed=[make_report(0), make_report(0)],
        exam_paper_feed=[make_exam(user_id=None)],
        exam_question_feed=[],
    )
    assert collect_rows(erase_closed_accounts(site.job()).read()) == [
        ("dim_user_info", 2, 1, 1, 1),
        ("exam_paper_feed", 1, 0, 1, 0),
        ("exam_question_feed", 0, 0, 0, 0),
        ("ods_db", 7, 3, 4, 1),
        ("ods_log", 2, 1, 1, 1),
        ("video_feed", 2, 2, 0, 1),
    ]
    assert collect_rows(
        read_table(spark, f"{site.job().target}/erased", "dim_user_info"), "id"
    ) == [("back",)]
