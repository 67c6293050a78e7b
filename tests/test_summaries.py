"""Example-based tests for the exam and video summaries, including repairs and backfills."""

from __future__ import annotations

import random
from itertools import combinations

from lyceum.functions.times import MAX_EPOCH_SECONDS_EXCLUSIVE, DAY, HOUR
from lyceum.plans.exams.answer_check import exam_answers_join_stream
from lyceum.plans.exams.copying import (
    answer_copy_suspects,
    find_candidate_pairs,
    extract_sheet_mistakes,
    compute_signatures,
)
from lyceum.plans.exams.course_stats import (
    backfill_course_exams,
    course_exam_as_coded,
    course_exam_job,
)
from lyceum.plans.exams.paper_scores import BANDS, paper_score_job
from lyceum.plans.exams.question_stats import (
    backfill_local_question_stats,
    question_stats_as_coded,
    question_stats_job,
)
from lyceum.plans.exams.regrades import track_regrades
from lyceum.plans.exams.score_repair import repair_paper_scores
from lyceum.plans.quality.late_rows import collect_late_rows
from lyceum.plans.video.chapter_stats import (
    backfill_chapter_viewing,
    chapter_video_as_coded,
    chapter_video_job,
)
from lyceum.plans.video.plays import video_play_marks_stream
from lyceum.sources.inputs import read_table
from tests.support import T0, make_change_line, make_event_line, collect_rows


def make_exam(
    day_offset: int,
    score: str = "80",
    user_id: str = "u",
    duration_sec: int = 60,
    paper: str = "p",
) -> dict:
    return {
        "paper_id": paper,
        "user_id": user_id,
        "score": score,
        "duration_sec": str(duration_sec),
        "ts": T0 + day_offset * DAY,
    }


def make_wrong_answers(sheets: dict[tuple, set]) -> list[dict]:
    return [
        {"paper_id": "p", "user_id": user_id, "exam_id": exam_id, "ts": T0 + offset}
        | {"question_id": str(question), "answer": answer, "is_correct": "0"}
        for (user_id, exam_id, offset), mistakes in sheets.items()
        for question, answer in mistakes
    ]


def test_score_bands_use_single_precision(site):
    scores = ["-1", "NaN", "74.9", "75", "94.9", "94.9999999", "95", "110"]
    site.deliver(
        exam_paper_feed=[
            *(make_exam(0, score) for score in scores),
            make_exam(0, "-5", paper="only negative"),
        ]
    )
    assert site.query(paper_score_job) == [
        ("2024-01-01 00:00:00", "2024-01-02 00:00:00", "p", 1, 2, 3)
    ]


def test_question_stats_count_distinct_users_except_under_legacy_rules(site):
    attempts = [("u", "1"), ("u", "0"), ("v", "true")]
    answers = [
        {"question_id": "q", "user_id": user_id, "is_correct": is_correct, "ts": T0}
        for user_id, is_correct in attempts
    ]
    site.deliver(exam_question_feed=answers)
    columns = ("correct_count", "answer_times", "correct_uct", "answer_uct", "rate")
    assert site.query(question_stats_job, *columns) == [(1, 3, 1, 2, 1 / 2)]
    assert site.query(question_stats_as_coded, *columns) == [(1, 3, 1, 3, 1 / 3)]


def test_retakes_under_regular_and_legacy_rules(site):
    exams = [
        make_exam(0, "60", "u", 100),
        make_exam(0, "80", "u", 50),
        make_exam(0, "40", "v", 30),
        make_exam(1, "90", "u", 70),
    ]
    site.deliver(
        exam_paper_feed=exams,
        dim_test_paper=[{"id": "p", "course_id": "c"}],
        dim_course_info=[],
    )
    metric_columns = ("number_exam", "average_score", "average_duration")
    assert site.query(course_exam_job, *metric_columns) == [(1, 90, 70), (2, 60, 40)]
    legacy_rows = site.query(
        course_exam_as_coded, *metric_columns, "total_score", "total_duration"
    )
    assert legacy_rows == [(0, None, None, 90, 20), (2, 90, 40, 180, 80)]


def test_play_flags_and_chapter_metrics(site):
    views_by_device = {
        "m": [("a", 30), ("a", 5), ("b", 6), ("b", 7), ("a", 21), ("b", 3)],
        "n": [("a", 20), ("b", 5)],
    }
    reports = [
        {"mid": mid, "video_id": video, "play_sec": str(seconds), "ts": T0 * 1000}
        for mid, views in views_by_device.items()
        for video, seconds in views
    ]
    videos = [{"id": video, "chapter_id": "c"} for video in "ab"]
    site.deliver(
        video_feed=reports,
        dim_video_info=videos,
        dim_chapter_info=[{"id": "c", "chapter_name": "One"}],
    )
    assert [play for _, play in site.query(video_play_marks_stream, "seq", "play")] == [
        1,
        0,
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    assert site.query(chapter_video_job)[0][2:] == ("c", "One", 3, 97, 2, 48.5)


def test_regrades_retract_previous_counts_and_delete_papers_without_exams(site):
    def apply_change(op: str, offset_sec: int, **data):
        line = make_change_line("test_exam", op, T0 + offset_sec, id=1, **data)
        return collect_rows(track_regrades(site.deliver(ods_db=[line]).job()).read())

    assert apply_change("insert", 0, paper_id="p", score=50) == [("p", 1, 0, 0, 0)]
    assert apply_change("update", 9, paper_id="q", score=99) == [("q", 0, 0, 1, 1)]
    assert apply_change("update", 5, paper_id="p", score=80) == [("q", 0, 0, 1, 1)]
    assert apply_change("delete", 9) == []


def test_repair_rewrites_only_partitions_with_new_late_exams(site):
    def run_repair(*exams):
        scores_df = repair_paper_scores(
            site.deliver(exam_paper_feed=exams).job()
        ).read()
        metrics = [
            (row[0].day, *row[1:])
            for row in collect_rows(scores_df, "event_date", *BANDS, "late_count")
        ]
        return metrics, {
            path for path in scores_df.inputFiles() if "2024-01-03" not in path
        }

    initial_metrics, initial_files = run_repair(
        make_exam(0), make_exam(1), make_exam(2), make_exam(1, "10")
    )
    assert initial_metrics == [(1, 0, 1, 0, 0), (2, 1, 1, 0, 1), (3, 0, 1, 0, 0)]
    assert run_repair() == (initial_metrics, initial_files)
    updated_metrics, updated_files = run_repair(make_exam(1, "99"), make_exam(2))
    assert updated_metrics == [(1, 0, 1, 0, 0), (2, 1, 1, 1, 2), (3, 0, 2, 0, 0)]
    assert ["2024-01-01" in path for path in initial_files & updated_files] == [True]


def test_late_rows_are_stored_in_full_for_replay(site):
    tables = collect_late_rows(
        site.deliver(
            exam_paper_feed=[make_exam(1), make_exam(0, "late")], video_feed=[]
        ).job()
    )
    late_df = tables["exam_paper_feed"].read()
    assert collect_rows(late_df, "user_id", "score", "ts", "behind_ms") == [
        ("u", "late", T0, DAY * 1000)
    ]


def test_local_day_backfill_applies_utc_offset_and_overwrites_on_rerun(site):
    for hour in (4, 5):
        site.deliver(
            exam_question_feed=[
                {"question_id": "q", "user_id": "u", "ts": T0 + hour * HOUR}
            ]
        )
        table = backfill_local_question_stats(site.job(), utc_offset=-5 * HOUR)
    expected = [
        ("2023-12-31 00:00:00", T0 - 19 * HOUR, 1),
        ("2024-01-01 00:00:00", T0 + 5 * HOUR, 1),
    ]
    assert collect_rows(table.read(), "stt", "start_ts", "answer_times") == expected


def test_backfills_use_updated_dimensions_quarantine_rejects_and_are_idempotent(site):
    changes = [
        make_change_line(
            "test_exam", paper_id=1, user_id=7, score=score, duration_sec=60
        )
        for score in (80, "absent")
    ]
    changes += [
        make_change_line("test_paper", "update", id=1, course_id="new"),
        make_change_line("video_info", id=1, chapter_id="new"),
    ]
    lines = [
        make_event_line("m", appVideo={"video_id": video, "play_sec": 30})
        for video in (1, 2)
    ]
    site.deliver(
        ods_db=changes,
        ods_log=[*lines, None],
        dim_test_paper=[{"id": "1", "course_id": "old"}],
    )
    site.deliver(dim_course_info=[], dim_video_info=[], dim_chapter_info=[])
    exams_job = site.job("exams")
    viewing_job = site.job("viewing")
    for _ in range(2):
        assert collect_rows(
            backfill_course_exams(exams_job).read(), "course_id", "number_exam"
        ) == [("new", 1)]
        assert collect_rows(
            backfill_chapter_viewing(viewing_job).read(),
            "chapter_id",
            "number_playback",
        ) == [("new", 1)]
    assert collect_rows(exams_job.quarantine.read(), "score", "reason") == [
        ("absent", "bad_score")
    ]
    assert collect_rows(viewing_job.quarantine.read(), "video_id", "reason") == [
        (None, "empty"),
        ("2", "no_chapter"),
    ]


def test_copy_suspects_match_all_pairs_comparison_across_sheet_sizes(site):
    rng, sheets = random.Random(6), {}
    for size in [*range(2, 32), 54, 57, 110, 300]:
        base_mistakes = {
            (question, rng.choice("ABCD")) for question in rng.sample(range(400), size)
        }
        for copy_index in range(7):
            dropped = rng.sample(sorted(base_mistakes), rng.randint(0, size // 6 + 1))
            added = {
                (question, "E")
                for question in rng.sample(range(400), rng.randint(0, size // 8))
            }
            sheet_key = (
                rng.choice("uvwxyz"),
                f"{size}-{copy_index}",
                rng.choice([0, 90, 180, 181]),
            )
            sheets[sheet_key] = base_mistakes - set(dropped) | added
    expected = [
        (*a[:2], *b[:2], len(sheets[a] & sheets[b]))
        for a, b in combinations(sorted(sheets), 2)
        if a[0] != b[0] and abs(a[2] - b[2]) <= 180
        if len(sheets[a] & sheets[b]) >= max(3, 0.75 * len(sheets[a] | sheets[b]))
    ]
    site.deliver(exam_question_feed=make_wrong_answers(sheets))
    assert len(expected) > 100
    assert (
        site.query(
            answer_copy_suspects,
            "user_a",
            "exam_a",
            "user_b",
            "exam_b",
            "shared_mistakes",
        )
        == expected
    )


def test_burst_of_simultaneous_sheets_yields_few_candidate_pairs(spark, site):
    rng = random.Random(8)
    sheets = {
        (str(user_id), "e", 0): set(
            zip(rng.sample(range(10), rng.randint(3, 7)), rng.choices("ABCD", k=7))
        )
        for user_id in range(2000)
    }
    sheets |= {
        ("demo", str(copy_index), 0): {(1, "X"), (2, "X"), (3, "X")}
        for copy_index in range(1000)
    }
    answers_df = read_table(
        spark,
        site.deliver(exam_question_feed=make_wrong_answers(sheets)).inputs,
        "exam_question_feed",
    )
    total_pairs = len(sheets) * (len(sheets) - 1) / 2
    assert (
        find_candidate_pairs(
            compute_signatures(extract_sheet_mistakes(answers_df))
        ).count()
        < 0.02 * total_pairs
    )


def test_sheets_sharing_fewer_than_three_mistakes_are_not_candidates(spark, site):
    unique_mistakes = {
        (str(user_id), "e", 0): {
            (question, str(user_id)) for question in range(1 + user_id % 30)
        }
        for user_id in range(600)
    }
    sheets = {
        sheet_key: mistakes | {(98, "X"), (99, "X")}
        for sheet_key, mistakes in unique_mistakes.items()
    }
    answers_df = read_table(
        spark,
        site.deliver(exam_question_feed=make_wrong_answers(sheets)).inputs,
        "exam_question_feed",
    )
    assert (
        find_candidate_pairs(
            compute_signatures(extract_sheet_mistakes(answers_df))
        ).count()
        == 0
    )


def test_legacy_chapter_metrics_double_until_overflow(site):
    play_seconds = {
        "few": [30, 5, 5],
        "short": [5, 30],
        "edge": [30] * 64,
        "many": [30] * 65,
    }
    reports = [
        (name, str(seconds)) for name in play_seconds for seconds in play_seconds[name]
    ]
    site.deliver(
        video_feed=[
            {"mid": name, "video_id": name, "play_sec": seconds, "ts": T0 * 1000}
            for name, seconds in reports
        ],
        dim_video_info=[{"id": name, "chapter_id": name} for name in play_seconds],
        dim_chapter_info=[{"id": "few", "chapter_name": "Few"}, {"id": "short"}],
    )
    assert [row[2:] for row in site.query(chapter_video_as_coded)] == [
        ("edge", None, 64, -(2**63), 1920, -(2**63), -1920 / 2**63),
        ("few", "Few", 3, 4, 40, 4, 10.0),
        ("many", None, 65, 0, 1950, 0, None),
        ("short", "null", 2, 0, 35, 2, 17.5),
    ]


def test_exams_join_answers_within_one_minute_including_extreme_timestamps(site):
    timestamps = [
        T0,
        T0 * 1000,
        2**63 - 62,
        -(2**63) + 61,
        MAX_EPOCH_SECONDS_EXCLUSIVE - 2 * DAY,
    ]
    site.deliver(
        exam_paper_feed=[{"exam_id": "e", "score": "2", "ts": ts} for ts in timestamps],
        exam_question_feed=[
            {"exam_id": "e", "score": "1", "ts": ts + offset}
            for ts in timestamps
            for offset in (-61, -60, 60, 61)
        ],
    )
    assert site.query(exam_answers_join_stream, "answers", "status") == [
        (2, "ok")
    ] * len(timestamps)
