"""Tests for approximate queries and ML models against exact results or post-cutoff holdout data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lyceum.functions.times import epoch_seconds
from lyceum.plans.crosscheck import equivalent_sql
from lyceum.plans.dimensions.catalog import reports_by_course
from lyceum.plans.exams.difficulty import (
    answer_correctness_model,
    predict_correctness,
    question_difficulty_fit,
)
from lyceum.plans.exams.results import approx_exam_quantiles
from lyceum.plans.learners import MODEL_CUTOFF
from lyceum.plans.learners.activity import get_study_days
from lyceum.plans.learners.dropout import dropout_risks, learner_dropout_model
from lyceum.plans.learners.recommendations import course_recommendations, recommend
from lyceum.plans.learners.segments import FEATURE_COLUMNS, learner_segments
from lyceum.plans.quality.keys import SKEW_CHECK_COLUMNS, approx_hot_keys
from lyceum.plans.registry import QUERIES
from lyceum.plans.video.paths import video_path_rank
from lyceum.plans.video.reach import approx_chapter_viewers
from lyceum.sources.inputs import ParquetSource
from tests.support import T0, assert_same_rows, connect_duckdb, collect_rows

CUTOFF = epoch_seconds(MODEL_CUTOFF)
VALID_TS_PREDICATE = "ts BETWEEN -62135596800000 AND 253402300799999"


@pytest.fixture(params=["large_dir", "hostile_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not equivalent_sql(query)]
)
def test_empty_inputs_return_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_approx_viewer_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT chapter_id, grain, date_trunc(grain, epoch_ms(ts))::DATE, count(*), count(DISTINCT mid)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM video_feed JOIN dim_video_info ON id = video_id)
        WHERE mid IS NOT NULL AND chapter_id IS NOT NULL AND {VALID_TS_PREDICATE} GROUP BY ALL ORDER BY ALL
    """).fetchall()
    estimated = collect_rows(approx_chapter_viewers(spark, data_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert all(
        abs(estimated_row[4] - exact_row[4]) <= 0.05 * exact_row[4]
        for estimated_row, exact_row in zip(estimated, exact)
    )


def test_approx_percentiles_have_rank_error_within_one_percent(spark, data_dir):
    exact_rows = connect_duckdb(data_dir).sql(r"""
        SELECT paper_id, measure, list_sort(list(text::DOUBLE))
        FROM exam_paper_feed UNPIVOT (text FOR measure IN (score, duration_sec))
        WHERE paper_id IS NOT NULL AND regexp_full_match(text, ' *[0-9]+(\.[0-9]+)? *') GROUP BY ALL
    """).fetchall()
    values = {
        (paper_id, measure): np.array(sorted_values)
        for paper_id, measure, sorted_values in exact_rows
    }
    estimates = collect_rows(approx_exam_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(values)
    for paper_id, measure, pct, count, estimate in estimates:
        ranks = np.flatnonzero(values[paper_id, measure] == estimate) + 1
        assert count == len(values[paper_id, measure])
        assert np.abs(ranks - count * pct / 100).min() <= count / 100 + 1


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    hot_keys = approx_hot_keys(spark, data_dir).collect()
    for feed, columns in SKEW_CHECK_COLUMNS.items():
        for column in columns:
            exact = (
                connect_duckdb(data_dir)
                .sql(f"SELECT {column} FROM {feed}")
                .df()[column]
                .value_counts()
            )
            rows_by_key, total = {
                row.key_value: row for row in hot_keys if row.key_name == column
            }, exact.sum()
            assert (
                set(exact.index[exact >= 0.01 * total])
                <= set(rows_by_key)
                <= set(exact.index[exact >= 0.005 * total])
            )
            assert all(
                abs(row.estimated_rows - exact[key]) <= 0.005 * total
                for key, row in rows_by_key.items()
            )
            assert all(row.total_rows == total for row in rows_by_key.values())


def test_video_ranks_match_exact_pagerank(spark, data_dir):
    events = (
        connect_duckdb(data_dir)
        .sql("SELECT uid, ts, seq, video_id FROM video_feed")
        .fetchall()
    )
    events = sorted(event for event in events if None not in event)
    video_index = {
        video: i for i, video in enumerate(sorted({event[3] for event in events}))
    }
    transition_counts = np.zeros((len(video_index), len(video_index)))
    for (user, ts, _, video), (next_user, next_ts, _, next_video) in zip(
        events, events[1:]
    ):
        if user == next_user and video != next_video and next_ts - ts <= 1_800_000:
            transition_counts[video_index[video], video_index[next_video]] += 1
    transition_matrix = np.where(
        transition_counts.sum(axis=1, keepdims=True) > 0, transition_counts, 1
    )
    transition_matrix = (
        0.85 * transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
    )
    pagerank = np.linalg.solve(
        np.eye(len(video_index)) - transition_matrix.T,
        np.full(len(video_index), 0.15 / len(video_index)),
    )
    expected = zip(
        video_index,
        transition_counts.sum(axis=0),
        transition_counts.sum(axis=1),
        pagerank,
    )
    assert_same_rows(collect_rows(video_path_rank(spark, data_dir)), expected)


def solve_exact_difficulties(data_dir: str) -> list[tuple]:
    """Return the optimal question difficulties, fitting all Rasch model parameters jointly with Newton's method."""
    responses = connect_duckdb(data_dir).sql("""
        SELECT user_id, question_id, max(is_correct IS NOT DISTINCT FROM '1') AS correct FROM exam_question_feed
        WHERE COLUMNS(['exam_id', 'user_id', 'question_id']) IS NOT NULL GROUP BY exam_id, user_id, question_id
    """).df()
    attempt_counts = pd.crosstab(responses.user_id, responses.question_id)
    correct_counts = responses.pivot_table(
        "correct", "user_id", "question_id", "sum", fill_value=0
    ).to_numpy(float)
    num_learners = len(attempt_counts)
    parameters = np.zeros(sum(attempt_counts.shape))
    for _ in range(40):
        p_correct = 1 / (
            1 + np.exp(parameters[num_learners:] - parameters[:num_learners, None])
        )
        error = attempt_counts.to_numpy() * p_correct - correct_counts
        weight = attempt_counts.to_numpy() * p_correct * (1 - p_correct)
        gradient = np.concatenate([error.sum(axis=1), -error.sum(axis=0)]) + parameters
        if np.abs(gradient).max() < 1e-6:
            return list(
                zip(
                    attempt_counts.columns,
                    attempt_counts.sum(),
                    correct_counts.sum(axis=0),
                    parameters[num_learners:],
                )
            )
        hessian = np.block(
            [
                [np.diag(weight.sum(axis=1) + 1), -weight],
                [-weight.T, np.diag(weight.sum(axis=0) + 1)],
            ]
        )
        parameters -= np.linalg.solve(hessian, gradient)
    raise AssertionError("the exact fit did not converge")


def assert_close_to_the_optimum(spark, data_dir: str) -> None:
    fitted = collect_rows(question_difficulty_fit(spark, data_dir))
    exact = solve_exact_difficulties(data_dir)
    assert [row[:3] for row in fitted] == [row[:3] for row in exact]
    assert [row[3] for row in fitted] == pytest.approx(
        [row[3] for row in exact], abs=0.02
    )
    assert [row[4] for row in fitted] == pytest.approx(
        [1 / (1 + np.exp(row[3])) for row in fitted]
    )


def test_difficulties_are_close_to_optimum(spark, data_dir):
    assert_close_to_the_optimum(spark, data_dir)


def test_difficulties_converge_for_disjoint_groups_with_many_responses(spark, site):
    rng = random.Random(4)
    correct_rates = {
        "easy": [1.0, 0.97, 0.8],
        "hard": [0.0, 0.05, 0.4],
        "mixed": [0.2, 0.5, 0.9],
    }
    answers = [
        {
            **{
                "exam_id": str(attempt),
                "user_id": f"{group} {user}",
                "question_id": f"{group} {question}",
            },
            "is_correct": str(int(rng.random() < rate ** (1 + user % 3))),
        }
        for group_size, (group, question_rates) in zip(
            (2, 3, 12), correct_rates.items()
        )
        for question, rate in enumerate(question_rates)
        for user in range(group_size)
        for attempt in range(200)
    ]
    assert_close_to_the_optimum(spark, site.deliver(exam_question_feed=answers).inputs)


def test_correctness_predictions_beat_base_rate(spark, large_dir):
    predictions = answer_correctness_model(spark, large_dir).toPandas()
    base_rate, holdout_count = connect_duckdb(large_dir).sql(f"""
        SELECT avg((is_correct IS NOT DISTINCT FROM '1')::INT) FILTER (ts < {CUTOFF}), count(*) FILTER (ts >= {CUTOFF})
        FROM exam_question_feed WHERE user_id IS NOT NULL AND question_id IS NOT NULL
    """).fetchall()[0]

    def log_loss(p_correct):
        incorrect_answers = predictions.answers - predictions.correct_answers
        return -(
            predictions.correct_answers * np.log(p_correct)
            + incorrect_answers * np.log(1 - p_correct)
        ).sum()

    assert predictions.answers.sum() == holdout_count
    assert predictions.p_correct.between(0, 1, inclusive="neither").all()
    assert log_loss(predictions.p_correct) <= 0.9 * log_loss(base_rate)


def test_dropout_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scored = learner_dropout_model(spark, large_dir).toPandas()
    num_dropouts = scored.dropped.sum()
    num_retained = (~scored.dropped).sum()
    auc = (
        scored.risk.rank()[scored.dropped].sum() - num_dropouts * (num_dropouts + 1) / 2
    ) / (num_dropouts * num_retained)
    assert auc >= 0.8
    assert scored.risk.mean() == pytest.approx(scored.dropped.mean(), abs=0.1)
    assert scored.user_id.is_unique and scored.idle_days.min() == 1


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    viewer_counts = defaultdict(int)
    events_df = reports_by_course(ParquetSource(spark, large_dir)).dropna(
        subset=["uid", "ts"]
    )
    for user, course, first_seen in (
        events_df.groupBy("uid", "course_id").agg(F.min("ts")).collect()
    ):
        (history if first_seen < CUTOFF * 1000 else holdout)[user].add(course)
        viewer_counts[course] += first_seen < CUTOFF * 1000
    for user, _, course, score in collect_rows(
        course_recommendations(spark, large_dir)
    ):
        assert course not in history[user] and all(
            score <= previous_score for _, previous_score in recommendations[user]
        )
        recommendations[user].append((course, score))
    popular_courses = sorted(
        viewer_counts, key=lambda course: (-viewer_counts[course], course)
    )
    hits = sum(
        bool(holdout[user] & set(dict(recommendations[user]))) for user in history
    )
    baseline_hits = sum(
        bool(
            holdout[user]
            & set([c for c in popular_courses if c not in history[user]][:5])
        )
        for user in history
    )
    assert all(len(dict(recommendations[user])) == 5 for user in history)
    assert hits >= 2 * baseline_hits


def test_recommendations_fall_back_to_unrelated_courses_until_exhausted(site):
    watched = {"all": "abc", "two": "ab", "also two": "ab", "loner": "d"}
    site.deliver(
        dim_video_info=[{"id": course, "chapter_id": course} for course in "abcd"],
        dim_chapter_info=[{"id": course, "course_id": course} for course in "abcd"],
        video_feed=[
            {"uid": user, "video_id": course, "ts": 0}
            for user in watched
            for course in watched[user]
        ],
    )
    recommendations = defaultdict(str)
    for user, _, course in site.query(
        course_recommendations, "uid", "place", "course_id"
    ):
        recommendations[user] += course
    assert recommendations == {
        "all": "d",
        "two": "cd",
        "also two": "cd",
        "loner": "abc",
    }


def test_post_cutoff_data_does_not_leak_into_models(spark, hostile_dir):
    source = ParquetSource(spark, hostile_dir)
    cutoff = date(2024, 1, 9)
    events_df = reports_by_course(source)
    study_days_df = get_study_days(source)
    answers_df = source.table("exam_question_feed")
    is_holdout = col("ts") >= epoch_seconds(cutoff)
    altered_answers_df = answers_df.withColumn(
        "is_correct", when(is_holdout, "1").otherwise(col("is_correct"))
    )
    cases = [
        (
            recommend,
            events_df,
            events_df.where(col("ts") < epoch_seconds(cutoff) * 1000),
            (),
        ),
        (
            dropout_risks,
            study_days_df,
            study_days_df.where(col("day") < cutoff),
            ("user_id", "risk"),
        ),
        (
            predict_correctness,
            answers_df,
            altered_answers_df,
            ("user_id", "question_id", "p_correct"),
        ),
    ]
    for model, original_df, altered_df, columns in cases:
        expected = collect_rows(model(original_df, cutoff), *columns)
        assert expected
        assert_same_rows(collect_rows(model(altered_df, cutoff), *columns), expected)


def test_segments_are_compact_and_ordered_by_increasing_activity(spark, large_dir):
    segments_df = learner_segments(spark, large_dir)
    expected_features = connect_duckdb(large_dir).sql("""
        SELECT uid, count(DISTINCT epoch_ms(ts)::DATE), count(DISTINCT video_id), sum(play_sec::INT) FROM video_feed
        WHERE COLUMNS(['uid', 'video_id', 'ts']) IS NOT NULL AND regexp_full_match(play_sec, '[0-9]{1,9}') GROUP BY uid
    """)
    assert_same_rows(
        collect_rows(segments_df, "uid", *FEATURE_COLUMNS), expected_features.fetchall()
    )
    learners = segments_df.toPandas()
    features = np.log1p(learners[list(FEATURE_COLUMNS)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(features).groupby(learners.segment).mean()
    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == learners.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(features)), learners.segment].sum()
        <= 0.2 * (features**2).sum()
    )


@pytest.mark.parametrize(
    "seconds, segments", [([30], [0]), ([30, 5], [1, 0]), ([30, 30, 30], [0, 0, 0])]
)
def test_segment_count_is_limited_by_distinct_feature_vectors(site, seconds, segments):
    events = [
        {"uid": str(n), "video_id": "v", "play_sec": str(play_sec), "ts": T0}
        for n, play_sec in enumerate(seconds)
    ]
    actual = site.deliver(video_feed=events).query(learner_segments, "uid", "segment")
    assert [segment for _, segment in actual] == segments
