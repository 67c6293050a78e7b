"""Test how many times jobs scan a micro-batch, and that shared scans preserve malformed and edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql.streaming import StreamingQuery

from lyceum.functions.times import DAY
from lyceum.plans.dimensions.sync import read_dimension_cells, sync_dimensions
from lyceum.plans.exams.course_stats import publish_course_exams
from lyceum.plans.traffic.split import split_traffic, build_traffic_index
from lyceum.plans.video.chapter_stats import publish_chapter_viewing
from lyceum.streaming.job import Batch
from tests.support import (
    T0,
    make_change_line,
    make_event_line,
    collect_rows,
    make_rule_line,
)

EXAM = {
    "seq": 1,
    "exam_id": "e",
    "user_id": "u",
    "paper_id": "p",
    "score": "80",
    "duration_sec": "60",
    "ts": T0,
}
REPORT = {
    "seq": 1,
    "mid": "m",
    "channel": "web",
    "video_id": "v",
    "play_sec": "30",
    "ts": T0 * 1000,
}


@pytest.fixture
def rows_read(monkeypatch) -> list[int]:
    """Record the input row count of each finished run. Spark counts a row again every time its batch is scanned."""
    counts = []
    original_await = StreamingQuery.awaitTermination

    def await_and_count(query: StreamingQuery) -> None:
        original_await(query)
        counts.append(sum(progress.numInputRows for progress in query.recentProgress))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_count)
    return counts


def test_traffic_split_scans_log_twice_and_preserves_edge_case_lines(site, rows_read):
    # The malformed lines are synthetic test data.
    new_visitor_line = make_event_line("m", DAY, "1", page={})
    duplicate = {"seq": 100, "payload": new_visitor_line}
    escaped_line = make_event_line("é", 0, None, page={})
    lines = [
        make_event_line("m", 0, "1", page={}),
        escaped_line,
        make_event_line("n", 0, "0", page={}),
        duplicate,
        duplicate,
    ]
    lines += [None, "", new_visitor_line[:-1], make_event_line(None, 0, "1", page={})]
    job = site.deliver(ods_log=lines).job()
    expected = [(1, "m", "1"), (2, "é", None), (3, "n", "0"), *[(100, "m", "0")] * 4]
    assert (
        collect_rows(build_traffic_index(split_traffic(job)), "seq", "mid", "is_new")
        == expected
    )
    expected_rejects = [
        (None, "empty"),
        ("", "empty"),
        (new_visitor_line[:-1], "not_object"),
        (lines[-1], "no_mid"),
    ]
    assert collect_rows(job.quarantine.read(), "payload", "reason") == expected_rejects

    site.deliver(ods_log=[])
    assert (
        collect_rows(build_traffic_index(split_traffic(job)), "seq", "mid", "is_new")
        == expected
    )
    assert rows_read == [2 * len(lines), 0]


def test_new_visitor_payloads_are_not_cached_in_memory(site, monkeypatch):
    cached_rows, original_keep = [], Batch.keep

    def keep_and_record(batch, df):
        original_keep(batch, df)
        cached_rows.extend(df.collect() if df.storageLevel.useMemory else [])
        return df

    monkeypatch.setattr(Batch, "keep", keep_and_record)
    split_traffic(
        site.deliver(
            ods_log=[
                make_event_line("m", day * DAY, "1", page={"page_id": "bulky"})
                for day in (0, 1)
            ]
        ).job()
    )
    assert cached_rows and "bulky" not in str(cached_rows)


@pytest.mark.parametrize(
    ("publish", "feed", "row", "key", "reason", "figure", "expected"),
    [
        (
            publish_course_exams,
            "exam_paper_feed",
            EXAM,
            "paper_id",
            "no_course",
            "number_exam",
            1,
        ),
        (
            publish_chapter_viewing,
            "video_feed",
            REPORT,
            "video_id",
            "no_chapter",
            "duration_playback",
            60,
        ),
    ],
)
def test_summary_with_lookup_scans_feed_once_and_quarantines_full_rows(
    site, rows_read, publish, feed, row, key, reason, figure, expected
):
    row_without_key = {name: value for name, value in row.items() if name != key}
    site.deliver(
        dim_test_paper=[{"id": "p", "course_id": "c"}],
        dim_video_info=[{"id": "v", "chapter_id": "c"}],
    )
    site.deliver(dim_course_info=[], dim_chapter_info=[])
    for batch in ([row, row, row_without_key], []):
        job = site.deliver(**{feed: batch}).job()
        assert collect_rows(publish(job).read(), figure) == [(expected,)]
    (rejected_row,) = job.quarantine.read().collect()
    assert {name: value for name, value in rejected_row.asDict().items() if value} == {
        **row_without_key,
        "reason": reason,
    }
    assert rows_read == [3, 0]


def test_dimension_sync_scans_batch_once_for_rules_and_once_for_changes(
    site, rows_read
):
    for op, row_key in (("r", "first"), ("u", "second")):
        changes = [
            make_change_line("a", id=row_key),
            make_change_line("a", id=row_key),
            make_change_line("a", id=None),
            None,
        ]
        job = site.deliver(
            config_changes=[make_rule_line(op, "a", "id"), None], ods_db=changes
        ).job()
        assert collect_rows(read_dimension_cells(sync_dimensions(job)), "row_key") == [
            (row_key,)
        ]
    assert rows_read == [2 * 6, 2 * 6]
