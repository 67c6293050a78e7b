"""Tests for incremental catch-up runs: rows are written and relayed exactly once, and cost scales with the new data."""

from __future__ import annotations

import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lyceum.functions.times import DAY, MINUTE
from lyceum.plans.exams.paper_scores import TABLE, publish_paper_scores
from lyceum.plans.registry import STREAMING_JOBS
from lyceum.plans.relay import relay_summary
from lyceum.plans.traffic import visits
from lyceum.sources.connectors import Sink
from lyceum.sources.folders import Folder
from lyceum.sources.tables import DailyTable
from tests.support import T0, PipelineHarness, make_event_line, collect_rows


def make_exam(day: int, score: str = "80", paper: str = "p") -> dict:
    return {"exam_id": "e", "paper_id": paper, "score": score, "ts": T0 + day * DAY}


def make_report(offset_seconds: int, video: str, mid: str = "m") -> dict:
    return {
        "mid": mid,
        "video_id": video,
        "play_sec": "30",
        "ts": (T0 + offset_seconds) * 1000,
    }


def read_parquet_rows(directory: Path | str, *columns: str) -> list[tuple]:
    """Read every Parquet file under a directory directly, as an external reader without this library would."""
    rows = (
        row
        for path in Path(directory).rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    )
    return sorted(tuple(row[name] for name in columns) for row in rows)


def read_relayed_rows(
    harness: PipelineHarness, table: str, *columns: str
) -> list[tuple]:
    relay_summary(
        harness.job("relay"),
        table,
        Sink("parquet", {"path": str(harness.root / "sent")}),
    )
    return read_parquet_rows(harness.root / "sent", *columns)


# Job name -> (input that produces output, same-day input that leaves it unchanged, expected row count).
APPEND_ONLY_CASES = {
    "error_bursts": (
        {"ods_log": [make_event_line(mid, err={"code": 7}) for mid in "ab"]},
        {"ods_log": [make_event_line("c", 3600)]},
        1,
    ),
    "trending_videos": (
        {
            "video_feed": [
                make_report(3600, video, mid) for video in "abcde" for mid in "mn"
            ]
        },
        {"video_feed": [make_report(3600, "sixth")]},
        20,
    ),
    "answer_check": (
        {"exam_paper_feed": [make_exam(0)], "exam_question_feed": []},
        {"exam_question_feed": [{"exam_id": "other", "ts": T0}]},
        1,
    ),
}


@pytest.mark.parametrize("name", APPEND_ONLY_CASES)
def test_unchanged_rows_are_written_and_relayed_once_across_runs(site, name):
    initial_input, unrelated_input, expected_count = APPEND_ONLY_CASES[name]
    files = []
    for batch in (initial_input, unrelated_input, unrelated_input):
        folder = STREAMING_JOBS[name](site.deliver(**batch).job()).folder
        assert (
            len(read_relayed_rows(site, folder.name, "ts"))
            == len(read_parquet_rows(folder.path, "ts"))
            == expected_count
        )
        files.append(set(Path(folder.path).rglob("*.parquet")))
    assert files[0] == files[1] == files[2]


def test_multi_batch_backlog_writes_each_partition_once(site):
    for _ in range(3):
        site.deliver(exam_paper_feed=[make_exam(0), make_exam(1)])
    table = publish_paper_scores(site.job(files_per_batch=1))
    assert read_parquet_rows(table.folder.path, "better_up") == [(3,), (3,)]
    assert table.batches() == [2] and not table.superseded()


def test_updated_row_replaces_previous_version_and_only_latest_is_relayed(site):
    def run(*exams):
        return publish_paper_scores(
            site.deliver(exam_paper_feed=exams).job()
        ).folder.path

    run(make_exam(0, paper="calm"))
    assert read_relayed_rows(site, TABLE, "paper_id") == [("calm",)]
    run(make_exam(0))
    written = read_parquet_rows(run(make_exam(0)), "paper_id", "better_up", "ts")
    assert [row[:2] for row in written] == [("calm", 1), ("p", 2)]
    assert read_relayed_rows(site, TABLE, "paper_id", "better_up", "ts") == written


@pytest.mark.parametrize("failing", [TABLE, "daily_panes"])
def test_next_run_recovers_from_publish_failure(site, failing):
    def publish_or_fail(folder: Folder, name: str, write_fn) -> None:
        if folder.name == failing:
            raise OSError("storage outage made up for the test")
        original_publish(folder, name, write_fn)

    original_publish = Folder.publish
    publish_paper_scores(
        site.deliver(exam_paper_feed=[make_exam(0), make_exam(1)]).job()
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="storage outage"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        publish_paper_scores(site.deliver(exam_paper_feed=[make_exam(0)]).job())
    assert read_parquet_rows(
        publish_paper_scores(site.job()).folder.path, "better_up"
    ) == [(1,), (2,)]
    table = publish_paper_scores(site.deliver(exam_paper_feed=[make_exam(0)]).job())
    assert read_parquet_rows(table.folder.path, "better_up") == [(1,), (3,)]


def test_late_batch_reads_only_its_own_partition_with_panes_compacted(
    site, monkeypatch
):
    def spy_read(table: DailyTable, *days):
        df = original_read(table, *days)
        scanned_partitions.extend(
            re.findall(
                r"([a-z_]+)/batch=\d+/event_date=([0-9-]+)", " ".join(df.inputFiles())
            )
        )
        return df

    scanned_partitions = []
    original_read = DailyTable.read
    for _ in range(2):
        publish_paper_scores(
            site.deliver(
                exam_paper_feed=[make_exam(0), make_exam(1), make_exam(2)]
            ).job()
        )
    monkeypatch.setattr(DailyTable, "read", spy_read)
    publish_paper_scores(site.deliver(exam_paper_feed=[make_exam(1)]).job())
    assert sorted(scanned_partitions) == [
        ("daily_panes", "2024-01-02"),
        (TABLE, "2024-01-02"),
    ]


def test_only_visits_within_thirty_minutes_of_new_event_are_remerged(site, monkeypatch):
    visits.publish_visits(
        site.deliver(
            ods_log=[
                make_event_line("m", minute * MINUTE) for minute in (0, 100, 159, 500)
            ]
        ).job()
    )
    merge_inputs = []
    original_merge = visits.merge_pieces
    monkeypatch.setattr(
        visits,
        "merge_pieces",
        lambda df: merge_inputs.extend(collect_rows(df, "start_ts"))
        or original_merge(df),
    )
    table = visits.publish_visits(
        site.deliver(ods_log=[make_event_line("m", 129 * MINUTE)]).job()
    )
    assert [(start / 1000 - T0) / MINUTE for (start,) in merge_inputs] == [100, 129]
    assert [
        count for _, count in collect_rows(table.read(), "start_ts", "line_count")
    ] == [1, 2, 1, 1]


def test_merged_visit_stays_deleted_and_batch_without_events_is_noop(site):
    for minutes in ([0, 50], [25], [], [60, 90]):
        lines = [make_event_line("m", minute * MINUTE) for minute in minutes] or [None]
        table = visits.publish_visits(site.deliver(ods_log=lines).job())
    assert [
        count for _, count in collect_rows(table.read(), "start_ts", "line_count")
    ] == [4, 1]


def test_long_running_job_and_relay_propagate_every_change(spark, site):
    def wait_for(expected: list[tuple]) -> None:
        deadline = time.monotonic() + 120
        while (
            len(list(sink_dir.glob("part-*"))) < len(expected)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert collect_rows(spark.read.parquet(str(sink_dir)), "paper_id") == expected

    sink_dir = site.root / "sent"
    try:
        publish_paper_scores(
            site.deliver(exam_paper_feed=[make_exam(0)]).job(every="200 milliseconds")
        )
        relay_summary(
            site.job("relay", every="500 milliseconds"),
            TABLE,
            Sink("parquet", {"path": str(sink_dir)}),
        )
        wait_for([("p",)])
        site.deliver(exam_paper_feed=[make_exam(0, paper="q")])
        wait_for([("p",), ("q",)])
    finally:
        for query in spark.streams.active:
            query.stop()
