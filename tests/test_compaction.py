"""Test that feed compaction reduces the file count, preserves rows and does not affect writers or consumers."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from lyceum.cli import main
from lyceum.functions.times import HOUR
from lyceum.plans.changelog.facts import publish_exam_facts
from lyceum.plans.compaction import compact_feed, feed_compaction_job, store_video_feed
from lyceum.plans.relay import relay_feed
from lyceum.sources.connectors import Sink
from lyceum.sources.folders import Folder
from lyceum.sources.inputs import read_table
from lyceum.sources.tables import JsonFeeds, KeyedTable
from tests.support import T0, make_change_line, frame, collect_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def make_reports(*hours: int | None) -> list[dict]:
    return [
        {"mid": "m", "ts": None if hour is None else (T0 + hour * HOUR) * 1000}
        for hour in hours
    ]


def read_partition_files(feed, day: date) -> dict[str, bytes]:
    paths = Path(feed.folder.path).glob(f"batch=*/event_date={day}/*/part-*")
    return {str(path): path.read_bytes() for path in paths}


def assert_feed_matches_input(feed, harness) -> None:
    input_df = read_table(harness.spark, harness.inputs, "video_feed")
    assert collect_rows(feed.read(), *input_df.columns) == collect_rows(input_df)


def test_compacts_closed_partitions_and_skips_open_and_null_date_partitions(
    spark, site
):
    site.deliver(video_feed=make_reports(0, 0, 1, 23, 24, 25, None))
    expected = [
        (None, False, 1, 1, 7, 7, 1),
        (MONDAY, True, 4, 1, 1, 4, 1),
        (TUESDAY, False, 2, 1, 5, 6, 2),
    ]
    assert collect_rows(feed_compaction_job(spark, site.inputs, TUESDAY)) == expected


def test_rerun_rewrites_only_partition_with_late_rows(site):
    feed = store_video_feed(
        site.deliver(video_feed=make_reports(0, 1, 2, 3, 24, 25)).job()
    )
    compact_feed(feed, WEDNESDAY, rows_per_file=3)
    monday_files = read_partition_files(feed, MONDAY)
    compact_feed(
        store_video_feed(site.deliver(video_feed=make_reports(26)).job()),
        WEDNESDAY,
        rows_per_file=3,
    )
    assert read_partition_files(feed, MONDAY) == monday_files and (
        len(monday_files),
        len(read_partition_files(feed, TUESDAY)),
    ) == (2, 1)
    assert_feed_matches_input(feed, site)


@pytest.mark.parametrize("moves", [0, 2, 5, 6])
def test_next_run_recovers_from_failure_after_any_move(site, moves):
    def move_or_fail(folder: Folder, target: Folder) -> None:
        if next(remaining_moves, None) is None:
            raise OSError("storage outage made up for the test")
        original_move(folder, target)

    feed = store_video_feed(site.deliver(video_feed=make_reports(0, 1, 2)).job())
    original_move = Folder.move_to
    remaining_moves = iter(range(moves))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="storage outage"
    ):
        patch.setattr(Folder, "move_to", move_or_fail)
        compact_feed(feed, TUESDAY, rows_per_file=2)
    compact_feed(feed, TUESDAY, rows_per_file=2)
    assert len(read_partition_files(feed, MONDAY)) == 2
    assert_feed_matches_input(feed, site)


def test_compaction_is_transparent_to_writer_and_consumers(spark, site):
    def consume_feed(consumer: str) -> list[tuple]:
        relay_feed(
            site.job(consumer),
            "exam_paper",
            Sink("parquet", {"path": str(site.root / consumer)}),
        )
        return collect_rows(spark.read.parquet(str(site.root / consumer)), "value")

    for exam_id in range(3):
        feed = publish_exam_facts(
            site.deliver(ods_db=[make_change_line("test_exam", id=exam_id)]).job()
        )
    before = consume_feed("old")
    main(["compact", feed.folder.path, "--cutoff", "9999-01-01"], spark)
    publish_exam_facts(site.deliver(ods_db=[make_change_line("test_exam", id=3)]).job())
    assert (
        feed.batches() == [0, 2, 3]
        and feed.read().selectExpr("input_file_name()").distinct().count() == 2
    )
    after = consume_feed("old")
    assert after == consume_feed("new") and after[:-1] == before


def test_compacts_topics_separately_and_rejects_keyed_tables(spark, tmp_path):
    feeds = JsonFeeds(Folder(spark, str(tmp_path / "feeds")))
    records = [("{}", "a b/../c"), ('{"n":1.50}', "数据")]
    for _ in range(2):
        feeds.append(frame(spark, "value string, topic string", records))
    compact_feed(feeds, date.max)
    assert (
        collect_rows(feeds.read()) == sorted(records * 2)
        and len(feeds.read().inputFiles()) == 2
    )
    with pytest.raises(ValueError, match="only appended to"):
        compact_feed(
            KeyedTable(Folder(spark, str(tmp_path / "keyed")), ["id"]).replace(
                spark.range(1)
            ),
            date.max,
        )
