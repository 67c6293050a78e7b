"""Test output tables: idempotent and failed writes, partition overwrites, upserts and compaction."""

from __future__ import annotations

import re
import shutil
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

from lyceum.sources import tables
from lyceum.sources.folders import Folder
from lyceum.sources.tables import (
    DailyTable,
    JsonFeeds,
    KeyedTable,
    PlainTable,
    open_table,
)
from tests.support import frame, collect_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "table"))


def read_rows_after_cleanup(table) -> list[tuple]:
    """Delete all superseded folders, then reopen the table and return its rows."""
    superseded_folders = table.superseded()
    assert superseded_folders
    for folder in superseded_folders:
        shutil.rmtree(folder.path)
    return collect_rows(open_table(table.folder.spark, table.folder.path).read())


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = PlainTable(folder)
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_rows(table.read()) == [(0,), (1,)]
    assert collect_rows(table.read(before=1)) == [(0,)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, folder):
    table = PlainTable(folder)
    table.append(spark.range(1), 0)
    with pytest.raises(PySparkException, match="disk full"):
        table.append(
            spark.range(100).where(assert_true(col("id") < 99, "disk full").isNull()), 1
        )
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(folder.path), "id")
        == [(0,)]
    )
    table.append(spark.range(5, 6), 1)
    assert collect_rows(table.read()) == [(0,), (5,)]


def test_reading_unwritten_table_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        PlainTable(folder).read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, folder):
    table = PlainTable(folder).replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(7, 8))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [(0,), (1,)],
        [(7,)],
    )
    assert read_rows_after_cleanup(table) == [(7,)]


def test_replace_days_preserves_other_partitions(spark, folder):
    def make_daily_df(*rows):
        return frame(spark, "event_date date, n int", rows)

    table = DailyTable(folder).replace_days(
        make_daily_df((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3))
    )
    table.replace_days(make_daily_df((TUESDAY, 20)), emptied=[WEDNESDAY.isoformat()])
    table.append(make_daily_df((TUESDAY, 21)))
    assert (
        collect_rows(table.read())
        == read_rows_after_cleanup(table)
        == [(MONDAY, 1), (TUESDAY, 20), (TUESDAY, 21)]
    )
    assert table.days() == ["2024-01-01", "2024-01-02"]
    assert (
        collect_rows(table.replace_days(make_daily_df(), emptied=table.days()).read())
        == []
    )


def test_stale_partition_from_interrupted_overwrite_is_ignored_and_archived_on_next_write(
    spark, tmp_path
):
    def make_single_row_df(*row):
        return frame(spark, "event_date date, n int", [row])

    table = DailyTable(Folder(spark, str(tmp_path / "table"))).replace_days(
        make_single_row_df(MONDAY, 1)
    )
    table.supersede_days(make_single_row_df(MONDAY, 2))
    assert collect_rows(table.read(), "n") == [(2,)]
    table.append(make_single_row_df(TUESDAY, 3))
    assert (
        collect_rows(table.read(), "n")
        == collect_rows(spark.read.parquet(table.folder.path), "n")
        == [(2,), (3,)]
    )
    assert table.batches() == [1, 2]


def test_compaction_preserves_upserts_and_deletes(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table, expected = KeyedTable(folder, ["key"]), {}
    before_compaction = [{"a": 1, "b": 1}, {"a": None}, {"c": 2}]
    for changes in [
        *before_compaction,
        {"b": None, "d": 3},
        {"a": 4},
        {"c": 5, "e": None},
        {"d": 6},
    ]:
        table.upsert(
            frame(spark, "key string, n int", changes.items()), deleted=isnull("n")
        )
        expected = {key: n for key, n in (expected | changes).items() if n is not None}
        assert dict(collect_rows(table.read())) == expected
        if table.last_batch() == 3:
            assert collect_rows(
                table.recall(
                    frame(spark, "key string", [("b",), ("b",), ("z",)]), before=3
                )
            ) == [("b", 1)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    assert table.batches() == [3, 4, 5, 6]
    assert dict(read_rows_after_cleanup(table)) == expected


def test_recall_prunes_bucket_partitions_by_key(spark, folder, monkeypatch, capsys):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 0)
    table = KeyedTable(folder, ["id"]).replace(spark.range(500))
    table.upsert(spark.range(500, 501))
    result_df = table.recall(spark.range(7, 8), before=2)
    result_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*_bucket#\d+L = \d+", capsys.readouterr().out)
    assert collect_rows(result_df) == [(7,)] and table.read().count() == 501


def test_recall_reads_all_upserts_in_one_scan_and_pushes_down_range_filter(
    spark, folder, capsys
):
    table = KeyedTable(folder, ["key", "start"])
    for start in range(5):
        table.upsert(
            frame(spark, "key string, start int", [("a", start), ("b", start)])
        )
    result_df = table.recall(
        frame(spark, "key string", [("a",)]), before=5, within=col("start") > 2
    )
    result_df.explain("formatted")
    scans = re.findall(r"PushedFilters: .*", capsys.readouterr().out)
    assert len(scans) == 2 and all("GreaterThan(start,2)" in scan for scan in scans)
    assert collect_rows(result_df) == [("a", 3), ("a", 4)]


def test_order_column_takes_precedence_over_write_order(spark, folder):
    table = KeyedTable(folder, ["key"], order=["seq"])
    table.upsert(frame(spark, "key string, seq int", [("a", 5), ("b", 1)]))
    table.upsert(
        frame(
            spark,
            "key string, seq int, note string",
            [("a", 4, "stale"), ("b", 2, "new column")],
        )
    )
    assert collect_rows(table.read()) == [("a", 5, None), ("b", 2, "new column")]
    table.drop()
    assert not table.exists()


def test_feeds_round_trip_special_topic_names_without_path_traversal(
    spark, folder, tmp_path
):
    topics = ["007", "../up", "a=b c", "数据"]
    feeds = JsonFeeds(folder)
    feeds.append(
        frame(
            spark,
            "topic string, value string",
            [(topic, '{"n":1}') for topic in topics],
        )
    )
    assert collect_rows(feeds.parsed("n int"), "topic") == sorted(
        (topic,) for topic in topics
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]
