"""Tests for change log landing: per-batch cost and handling of duplicate, empty and malformed lines."""

from __future__ import annotations

import logging

from lyceum.plans.changelog.landing import land_change_log
from lyceum.sources.tables import PlainTable
from lyceum.streaming.job import Batch
from tests.support import make_change_line, collect_rows

RESENT_LINE = {"seq": 100, "payload": make_change_line("a", id=1, name=None)}
# These malformed payloads are synthetic test data.
MALFORMED_PAYLOADS = [None, "", "[]", '{"table":']


def test_edge_case_lines_are_landed_or_quarantined_without_rereading_output(
    site, monkeypatch, caplog
):
    caplog.set_level(logging.WARNING, "lyceum")
    read_batch_ids = []
    original_read_batch = PlainTable.read_batch
    monkeypatch.setattr(
        PlainTable,
        "read_batch",
        lambda table, batch_id: read_batch_ids.append(batch_id)
        or original_read_batch(table, batch_id),
    )
    for lines in ([RESENT_LINE, RESENT_LINE, "{}", *MALFORMED_PAYLOADS], []):
        landed_df = land_change_log(site.deliver(ods_db=lines).job()).read()
        expected = [(3, None, None), *[(100, "a", {"id": "1", "name": None})] * 2]
        assert collect_rows(landed_df, "seq", "source_table", "new_values") == expected
        assert collect_rows(site.job().quarantine.read(), "payload") == [
            (line,) for line in MALFORMED_PAYLOADS
        ]
    assert not read_batch_ids


def test_quarantine_count_is_logged_at_info_level(site, caplog):
    caplog.set_level(logging.INFO, "lyceum")
    land_change_log(site.deliver(ods_db=[RESENT_LINE, *MALFORMED_PAYLOADS]).job())
    assert "batch 0: 4 rows set aside" in caplog.text


def test_batch_keep_materializes_all_rows_in_single_stage(spark, site):
    sc = spark.sparkContext
    rows_computed = spark.sparkContext.accumulator(0)
    df = (
        sc.parallelize(range(6), 2)
        .map(lambda n: rows_computed.add(1) or (n, str(n)))
        .toDF("n int, text string")
    )
    with Batch(site.job(), df, 0) as batch:
        sc.setLocalProperty("spark.jobGroup.id", "keeping")
        try:
            cached_df = batch.keep(df)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert rows_computed.value == 6
        assert collect_rows(cached_df) == [(n, str(n)) for n in range(6)]
    assert rows_computed.value == 6
    tracker = sc.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("keeping")
    ] == [1]
