"""Test that every streaming job matches an uninterrupted run after restarting and replaying a batch."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lyceum.plans.crosscheck import equivalent_sql
from lyceum.plans.registry import QUERIES
from lyceum.plans.warehouse import count_table_rows, run_all, warehouse_run_all
from lyceum.sources.folders import Folder
from lyceum.sources.inputs import ParquetSource
from lyceum.sources.schemas import DIMENSIONS
from lyceum.streaming.job import Job
from tests.hostile_data import generate_fuzz_tables
from tests.support import (
    T0,
    PipelineHarness,
    assert_same_rows,
    computed_ahead,
    connect_duckdb,
    collect_rows,
)

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
STREAMING_QUERIES = [
    name for name in QUERIES_WITH_SQL if name.endswith(("_job", "_stream", "_as_coded"))
] + [
    "change_log_landing",
    "exam_upsert_feed",
    "raw_line_quarantine",
    "routed_change_feeds",
]


def split_input_batches(rules_first: bool) -> list[dict[str, list[dict]]]:
    """Split the fuzz inputs into three batches by arrival time, with all dimension rows in the first batch."""
    batches: list[dict[str, list[dict]]] = [{}, {}, {}]
    for table_name, rows in generate_fuzz_tables(seed=2).items():
        for row_index, row in enumerate(rows):
            if table_name in DIMENSIONS or (
                table_name == "config_changes" and rules_first
            ):
                batch_index = 0
            else:
                batch_index = (
                    int(row["arrived_at"].timestamp() - T0) // 2000
                    if "arrived_at" in row
                    else row_index % 3
                )
            batches[batch_index].setdefault(table_name, []).append(row)
    return batches


def drop_last_commit(checkpoint_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after a batch is written but before it commits."""
    for commits_dir in checkpoint_dir.glob("*/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.iterdir():
            if path.name.strip(".").partition(".")[0] == str(last_batch_id):
                path.unlink()


@pytest.fixture(scope="module")
def resumed_answers(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("resume")

    def make_resumable_job(session, name: str, data_dir: str) -> Job:
        base_dir = Path(data_dir).parent
        return Job(
            session,
            name,
            ParquetSource(session, data_dir),
            str(base_dir / "warehouse"),
            str(base_dir / "progress"),
        )

    def run_with_restarts(name: str):
        site = PipelineHarness(spark, root / name)
        first_batch, second_batch, third_batch = split_input_batches(
            rules_first=name != "dim_sync_as_coded"
        )
        QUERIES[name](spark, site.deliver(**first_batch).inputs)
        QUERIES[name](spark, site.deliver(**second_batch).inputs)
        drop_last_commit(site.root / "progress")
        result_df = QUERIES[name](spark, site.deliver(**third_batch).inputs)
        with connect_duckdb(site.inputs) as connection:
            return (
                collect_rows(result_df),
                connection.sql(equivalent_sql(QUERIES[name])).fetchall(),
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Job, "one_off", make_resumable_job)
        with computed_ahead(request, run_with_restarts) as futures:
            yield futures


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_incremental_runs_with_crash_match_single_run(request, resumed_answers, name):
    assert_same_rows(*resumed_answers[request.node.nodeid].result())


def test_warehouse_recovers_from_partially_written_batch(spark, site, hostile_dir):
    job = replace(site.job(), source=ParquetSource(spark, hostile_dir))
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, name: str, write_fn) -> None:
        if folder.path.endswith(("dim_test_paper", "first_days")):
            raise OSError("storage outage made up for the test")
        original_publish(folder, name, write_fn)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage outage"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        run_all(job)
    run_all(job)
    assert_same_rows(
        collect_rows(count_table_rows(job)),
        connect_duckdb(hostile_dir).sql(equivalent_sql(warehouse_run_all)).fetchall(),
    )
