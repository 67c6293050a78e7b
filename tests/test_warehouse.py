"""End-to-end warehouse tests: the CLI, reruns, relays and connectors."""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime
from types import SimpleNamespace

import pytest

from lyceum.cli import JOBS, main
from lyceum.functions.times import DAY
from lyceum.plans import relay
from lyceum.plans.changelog.exam_upserts import publish_exam_upserts
from lyceum.plans.registry import QUERIES
from lyceum.plans.relay import relay_feed, relay_summary
from lyceum.plans.warehouse import count_table_rows, run_all
from lyceum.session import get_checkpoint_dir
from lyceum.sources.connectors import KafkaSource, Sink, from_database, from_kafka
from lyceum.sources.schemas import SCHEMAS
from lyceum.sources.tables import DailyTable, open_table
from tests.support import (
    T0,
    PipelineHarness,
    make_change_line,
    make_event_line,
    frame,
    collect_rows,
    make_rule_line,
)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> PipelineHarness:
    """Load a small warehouse through the CLI, one file per batch; the rule it needs arrives in a later file."""
    harness = PipelineHarness(spark, tmp_path_factory.mktemp("warehouse")).deliver(
        config_changes=[make_rule_line("d", "test_paper")]
    )
    harness.deliver(
        config_changes=[make_rule_line("r", "test_paper", "id,course_id")],
        dim_video_info=[{"id": "v", "chapter_id": "c"}],
        ods_db=[
            make_change_line(
                "test_exam", id=1, paper_id=1, user_id=7, score=80, duration_sec=60
            ),
            make_change_line(
                "test_exam_question", exam_id=1, question_id=1, user_id=7, score=80
            ),
            make_change_line("test_paper", id=1, course_id=10),
        ],
        ods_log=[
            make_event_line("m", page={}, appVideo={"video_id": "v", "play_sec": 30})
        ],
    )
    job = harness.job()
    path_args = [
        "--source",
        harness.inputs,
        "--target",
        job.target,
        "--checkpoint",
        job.checkpoint,
    ]
    main(
        [
            "run",
            "all",
            *path_args,
            "--seed",
            "dim_video_info",
            "--files-per-batch",
            "1",
        ],
        spark,
    )
    return harness


def test_downstream_jobs_read_upstream_output_and_rerun_is_noop(warehouse):
    files_before = set((warehouse.root / "warehouse").rglob("*"))
    run_all(warehouse.job())
    assert set((warehouse.root / "warehouse").rglob("*")) == files_before
    counts = dict(
        collect_rows(count_table_rows(warehouse.job()), "output_name", "row_count")
    )
    assert len(counts) == 13
    assert {name for name, count in counts.items() if count != 1} == {
        "start",
        "display",
        "action",
        "err",
    }


def test_jobs_can_use_warehouse_feeds_as_source(spark, warehouse, tmp_path):
    job = warehouse.job()
    for name in ("answer_check", "viewer_sketches"):
        main(
            [
                "run",
                name,
                "--source",
                "warehouse",
                "--target",
                job.target,
                "--checkpoint",
                job.checkpoint,
            ],
            spark,
        )
    assert collect_rows(
        DailyTable(job.warehouse.dws / "exam_verdicts").read(), "exam_id", "status"
    ) == [("1", "ok")]
    main(
        [
            "read",
            f"{job.target}/dws/chapter_viewer_sketches",
            "--output",
            str(tmp_path / "copy"),
        ],
        spark,
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "copy")), "chapter_id") == [
        ("c",)
    ]


def test_processing_time_trigger_keeps_running_after_catch_up(spark, warehouse):
    job = warehouse.job()
    path_args = [
        "--source",
        warehouse.inputs,
        "--target",
        job.target,
        "--checkpoint",
        job.checkpoint,
    ]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            main, ["run", "all", *path_args, "--every", "1 second"], spark
        )
        while len(spark.streams.active) < 8 and not future.done():
            wait([future], timeout=0.2)
        still_running = wait([future], timeout=2).not_done
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert still_running


def test_partitioned_backlog_is_processed_one_file_per_batch_regardless_of_file_age(
    spark, site
):
    for video_id, seconds in [("a", 30), ("a", 5), ("b", 6)]:
        site.deliver(
            video_feed=[{"mid": "m", "video_id": video_id, "play_sec": str(seconds)}]
        )
    for month, path in enumerate(sorted(site.root.rglob("part-*"))):
        os.utime(path, (T0, T0 + month * 30 * DAY))
        os.renames(path, path.parent / f"month={month}" / path.name)
    job = site.job()
    path_args = [
        "--source",
        site.inputs,
        "--target",
        job.target,
        "--checkpoint",
        job.checkpoint,
    ]
    main(["run", "play_marks", *path_args, "--files-per-batch", "1"], spark)
    play_marks_table = open_table(spark, f"{job.target}/dwd/play_marks")
    assert play_marks_table.batches() == [0, 1, 2]
    assert collect_rows(play_marks_table.read(), "seq", "play") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_relays_do_not_duplicate_records_on_rerun(spark, warehouse, tmp_path):
    records_sink, summary_sink = (
        Sink("parquet", {"path": str(tmp_path / name)})
        for name in ("records", "summary")
    )
    for _ in range(2):
        for feed in ("traffic", "exam_paper"):
            relay_feed(
                warehouse.job(f"relay_{feed}"), feed, records_sink, topic_prefix="dwd_"
            )
        relay_summary(
            warehouse.job("relay_scores"), "dws_exam_paper_score_window", summary_sink
        )
    relayed_rows = collect_rows(
        spark.read.parquet(records_sink.options["path"]), "topic", "value"
    )
    assert [topic for topic, _ in relayed_rows] == [
        "dwd_exam_paper",
        "dwd_page",
        "dwd_video",
    ]
    assert json.loads(relayed_rows[2][1])["play_sec"] == 30
    summary_df = spark.read.parquet(summary_sink.options["path"])
    assert summary_df.columns == [
        "stt",
        "edt",
        "paper_id",
        "cheer_up",
        "better_up",
        "super_up",
        "ts",
    ]
    assert summary_df.count() == 1


def test_keyed_relay_sends_latest_record_per_key(spark, site):
    changes = [
        make_change_line("test_exam", id=1),
        make_change_line("test_exam", "delete", id=1),
        make_change_line("test_exam", id=2, score=5),
    ]
    publish_exam_upserts(site.deliver(ods_db=changes).job())
    relay_feed(
        site.job("relay"),
        "exam_upserts",
        Sink("parquet", {"path": str(site.root / "sent")}),
    )
    relayed_rows = collect_rows(
        spark.read.parquet(str(site.root / "sent")), "key", "value"
    )
    assert relayed_rows == [
        ('{"exam_id":"1"}', None),
        ('{"exam_id":"2"}', '{"exam_id":"2","score":"5"}'),
    ]


def test_kafka_records_conform_to_input_schema(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages = [
        (0, 1, b'{"mid":"\xc3\xa9","play_sec":30,"ts":"5"}'),
        (1, 1, None),
        (0, 2, b'{"line_seq":9}'),
    ]
    kafka_df = frame(
        spark,
        schema,
        [(*position, datetime(2024, 1, 1), value) for *position, value in messages],
    )
    raw_df = from_kafka(kafka_df, "ods_log")
    video_df = from_kafka(kafka_df, "video_feed")
    assert raw_df.schema.simpleString() == SCHEMAS["ods_log"].simpleString()
    assert video_df.schema.simpleString() == SCHEMAS["video_feed"].simpleString()
    assert [text for _, text in collect_rows(raw_df, "seq", "payload")] == [
        value and value.decode() for *_, value in messages
    ]
    expected = [
        (9, None, None, None),
        (65_536, "é", "30", 5),
        (65_537, None, None, None),
    ]
    assert collect_rows(video_df, "seq", "mid", "play_sec", "ts") == expected
    settings = KafkaSource(
        spark, "broker.invalid:9092", {"startingOffsets": "earliest"}
    ).settings("ods_db", "latest")
    assert (settings["startingOffsets"], settings["kafka.isolation.level"]) == (
        "earliest",
        "read_committed",
    )


def test_config_changes_are_read_from_earliest_offset_without_rate_limit(spark):
    source = KafkaSource(
        spark,
        "broker.invalid:9092",
        {"startingOffsets": "latest", "maxOffsetsPerTrigger": "5"},
    )
    settings = source.settings("config_changes", "latest")
    assert (
        settings["startingOffsets"] == "earliest"
        and "maxOffsetsPerTrigger" not in settings
    )


def test_cli_passes_options_to_connectors(spark, monkeypatch):
    # The addresses and password are dummy values; no connection is opened.
    monkeypatch.setenv("REPORTS_PASSWORD", "made-up")
    connectors = []
    path_args = ["--target", "unused", "--checkpoint", "unused"]
    monkeypatch.setitem(
        JOBS,
        "visits",
        lambda job: connectors.extend([job.source.topics, job.source.dimensions]),
    )
    monkeypatch.setattr(
        relay, "relay_feed", lambda job, feed, sink, prefix: connectors.append(sink)
    )
    source_args = [
        "--source",
        "kafka://broker.invalid",
        "--source-option",
        "startingOffsets=earliest",
    ]
    source_args += [
        "--dimensions",
        "jdbc:none",
        "--dimension-option",
        "password=env:REPORTS_PASSWORD",
    ]
    main(["run", "visits", *path_args, *source_args], spark)
    main(
        [
            "relay",
            "dimension_releases",
            *path_args,
            "--jdbc",
            "jdbc:none",
            "--option",
            "batchsize=7",
        ],
        spark,
    )
    assert [connector.options for connector in connectors] == [
        {"startingOffsets": "earliest"},
        {"password": "made-up"},
        {"url": "jdbc:none", "dbtable": "dimension_releases", "batchsize": "7"},
    ]


def test_database_rows_conform_to_input_schema(spark):
    source_df = frame(
        spark,
        "ID int, paperTitle string, COURSE_ID bigint, unused string",
        [(1, "Quiz", 10, "")],
    )
    papers_df = from_database(source_df, "dim_test_paper")
    assert papers_df.first().asDict() == {
        "id": "1",
        "paper_title": "Quiz",
        "course_id": "10",
    }


def test_cli_lists_jobs_runs_queries_and_rejects_unsupported_options(
    spark, sample_dir, tmp_path, capsys
):
    main(["list"])
    assert {*JOBS, *QUERIES} <= set(capsys.readouterr().out.split())
    main(
        [
            "query",
            "missing_dimension_keys",
            "--source",
            sample_dir,
            "--output",
            str(tmp_path / "keys"),
        ],
        spark,
    )
    output_df = spark.read.parquet(str(tmp_path / "keys"))
    assert collect_rows(output_df) == collect_rows(
        QUERIES["missing_dimension_keys"](spark, sample_dir)
    )
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "visits",
                "--source",
                sample_dir,
                "--target",
                str(tmp_path),
                "--missing",
                "drop",
            ],
            spark,
        )
    assert "visits takes no --missing" in capsys.readouterr().err


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
