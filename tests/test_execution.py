"""Tests for the physical plan properties that queries need in order to scale to much larger inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from lyceum.operators.lookup import lookup
from lyceum.plans.changelog.facts import exam_facts
from lyceum.plans.registry import QUERIES
from lyceum.plans.traffic.split import (
    split_traffic,
    build_traffic_records,
    parse_full_events,
)
from lyceum.session import configure
from lyceum.sources.inputs import read_table
from lyceum.streaming.job import Batch
from tests.support import make_event_line


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled and a low AQE skew threshold."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session


def test_joining_facts_to_their_aggregates_splits_skewed_partition(
    shuffling_spark, plan_of
):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    facts_df = shuffling_spark.range(0, 200_000, 1, 8).select(
        skewed_key.alias("key"), xxhash64("id").alias("ballast")
    )
    joined_df = lookup(facts_df, facts_df.groupBy("key").count(), "key").agg(
        F.max("count"), F.max("ballast")
    )
    assert joined_df.collect()[0][0] == 100_000
    assert "skew=true" in plan_of(joined_df, "simple")


@pytest.mark.parametrize(
    "name",
    [
        "course_daily_overview",
        "learner_course_progress",
        "question_item_analysis",
        "video_dropoff_curve",
    ],
)
def test_lookups_broadcast_only_below_size_threshold(
    spark, shuffling_spark, sample_dir, plan_of, name
):
    assert "BroadcastHashJoin" in plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition",
        plan_of(QUERIES[name](shuffling_spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "traffic_channel_daily",
        "new_device_retention",
        "display_click_through",
        "search_keywords_daily",
    ],
)
def test_log_is_parsed_once_without_python_udfs(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_traffic_records_parse_each_line_once(spark, sample_dir, plan_of):
    rejected_df = spark.range(1).toDF("seq")
    plan = plan_of(
        build_traffic_records(
            parse_full_events(read_table(spark, sample_dir, "ods_log"), rejected_df)
        )
    )
    assert plan.count("from_json(StructField(frame") == 1


def test_traffic_split_does_not_cache_valid_payloads(site, monkeypatch):
    cached_rows, original_keep = [], Batch.keep
    monkeypatch.setattr(
        Batch,
        "keep",
        lambda batch, df: cached_rows.extend(df.collect()) or original_keep(batch, df),
    )
    split_traffic(
        site.deliver(ods_log=[make_event_line("m", page={"page_id": "bulky"})]).job()
    )
    assert cached_rows and "bulky" not in str(cached_rows)


def test_source_table_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(exam_facts(read_table(spark, sample_dir, "ods_db")))
    assert 'StringContains(payload,"test_exam")' in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["learner_study_streaks"](spark, sample_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "uid:string,ts:bigint",
        "user_id:string,ts:bigint",
    ]
    assert "IsNotNull(uid)" in plan and "IsNotNull(user_id)" in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["question_top_wrong_answers"](spark, sample_dir), "simple")
    assert re.search(r"WindowGroupLimit .*Partial", plan)
