"""Tests for dimension tables and routed feeds under rule and row changes. Malformed lines are synthetic."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.errors import PySparkException

from lyceum.functions.times import DAY
from lyceum.plans.changelog.landing import land_change_log, read_landed_changes
from lyceum.plans.changelog.routing import route_changes
from lyceum.plans.dimensions.backfill import backfill_dimension
from lyceum.plans.dimensions.exam_lookups import widen_exams
from lyceum.plans.dimensions.invalidation import publish_stale_keys
from lyceum.plans.dimensions.releases import FEED, publish_dimensions
from lyceum.plans.dimensions.sync import (
    dim_sync_as_coded,
    dim_sync_job,
    read_dimension_cells,
    sync_dimensions,
    sync_legacy_dimensions,
)
from lyceum.plans.dimensions.users import export_users, merge_users
from lyceum.plans.relay import relay_feed
from lyceum.sources.connectors import Sink
from lyceum.sources.dimension_table import DimensionTable
from lyceum.sources.schemas import DIMENSIONS
from lyceum.sources.tables import JsonFeeds, PlainTable, open_table
from lyceum.streaming.dimension_cache import DimensionCache
from tests.support import (
    T0,
    PipelineHarness,
    make_change_line,
    collect_rows,
    make_rule_line,
)


def run_dimension_sync(
    site: PipelineHarness, rules=(), changes=(), **options
) -> dict[str, list[dict]]:
    """Write the rules and changes as input, run the dimension sync, and return the rows by table name."""
    folder = sync_dimensions(
        site.deliver(config_changes=rules, ods_db=changes).job(), **options
    )
    table_dfs = {
        table.name: table.attributes() for table in DimensionTable.all_in(folder)
    }
    return {
        name: [dict(zip(df.columns, row)) for row in collect_rows(df)]
        for name, df in table_dfs.items()
    }


def test_rule_changes_create_recreate_and_drop_tables(site):
    assert run_dimension_sync(
        site,
        [
            make_rule_line("r", "a"),
            make_rule_line("c", "b"),
            make_rule_line("c", "c", sink_type="dwd"),
        ],
    ) == {"dim_a": [], "dim_b": []}
    changes = [
        make_change_line("a", id=1, name="x", extra=5),
        make_change_line("b", id=2),
        make_change_line("b", "delete", id=2),
        make_change_line("c", id=3),
    ]
    unchanged_rows = [{"id": "2", "name": None}]
    assert run_dimension_sync(site, changes=changes) == {
        "dim_a": [{"id": "1", "name": "x"}],
        "dim_b": unchanged_rows,
    }
    recreated = run_dimension_sync(
        site,
        [make_rule_line("u", "a", "id,extra"), make_rule_line("r", "b")],
        [make_change_line("a", id=4, extra=6)],
    )
    assert recreated == {"dim_a": [{"id": "4", "extra": "6"}], "dim_b": unchanged_rows}
    assert run_dimension_sync(
        site, [make_rule_line("d", "a"), None], [make_change_line("a", id=5)]
    ) == {"dim_b": unchanged_rows}


def test_rule_update_preserves_rows_when_recreate_is_disabled(site):
    run_dimension_sync(
        site, [make_rule_line("r", "a")], [make_change_line("a", id=1, name="x")]
    )
    result = run_dimension_sync(
        site,
        [make_rule_line("u", "a", "id,name,age")],
        [make_change_line("a", id=2, age=7)],
        recreate_on_update=False,
    )
    assert result == {
        "dim_a": [
            {"id": "1", "name": "x", "age": None},
            {"id": "2", "name": None, "age": "7"},
        ]
    }


def test_replaying_rules_and_changes_is_idempotent(site):
    rules = [
        {"seq": 1, "payload": make_rule_line("r", "a")},
        {"seq": 2, "payload": make_rule_line("u", "a")},
    ]
    changes = [
        {"seq": seq, "payload": make_change_line("a", id=1, name=name)}
        for seq, name in enumerate(["old", "new"])
    ]
    expected = {"dim_a": [{"id": "1", "name": "new"}]}
    assert run_dimension_sync(site, rules, changes) == expected
    assert run_dimension_sync(site, rules, changes[:1]) == expected


def test_updates_invalidate_cache_keys_and_malformed_lines_are_quarantined(site):
    changes = [
        make_change_line("a", id=1, code="p"),
        make_change_line("a", "update", id=1, code="p"),
        '{"table":"a",}',
        "words",
    ]
    run_dimension_sync(
        site, [make_rule_line("r", "a", sink_pk="code"), '{"op":"c"'], changes
    )
    feed = JsonFeeds(site.job().warehouse.dwd / "cache_invalidation")
    assert collect_rows(feed.parsed("cache_key string"), "cache_key") == [("DIM_A:1",)]
    assert collect_rows(site.job().quarantine.read(), "payload") == [
        ("words",),
        ('{"op":"c"',),
        ('{"table":"a",}',),
    ]


def test_legacy_sync_drops_early_changes_and_strips_bootstrap_prefix_from_values(site):
    site.deliver(ods_db=[make_change_line("a", id=1, name="early")]).deliver(
        config_changes=[make_rule_line("c", "a", "name")]
    )
    site.deliver(
        ods_db=[make_change_line("a", "bootstrap-insert", id=2, name="bootstrap-css")]
    )
    assert site.query(dim_sync_job, "row_key", "column_value") == [
        ("1", "early"),
        ("2", "bootstrap-css"),
    ]
    assert site.query(dim_sync_as_coded, "row_key", "column_value") == [("2", "css")]


def test_truncated_lines_and_changes_without_key_are_quarantined(site):
    truncated_rule = make_rule_line("c", "b")[:-1]
    truncated_change = make_change_line("unrouted", id=1)[:-1]
    keyless_change = make_change_line("a", x=1, y=2)
    assert run_dimension_sync(
        site,
        [make_rule_line("r", "a", sink_pk="x,y"), truncated_rule],
        [truncated_change, keyless_change],
    ) == {"dim_a": []}
    quarantined = dict(collect_rows(site.job().quarantine.read(), "payload", "reason"))
    assert quarantined == {
        truncated_rule: "not_object",
        truncated_change: "not_object",
        keyless_change: "no_key",
    }


def test_long_rule_history_is_compacted_to_latest_state(spark, site):
    history = [
        make_rule_line("u", "a", "id"),
        make_rule_line("c", "b"),
        make_rule_line("d", "b"),
    ] * 40_000
    assert run_dimension_sync(
        site, history, [make_change_line("a", id=1), make_change_line("b", id=2)]
    ) == {"dim_a": [{"id": "1"}]}
    assert open_table(spark, (site.job().state / "rules").path).read().count() == 2


@pytest.mark.parametrize(
    "run", [sync_dimensions, sync_legacy_dimensions, route_changes]
)
def test_pending_rules_apply_to_all_changes_regardless_of_batch_size(site, run):
    for line in (
        make_rule_line("r", "a"),
        make_rule_line("c", "b"),
        make_rule_line("u", "a", "id"),
    ):
        site.deliver(config_changes=[line])
    site.deliver(
        ods_db=[make_change_line("a", id=1), make_change_line("b", id=2, name="x")]
    ).deliver(ods_db=[make_change_line("a", id=3)])

    def run_and_collect(name: str, files_per_batch: int | None) -> list[tuple]:
        output = run(site.job(name, files_per_batch, target=str(site.root / name)))
        return collect_rows(
            output.read() if run is route_changes else read_dimension_cells(output)
        )

    single_batch_rows = run_and_collect("at_once", None)
    assert (
        len(single_batch_rows) >= 3
        and run_and_collect("file_by_file", 1) == single_batch_rows
    )


def test_republishing_stale_keys_overwrites_previous_output(site):
    job = site.deliver(
        config_changes=[make_rule_line("r", "a")],
        ods_db=[make_change_line("a", "update", id=1)],
    ).job()
    publish_stale_keys(job)
    assert collect_rows(
        publish_stale_keys(job).parsed("cache_key string"), "cache_key"
    ) == [("DIM_A:1",)]


def test_backfill_avoids_composite_key_collisions_and_upserts_later_changes(site):
    def run_backfill(*records):
        reviews = [
            make_change_line(
                "review_info", user_id=user_id, course_id=course_id, id=review_id
            )
            for user_id, course_id, review_id in records
        ]
        table = backfill_dimension(site.deliver(ods_db=reviews).job())
        return collect_rows(table.attributes(), "user_id", "course_id", "id")

    distinct_key_rows = [
        ("1", "23", "1"),
        ("12", "3", "2"),
        ("a", "b,c", "3"),
        ("a,b", "c", "4"),
    ]
    assert run_backfill(*distinct_key_rows, ("1", None, "5")) == distinct_key_rows
    assert run_backfill(("1", "23", "6")) == [("1", "23", "6"), *distinct_key_rows[1:]]
    assert collect_rows(
        site.job("job_dim_course_review").quarantine.read(), "seq", "reason"
    ) == [(5, "no_key")]


def test_published_dimensions_are_plain_parquet_and_only_net_changes_are_relayed(
    spark, site
):
    sink = Sink("parquet", {"path": str(site.root / "sent")})

    def publish_and_relay(*course_ids):
        changes = [
            make_change_line("test_paper", "update", id=1, course_id=course_id)
            for course_id in course_ids
        ]
        publish_dimensions(site.deliver(ods_db=changes).job())
        relay_feed(site.job("relay"), FEED, sink)
        exported_df = spark.read.parquet(
            str(site.root / "warehouse" / "export" / "dim_test_paper")
        )
        relayed_df = spark.read.parquet(sink.options["path"]).selectExpr(
            "get_json_object(value, '$.course_id')"
        )
        return collect_rows(exported_df, "id", "course_id"), "".join(
            course_id for (course_id,) in collect_rows(relayed_df)
        )

    site.deliver(
        **{
            **dict.fromkeys(DIMENSIONS, []),
            "dim_test_paper": [{"id": "1", "course_id": "a"}],
        }
    )
    assert publish_and_relay("x", "b") == ([("1", "b")], "b")
    assert publish_and_relay("x", "b") == ([("1", "b")], "b")
    assert publish_and_relay("a") == ([("1", "a")], "ab")


def test_new_rule_creates_new_feed(site):
    route_changes(
        site.deliver(
            config_changes=[make_rule_line("r", "a")],
            ods_db=[make_change_line("a", id=1), make_change_line("b", id=2)],
        ).job()
    )
    site.deliver(config_changes=[make_rule_line("c", "b", sink_table="b_feed")])
    site.deliver(ods_db=[make_change_line("b", "update", id=3, name=None, x=1)])
    routed_df = route_changes(site.job()).parsed(
        "op_type string, kept_values map<string,string>"
    )
    assert collect_rows(routed_df) == [
        ("insert", {"id": "1"}, "dim_a"),
        ("update", {"id": "3", "name": None}, "b_feed"),
    ]


def test_landed_changes_are_filtered_by_table_and_day(site):
    lines = [
        make_change_line("a", id=1),
        make_change_line("a", ts=T0 + DAY, id=2),
        make_change_line("b", id=3),
        make_change_line("../A", id=4),
        "words",
    ]
    table = land_change_log(site.deliver(ods_db=lines).job())
    day = date(2024, 1, 1)
    assert collect_rows(read_landed_changes(table, "a", day, day), "new_values") == [
        ({"id": "1"},)
    ]
    assert collect_rows(read_landed_changes(table, "../A", day, day), "new_values") == [
        ({"id": "4"},)
    ]
    assert collect_rows(site.job().quarantine.read(), "payload", "reason") == [
        ("words", "not_object")
    ]


def test_repeated_user_merge_writes_no_new_files(site):
    existing_users = [{"id": "1", "nick_name": "same"}, {"id": "2", "nick_name": "old"}]
    nicknames = {1: "same", 2: None, 3: "new"}
    changes = [
        make_change_line("user_info", "update", id=user_id, nick_name=name)
        for user_id, name in nicknames.items()
    ]
    job = site.deliver(dim_user_info=existing_users, ods_db=changes).job()
    merged = collect_rows(merge_users(job), "id", "nick_name", "outcome")
    assert merged == [
        ("1", "same", "unchanged"),
        ("2", None, "updated"),
        ("3", "new", "inserted"),
    ]
    files_before = set((site.root / "warehouse").rglob("*"))
    assert collect_rows(merge_users(job), "id", "nick_name", "outcome") == [
        (*row[:2], "unchanged") for row in merged
    ]
    assert set((site.root / "warehouse").rglob("*")) == files_before


def test_user_export_quarantines_unparseable_birthdays(site):
    users = [
        {"id": "1", "birthday": "1970-01-02"},
        {"id": "2", "birthday": "1/2/70"},
        {"id": "3"},
    ]
    job = site.deliver(dim_user_info=users).job()
    exported_df = site.spark.read.text(export_users(job).folder.path)
    assert collect_rows(exported_df, "value")[0] == (
        '{"id":"1","birthday":"1970-01-02","birthdayTs":86400000}',
    )
    assert collect_rows(job.quarantine.read()) == [("2", "1/2/70", "bad_birthday")]


def test_lookup_misses_follow_keep_drop_or_fail_policy_and_are_always_reported(site):
    job = site.deliver(
        dim_test_paper=[{"id": "p", "course_id": "c"}, {"id": "orphan"}],
        dim_course_info=[{"id": "c"}],
        dim_user_info=[{"id": "u"}],
        exam_paper_feed=[
            {"paper_id": "p", "user_id": "u"},
            {"paper_id": "p"},
            {"paper_id": "orphan", "user_id": "v"},
        ],
    ).job()
    assert collect_rows(widen_exams(job).read(), "first_missing") == [
        (None,),
        ("course",),
        ("user",),
    ]
    assert collect_rows(widen_exams(job, "drop").read(), "first_missing") == [(None,)]
    with pytest.raises(PySparkException, match="no row found"):
        widen_exams(job, "fail")
    misses_df = PlainTable(job.warehouse.dws / "exam_lookup_misses").read()
    assert collect_rows(misses_df) == [("course", 1), ("paper", 0), ("user", 2)]


def test_cache_reuses_dataframe_until_table_changes_or_entry_expires(site):
    run_dimension_sync(
        site,
        [make_rule_line("r", "test_paper", "id,course_id")],
        [make_change_line("test_paper", id=1, course_id=10)],
    )
    cache = DimensionCache(site.job().warehouse)
    expiring_cache = DimensionCache(site.job().warehouse, max_age=0)
    cached_df = cache.get("dim_test_paper", "course_id")
    assert (
        collect_rows(cached_df) == [("1", "10")]
        and cache.get("dim_test_paper", "course_id") is cached_df
    )
    assert expiring_cache.get("dim_test_paper") is not expiring_cache.get(
        "dim_test_paper"
    )
    run_dimension_sync(
        site, changes=[make_change_line("test_paper", "update", id=1, course_id=20)]
    )
    assert collect_rows(cache.get("dim_test_paper", "course_id")) == [("1", "20")]


def test_cache_detects_new_file_in_partition(site):
    cache = DimensionCache(site.job().source)
    table_dir = site.root / "inputs" / "dim_test_paper.parquet"
    for expected_count, key in enumerate("pq", 1):
        staging = PipelineHarness(site.spark, site.root / key).deliver(
            dim_test_paper=[{"id": key}]
        )
        os.renames(
            next(staging.root.rglob("part-*")),
            table_dir / "region=north" / f"{key}.parquet",
        )
        assert cache.get("dim_test_paper").count() == expected_count
