"""Tests for clickstream processing: new-visitor flags, feed records and search keywords."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict

from lyceum.functions.times import DAY
from lyceum.plans.traffic.errors import alert_on_error_bursts
from lyceum.plans.traffic.first_visits import new_visitor_flag_as_coded, rebuild_devices
from lyceum.plans.traffic.legacy_split import split_legacy_traffic
from lyceum.plans.traffic.searches import (
    search_feed_keywords,
    search_keywords_segmented,
    segment,
)
from lyceum.plans.traffic.split import (
    split_traffic,
    build_traffic_index,
    traffic_split_job,
)
from tests.support import T0, PipelineHarness, make_event_line, frame, collect_rows

PAYLOAD_PARTS = {
    "page": {"page_id": "p", "unknown": {"depth": [1.5, True]}},
    "displays": [{"item": "1", "order": 1}, {"item": "2", "pos": 5, "note": None}],
    "actions": [{"action_id": "a", "ts": 5}],
    "appVideo": {"video_id": "v", "play_sec": 30},
    "err": {"code": 1},
}
TIMESTAMP_FIELD = {"ts": T0 * 1000}


def group_by_topic(records) -> dict[str, list[dict]]:
    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    records_by_topic = defaultdict(list)
    for topic, value in collect_rows(records, "topic", "value"):
        records_by_topic[topic].append(
            json.loads(value, object_pairs_hook=reject_duplicate_keys)
        )
    return records_by_topic


def test_new_visitor_flags_under_standard_and_legacy_rules(site):
    reported_flags = [
        (0, "1"),
        (0, "1"),
        (1, "1"),
        (1, "1"),
        (2, "0"),
        (2, "1"),
        (2, "maybe"),
    ]
    site.deliver(
        ods_log=[
            make_event_line("m", day * DAY, flag, page={})
            for day, flag in reported_flags
        ]
    )
    assert [flag for _, flag in site.query(traffic_split_job, "seq", "is_new")] == [
        *"110000",
        "maybe",
    ]
    assert [
        flag for _, flag in site.query(new_visitor_flag_as_coded, "seq", "is_new")
    ] == [*"010100", "maybe"]


def test_new_traffic_job_bootstraps_from_rebuilt_device_table(spark, site):
    historical_lines = [
        make_event_line("old", -9 * DAY, "1"),
        make_event_line("later", -DAY, "1"),
    ]
    history_harness = PipelineHarness(spark, site.root / "history").deliver(
        ods_log=historical_lines
    )
    rebuild_devices(history_harness.job(target=site.job().target))
    split_traffic(
        site.deliver(
            ods_log=[make_event_line(mid, 0, "1", page={}) for mid in ("old", "new")]
        ).job()
    )
    feeds = split_traffic(
        site.deliver(ods_log=[make_event_line("later", 0, "1", page={})]).job()
    )
    assert collect_rows(build_traffic_index(feeds), "mid", "is_new") == [
        ("later", "0"),
        ("new", "1"),
        ("old", "0"),
    ]


def test_split_preserves_all_fields_and_applies_corrected_flag(site):
    lines = [
        make_event_line("m", 0, "0", start={"entry": "icon"}, **PAYLOAD_PARTS),
        make_event_line("m", 0, "1", **PAYLOAD_PARTS),
        make_event_line("m", displays=[]),
    ]
    records = group_by_topic(
        split_traffic(site.deliver(ods_log=[*lines, "[]", '{"ts":1}']).job()).read()
    )
    common = {"mid": "m", "is_new": "0"}
    metadata = {**TIMESTAMP_FIELD, "line_seq": 2, "element_no": 0}
    assert records == {
        "start": [{**common, **metadata, "line_seq": 1, "entry": "icon"}],
        "page": [{**common, **metadata, **PAYLOAD_PARTS["page"]}],
        "display": [
            {**common, **metadata, **display, "element_no": n}
            for n, display in enumerate(PAYLOAD_PARTS["displays"])
        ],
        "action": [{**common, **metadata, "action_id": "a", "ts": 5}],
        "video": [{**common, **metadata, **PAYLOAD_PARTS["appVideo"]}],
        "err": [{**common, **metadata, "common": common, "err": {"code": 1}}],
    }
    assert collect_rows(site.job().quarantine.read(), "payload", "reason") == [
        ("[]", "not_object"),
        ('{"ts":1}', "no_mid"),
    ]


def test_legacy_split_merges_array_elements_and_drops_fields(site):
    lines = [
        make_event_line("m", 0, "1", **PAYLOAD_PARTS),
        make_event_line("m", start={"entry": "icon"}, **PAYLOAD_PARTS),
        make_event_line("z", displays=[]),
    ]
    records = group_by_topic(
        split_legacy_traffic(
            site.deliver(ods_log=lines).job(), correct_flags=True
        ).read()
    )
    common = {"mid": "m", "is_new": "0"}
    assert records == {
        "start": [{"entry": "icon"}],
        "page": [{**common, **TIMESTAMP_FIELD}],
        "display": [
            {"item": "2", "order": 1, "pos": 5, **TIMESTAMP_FIELD, **common},
            {**TIMESTAMP_FIELD, "mid": "z"},
        ],
        "action": [{"action_id": "a", "ts": 5, **common}],
        "video": [{**common, **TIMESTAMP_FIELD, **PAYLOAD_PARTS["appVideo"]}],
        "err": [{"common": common, "err": {"code": 1}, **TIMESTAMP_FIELD}],
    }


def test_late_events_can_retract_only_alert_of_day_and_invalid_events_are_ignored(site):
    def run_batch(*lines):
        return collect_rows(
            alert_on_error_bursts(site.deliver(ods_log=lines).job()).read(),
            "error_code",
            "device_share",
        )

    assert run_batch(
        make_event_line("a", err={"code": 7}), make_event_line("b", err={"code": 7})
    ) == [("7", 1.0)]
    assert run_batch(None) == [("7", 1.0)]
    assert run_batch(*(make_event_line(mid) for mid in "cdefgh")) == [("7", 0.25)]
    assert run_batch(make_event_line("i")) == []


def test_segmentation_equals_forward_maximum_matching(spark):
    rng = random.Random(2)
    characters = "甲乙丙丁𠀀"
    words = {"".join(rng.choices(characters, k=rng.randint(1, 9))) for _ in range(25)}
    texts = [
        "".join(
            rng.choices(characters * 4 + "a \n😀", k=rng.choice([0, 1, 5, 30, 2000]))
        )
        for _ in range(60)
    ]
    longest_match_pattern = "|".join(sorted(words, key=len, reverse=True))
    delimited_texts = [
        re.sub(longest_match_pattern, r" \g<0> ", text) for text in texts
    ]
    expected = [
        re.sub(f"[{characters}]+", r" \g<0> ", text).split() for text in delimited_texts
    ]
    segmented_df = segment(
        frame(spark, "n int, text string", enumerate(texts)),
        frame(spark, "word string", zip(words)),
    )
    assert [
        text.split() for _, text in collect_rows(segmented_df, "n", "text")
    ] == expected


def test_segmentation_matches_words_of_any_length_or_script_and_keeps_unmatched_runs_intact(
    site,
):
    words = ["中华人民共和国", "人民", " 书 ", "C语言", "java", "", None, "人民"]
    texts = ["中华人民共和国的人民", "琵琶书", "学c语言javascript", "abc语言", None]
    site.deliver(
        search_dictionary=[{"word": word} for word in words],
        ods_log=[
            make_event_line("m", page={"item_type": "keyword", "item": text})
            for text in texts
        ],
        search_feed=[
            {"mid": "m", "search_text": text, "ts": T0 * 1000} for text in texts
        ],
    )
    expected = sorted(
        [
            "中华人民共和国",
            "的",
            "人民",
            "琵琶",
            "书",
            "学",
            "c语言",
            "javascript",
            "abc",
            "语言",
        ]
    )
    for query in (search_keywords_segmented, search_feed_keywords):
        assert site.query(query, "word", "searches") == [(word, 1) for word in expected]


def test_split_preserves_numeric_precision(site):
    numbers_json = '{"spot":[0.12345678901234567890123,1.50,{"z":1E2}],"price ":9.90}'
    line = make_event_line("m", page="?", err="?", displays=["?"]).replace(
        '"?"', numbers_json
    )
    records = collect_rows(
        split_traffic(site.deliver(ods_log=[line]).job()).read(), "value"
    )
    assert len(records) == 3
    assert all(
        fragment in value
        for (value,) in records
        for fragment in numbers_json[1:-1].rsplit(",", 1)
    )


def test_is_new_flag_is_corrected_regardless_of_json_encoding(site):
    return_visit_line = make_event_line("m", DAY, "1", page={})
    encoding_variants = [
        return_visit_line.replace('"1"', "\n1"),
        return_visit_line.replace('"1"', r'"\u0031"'),
        return_visit_line.replace("is_", r"is\u005F"),
    ]
    site.deliver(ods_log=[make_event_line("m", 0, "1", page={}), *encoding_variants])
    assert [flag for _, flag in site.query(traffic_split_job, "seq", "is_new")] == [
        *"1000"
    ]
