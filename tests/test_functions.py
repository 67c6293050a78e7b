"""Tests for the JSON, number, time, text and name helpers. Malformed lines are synthetic."""

from __future__ import annotations

import json
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from lyceum.functions.json import (
    escape_json,
    may_contain_string,
    wanted_or_malformed,
    with_object,
)
from lyceum.functions.names import (
    camel_case,
    decode_storage_name,
    snake_case,
    encode_storage_name,
)
from lyceum.functions.numbers import (
    floor_div,
    parse_integer,
    parse_decimal,
    parse_quantity,
)
from lyceum.functions.records import (
    build_member,
    extract_members,
    build_object,
    with_json_value,
)
from lyceum.functions.text import distinct_words, split_distinct_names, normalize_answer
from lyceum.functions.times import (
    MAX_EPOCH_SECONDS_EXCLUSIVE,
    MIN_EPOCH_SECONDS,
    MILLIS,
    SECONDS,
    format_utc_timestamp,
    epoch_to_timestamp,
    date_to_epoch_millis,
    epoch_to_utc_date,
)
from lyceum.sources.change_log import parse_changes
from tests.support import frame


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string", prepare=lambda df: df
) -> None:
    df = prepare(
        frame(spark, f"payload {data_type}", [(payload,) for payload in cases])
    )
    assert dict(map(tuple, df.select("payload", expression).collect())) == cases


@pytest.mark.parametrize(
    "schema", ["struct<a string, b struct<c string>>", "map<string,string>"]
)
def test_accepts_only_a_single_strict_json_object(spark, schema):
    valid = [
        "{}",
        ' {"a" : 1}\n',
        '{"b":5}',
        '{"b":[{"c":1}],"z":[1,{"y":null}]}',
        '{"a":1,"a":2}',
        '{"a":"\\u00e9"}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        "[]",
        '[{"a":1}]',
        "{'a':1}",
        "{a:1}",
        '{"a":1',
        '{"a":1,}',
        '{"a":01}',
    ]
    invalid += ['{"a":1}x', '{"a":1}}', '{"a":1}]', '{"a":1},{"a":2}', '{"a":1}{"a":2}']
    invalid += ['{"a":NaN}', '{"a":1.}', '{"a":01.5}']
    invalid += [
        '{"a":"tab\t"}',
        '{"a":"\\q"}',
        '{"b":{"c":NaN},"a":1}',
        '{"z":"\\q","a":1}',
        '{"a":1/**/}',
        '{"a":1}]}',
    ]
    injection_suffixes = [
        '],"x":[1',
        '],"x":[',
        '],"whole":true} junk',
        '],"x":[]}}',
        ']},"frame":{"x":[{}',
        ']},"y":{"x":[',
    ]
    invalid += [
        "{1.5:2}",
        '{"a":[1.5 2.5]}',
        '{"a":+1.5}',
        *(f'{{"a":1}}{suffix}' for suffix in injection_suffixes),
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    for decimals in ("rare", "common", "marked"):
        assert_expression_results(
            spark,
            isnotnull("line"),
            cases,
            prepare=partial(with_object, schema=schema, decimals=decimals),
        )
    keep_empty_objects = partial(wanted_or_malformed, wanted=col("payload") == "{}")
    assert_expression_results(
        spark, lit(0), dict.fromkeys(["{}", *invalid], 0), prepare=keep_empty_objects
    )


@pytest.mark.parametrize("decimals", ["rare", "common"])
def test_json_parsing_preserves_number_literals(spark, decimals):
    numbers = [
        "30",
        "-3",
        "199.00",
        "0.0000001",
        "12345678.90",
        "1e3",
        "1E+03",
        "-0",
        "-0.0",
        "1" + "0" * 30,
    ]
    cases = {f'{{"x":"1.5", "a" : {number} }}': number for number in numbers}
    cases |= {f'{{"a"{" " * 40}:{" " * 40}199.00}}': "199.00", '{"a":1e999}': "1e999"}
    cases |= {
        json.dumps({"b": '"\n' * 20_000, "c": [7] * 20_000})[:-1] + ',"a":1.50}': "1.50"
    }
    json_like_strings = [":1.50,", '":1.50,"', 'x":1.50}', "\\", "true"]
    cases |= {
        json.dumps({"a": text, "b": 2.5}, separators=",:"): text
        for text in json_like_strings
    }
    cases |= {
        '{"a":true}': "true",
        '{"a":null}': None,
        '{"A":1}': None,
        '{"a":1,"a":2.50}': "2.50",
    }
    schema = "struct<a string, x string>"
    assert_expression_results(
        spark, "line.a", cases, prepare=lambda df: with_object(df, schema, decimals)
    )


def test_type_mismatch_does_not_affect_sibling_values(spark):
    line = '{"list":[1,{"x":"kept"},[2]],"after":"also kept"}'
    schema = "struct<list array<struct<x string>>, after string>"
    parsed_df = with_object(frame(spark, "payload string", [(line,)]), schema)
    assert tuple(parsed_df.select("line.list.x", "line.after").first()) == (
        [None, "kept", None],
        "also kept",
    )


def test_merged_records_deduplicate_keys_and_preserve_types_and_literals(spark):
    other_members = '"b":"30.0","d":{"e":[true,null,0.12345678901234567890123,1e2],"f":1.50},"g":"{é\\n"'
    record = build_object(
        extract_members(escape_json(col("payload"))),
        lit(None).cast("string"),
        build_member("n", lit(7)),
    )
    cases = {
        "{}": '{"n":7}',
        f'{{"a":30.0,"c":null,{other_members}}}': f'{{"a":30.0,"c":null,{other_members},"n":7}}',
        f'{{"n":1,"a":30.0,"c":null,{other_members}}}': f'{{"n":7,"a":30.0,"c":null,{other_members}}}',
    }
    assert_expression_results(
        spark, "value", cases, prepare=lambda df: with_json_value(df, record)
    )
    cases_without_nulls = {
        payload: expected.replace('"c":null,', "")
        for payload, expected in cases.items()
    }
    assert_expression_results(
        spark,
        "value",
        cases_without_nulls,
        prepare=lambda df: with_json_value(df, record, keep_nulls=False),
    )


def test_row_images_store_scalars_as_strings_and_nested_values_as_json(spark):
    line = '{"data":{"price":9.90,"gone":null,"tags":{"z":1.5,"a":[1]},"text":"{","twice":1,"twice":2}}'
    expected = {
        "price": "9.90",
        "gone": None,
        "tags": '{"z":1.5,"a":[1]}',
        "text": "{",
        "twice": "2",
    }
    assert_expression_results(
        spark,
        "data",
        {line: expected, '{"data":{}}': {}, '{"data":[]}': None},
        prepare=parse_changes,
    )


def test_number_literals_are_preserved_for_any_key_and_nesting_depth(spark):
    keys = ["price ", "a:", "b,", "c[", "d{", "e\\", ""]
    nested = '{"p":0.12345678901234567890123,"q":[9.90,-0,"1.0"]}'
    line = (
        '{"data":{'
        + "".join(f"{json.dumps(key)}:9.90," for key in keys)
        + f'"deep":{nested}}}}}'
    )
    assert_expression_results(
        spark,
        "data",
        {line: {**dict.fromkeys(keys, "9.90"), "deep": nested}},
        prepare=parse_changes,
    )


def test_string_prefilter_has_no_false_negatives_for_escaped_strings(spark):
    cases = {
        '{"t":"ab"}': True,
        '{"t":"\\u0061b"}': True,
        '{"t":"abc"}': False,
        '{"t":"a\\nb"}': False,
    }
    assert_expression_results(spark, may_contain_string(col("payload"), ["ab"]), cases)
    assert_expression_results(
        spark,
        may_contain_string(col("payload"), ["a/b"]),
        {'{"t":"a\\/b"}': True, '{"t":"ab"}': False},
    )


def test_malformed_numbers_parse_to_null(spark):
    blank_values = [None, "", " ", "-"]
    invalid_cases = dict.fromkeys(
        [
            *blank_values,
            "NaN",
            "Infinity",
            "1e2",
            "+5",
            "8,5",
            ".5",
            "5.",
            "5\n",
            "\t5",
            "٣",
            "5d",
        ]
    )
    assert_expression_results(
        spark, parse_decimal("payload"), {**invalid_cases, " -7.50 ": -7.5, "007": 7.0}
    )
    assert_expression_results(
        spark,
        parse_integer("payload"),
        {**invalid_cases, "-007": -7, " 7": None, "7.0": None, str(2**63): None},
    )
    assert_expression_results(
        spark,
        parse_quantity("payload"),
        {
            **invalid_cases,
            "030": 30,
            "999999999": 999_999_999,
            "0000000001": None,
            "-3": None,
        },
    )
    assert_expression_results(
        spark,
        parse_quantity("payload", digits=2, signed=True),
        {**invalid_cases, "-30": -30, "-0": 0, "100": None},
    )


def test_floor_division_is_exact_at_boundary_values(spark):
    numbers = [0, 999, 1000, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    assert_expression_results(
        spark,
        floor_div("payload", 1000),
        {number: number // 1000 for number in numbers},
        "bigint",
    )


def test_epoch_conversions_use_utc_and_return_null_when_out_of_range(spark):
    date_cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        MAX_EPOCH_SECONDS_EXCLUSIVE * 1000 - 1: date.max,
        MAX_EPOCH_SECONDS_EXCLUSIVE * 1000: None,
    }
    assert_expression_results(
        spark, epoch_to_utc_date("payload", MILLIS), date_cases, "bigint"
    )
    timestamp_cases = {
        MIN_EPOCH_SECONDS: "0001-01-01 00:00:00",
        MIN_EPOCH_SECONDS - 1: None,
        2**63 - 1: None,
    }
    dst_gap_cases = {1_710_037_800: "2024-03-10 02:30:00"}
    assert_expression_results(
        spark,
        format_utc_timestamp(epoch_to_timestamp("payload", SECONDS)),
        timestamp_cases | dst_gap_cases,
        "bigint",
    )


def test_date_to_epoch_millis_accepts_only_valid_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "0000-00-00",
            "0000-01-01",
            "1999-02-30",
            "1999/02/03",
            "1999-2-3",
            "1999-02-03 ",
        ]
    )
    valid_cases = {
        "1970-01-02": 86_400_000,
        "1969-12-31": -86_400_000,
        "0001-01-01": MIN_EPOCH_SECONDS * 1000,
    }
    assert_expression_results(
        spark, date_to_epoch_millis("payload"), invalid_cases | valid_cases
    )


def test_text_helpers(spark):
    assert_expression_results(
        spark,
        distinct_words("payload"),
        {"Émile_ÉMILE　4K 数据库!": ["émile", "4k", "数据库"], "?½": []},
    )
    assert_expression_results(
        spark,
        normalize_answer("payload"),
        {"  A  É ": "a  é", "\tA": "\ta", "  ": None, None: None},
    )
    assert_expression_results(
        spark, split_distinct_names("payload"), {"a, b,a,": ["a", " b", ""], None: []}
    )


def test_camel_and_snake_case():
    assert [camel_case(name) for name in ("id", "login_name", "COURSE_ID")] == [
        "id",
        "loginName",
        "courseId",
    ]
    assert [snake_case(name) for name in ("id", "loginName", "COURSE_ID")] == [
        "id",
        "login_name",
        "course_id",
    ]


def test_storage_names_are_path_safe_unique_and_reversible():
    names = [
        "dim_user",
        "Dim_user",
        "",
        "_key",
        "../up",
        "a.b",
        " a",
        "~41~",
        "数据",
        "😀",
    ]
    encoded = [encode_storage_name(name) for name in names]
    assert encoded[0] == "dim_user"
    assert [decode_storage_name(name) for name in encoded] == names
    assert len({name.lower() for name in encoded}) == len(names)
    assert not any(name.startswith("_") or set(name) & set("./ ") for name in encoded)
