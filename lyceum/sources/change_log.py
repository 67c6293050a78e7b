"""Parsing of ``ods_db``, the site database's change data capture (CDC) log, with one JSON line per changed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exists,
    from_json,
    isnotnull,
    map_concat,
    map_values,
    map_zip_with,
    when,
)

from lyceum.functions.json import (
    with_column_evaluated_once,
    escape_json,
    may_contain_string,
    unescape_json,
    with_object,
)
from lyceum.functions.numbers import parse_integer
from lyceum.operators.rows import repartition_if_needed

SITE_DATABASE = "edu"

# Upsert types carry the row's after image. A full table reload emits its rows as bootstrap-insert.
BOOTSTRAP_PREFIX = "bootstrap-"
UPSERT_TYPES = ("insert", "update", "bootstrap-insert")
ROW_CHANGE_TYPES = (*UPSERT_TYPES, "delete")

_ENVELOPE_SCHEMA = "database string, table string, type string, ts string"
_STRING_MAP_TYPE = "map<string,string>"


def parse_changes(
    lines: DataFrame, images: Sequence[str] = ("data",), exact_values: bool = True
) -> DataFrame:
    """Add ``is_object``, the envelope fields and the row ``images`` (``data``, ``old``) as string maps to each line.

    Disable ``exact_values`` for faster parsing when only the presence of fields matters.
    """
    image_fields = "".join(f", {image} {_STRING_MAP_TYPE}" for image in images)
    decimals = ("common" if images else "rare") if exact_values else "irrelevant"
    parsed = with_object(lines, f"struct<{_ENVELOPE_SCHEMA}{image_fields}>", decimals)
    for image in images:
        deduped_map = map_concat(col("line")[image])
        parsed = with_column_evaluated_once(
            parsed,
            image,
            _reparse_nested_values(deduped_map, image) if exact_values else deduped_map,
        )
    return parsed.select(
        *lines.columns,
        isnotnull("line").alias("is_object"),
        *_envelope_columns(),
        *images,
    )


def parse_table_changes(
    lines: DataFrame,
    tables: Sequence[str],
    change_types: Sequence[str],
    fields: Sequence[str],
    keep_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return ``keep_cols``, the envelope and string ``fields`` for site changes in ``tables`` and ``change_types``.

    Most lines cannot contain any of the table names and are filtered out before parsing.
    """
    candidates = repartition_if_needed(
        lines.select(*keep_cols, "payload").where(
            may_contain_string(col("payload"), tables)
        )
    )
    data_schema = ", ".join(f"{name} string" for name in fields)
    parsed = with_object(
        candidates,
        f"struct<{_ENVELOPE_SCHEMA}, data struct<{data_schema}>>",
        decimals="common",
    )
    return parsed.select(*keep_cols, *_envelope_columns(), "line.data.*").where(
        is_site_change(change_types) & col("table").isin(*tables)
    )


def is_site_change(change_types: Sequence[str]) -> Column:
    """Return a predicate that matches parsed changes from the site database with a type in ``change_types``."""
    return (col("database") == SITE_DATABASE) & col("type").isin(*change_types)


def _envelope_columns() -> list[Column]:
    return [
        col("line.database"),
        col("line.table"),
        col("line.type"),
        parse_integer("line.ts").alias("ts"),
    ]


def _reparse_nested_values(values: Column, image: str) -> Column:
    """Reparse nested JSON values, which are rare, so that their numbers are unquoted and keep their original format."""

    def is_nested(value: Column) -> Column:
        return value.startswith("{") | value.startswith("[")

    def resolve_value(_: Column, quoted: Column, exact: Column) -> Column:
        return when(is_nested(quoted), unescape_json(exact)).otherwise(quoted)

    reparsed = map_concat(
        from_json(escape_json(col("payload")), f"{image} {_STRING_MAP_TYPE}")[image]
    )
    has_nested = exists(map_values(col("line")[image]), is_nested)
    return when(has_nested, map_zip_with(values, reparsed, resolve_value)).otherwise(
        values
    )
