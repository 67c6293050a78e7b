"""Build JSON records from JSON fragments, preserving each member's type and formatting.

Members are concatenated as text, and a record is only reparsed to remove duplicate keys or, on request, nulls.
Fragments come from escaped JSON (see :func:`lyceum.functions.json.escape_json`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    from_json,
    is_variant_null,
    json_object_keys,
    lit,
    map_concat,
    map_filter,
    octet_length,
    size,
    substr,
    to_json,
    when,
)

from lyceum.functions.json import (
    with_column_evaluated_once,
    unescape_json,
    unescape_scalar,
)


def object_or_null(fragment: Column) -> Column:
    """Return ``fragment`` if it is a JSON object, otherwise null."""
    return when(fragment.startswith("{"), fragment)


def get_scalar(json_object: Column, key: str) -> Column:
    """Extract the value of ``key`` as a string, skipping the parse if the object cannot contain the key."""
    return when(
        json_object.contains(f'"{key}":'),
        unescape_scalar(from_json(json_object, f"{key} string")[key]),
    )


def build_member(key: str, value: Column) -> Column:
    """Build a ``"key":value`` pair from an integer or JSON text. Returns null if ``value`` is null."""
    return concat(lit(f'"{key}":'), value.cast("string"))


def extract_members(json_object: Column) -> Column:
    """Strip the outer braces from a compact JSON object. Returns null if the object is empty."""
    body_length = octet_length(json_object) - 2
    return when(
        body_length > 0,
        substr(json_object.cast("binary"), lit(2), body_length).cast("string"),
    )


def build_object(*members: Column) -> Column:
    """Build a JSON object from members or arrays of members, skipping nulls. Later duplicate keys take precedence."""
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def select_members(json_object: Column, *keys: str) -> Column:
    """Project a JSON object onto ``keys``, filling missing keys with null."""
    schema = ", ".join(f"{key} variant" for key in keys)
    return to_json(from_json(json_object, schema), {"ignoreNullFields": "false"})


def normalize_object(
    record: Column, without: tuple[str, ...] = (), keep_nulls: bool = True
) -> Column:
    """Deduplicate the keys of a JSON object and drop those listed in ``without``."""
    members = map_concat(from_json(record, "map<string,variant>"))
    if without:
        members = map_filter(members, lambda key, _: ~key.isin(*without))
    if not keep_nulls:
        members = map_filter(members, lambda _, value: ~is_variant_null(value))
    return to_json(members)


def with_json_value(
    df: DataFrame, record: Column, keep_nulls: bool = True
) -> DataFrame:
    """Add a ``value`` column with the final, unescaped JSON for a ``record`` built from escaped fragments."""
    value, keys = col("value"), col("_names")
    df = with_column_evaluated_once(
        with_column_evaluated_once(df, "value", record),
        "_names",
        json_object_keys(value),
    )
    needs_cleanup = size(array_distinct(keys)) < size(keys)
    if not keep_nulls:
        needs_cleanup |= value.contains(":null")
    df = df.withColumn(
        "value",
        when(needs_cleanup, normalize_object(value, keep_nulls=keep_nulls)).otherwise(
            value
        ),
    )
    return df.withColumn("value", unescape_json(value)).drop("_names")
