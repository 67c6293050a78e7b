"""Parsing of ``ods_log``, the behaviour log, which has one JSON line per client event.

Each line has ``common`` (device, user, channel and so on), ``ts`` in epoch milliseconds, and optional sections.
A line with a ``start`` object is an app launch event, and its other optional sections are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from lyceum.functions.json import (
    with_column_evaluated_once,
    may_contain_string,
    with_object,
)
from lyceum.functions.numbers import parse_integer
from lyceum.functions.times import MILLIS, epoch_to_utc_date
from lyceum.operators.rows import filter_valid, screen, repartition_if_needed

ARRAY_PARTS = ("displays", "actions")

# Sent by clients that withhold their real device ID.
PLACEHOLDER_DEVICE_ID = "mid_000000"


def prefilter_lines(lines: DataFrame, *search_terms: str) -> DataFrame:
    """Drop lines that cannot contain any of ``search_terms`` as a JSON key or value, without parsing them."""
    return lines.where(may_contain_string(col("payload"), search_terms))


def validate_log_lines(lines: DataFrame, *wanted: str, dated: bool = True) -> DataFrame:
    """Add ``mid``, ``ts``, ``event_date`` and the ``wanted`` fields to each line, and a ``reason`` if it is invalid.

    Fields are given as paths such as ``page.page_id``, or just ``page`` to check whether the section is present.
    Other fields are not parsed, and each section becomes a column. If ``dated`` is set, a ``ts`` that cannot be
    converted to a date is invalid.
    """
    section_fields: dict[str, list[str]] = {"common": ["mid string"], "start": []}
    for path in wanted:
        section, _, field_name = path.partition(".")
        section_fields.setdefault(section, []).extend(
            [f"{field_name} string"] if field_name else []
        )
    section_types = {
        section: f"struct<{', '.join(fields)}>"
        for section, fields in section_fields.items()
    }
    section_types |= {
        section: f"array<{section_types[section]}>"
        for section in ARRAY_PARTS
        if section in section_types
    }
    schema = ", ".join(
        f"{section} {data_type}" for section, data_type in section_types.items()
    )
    decimals = "common" if "common.app_version" in wanted else "rare"
    parsed = with_object(
        repartition_if_needed(lines), f"struct<ts string, {schema}>", decimals
    )

    line = col("line")
    columns = {
        section: when(isnull(line.start), line[section]) for section in section_fields
    }
    columns |= {"common": line.common, "start": line.start, "mid": line.common.mid}
    with_ts = with_column_evaluated_once(
        parsed.withColumns(columns), "ts", parse_integer(line.ts)
    )
    return screen(
        with_ts.withColumn("event_date", epoch_to_utc_date("ts", MILLIS)),
        empty=isnull("payload") | (col("payload") == ""),
        not_object=line.isNull(),
        no_mid=isnull("mid"),
        bad_ts=isnull("event_date" if dated else "ts"),
    ).drop("line")


def parse_log_events(lines: DataFrame, *wanted: str, dated: bool = True) -> DataFrame:
    """Parse lines with :func:`validate_log_lines` and return only the valid events."""
    return filter_valid(
        validate_log_lines(lines.select("seq", "payload"), *wanted, dated=dated)
    ).drop("payload")
