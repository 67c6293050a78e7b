"""Split the behaviour log into six JSON feeds: start, page, display, action, video and err.

Records preserve every field the client sent, known or not, with its JSON type. Each batch is scanned twice instead of
being cached: first for device IDs and flags only, then in full, straight from the source into the feeds. Only lines
that may be flagged as new depend on their device's first-visit date; the first scan persists those to disk.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from lyceum.functions.json import (
    with_column_evaluated_once,
    escape_json,
    unescape_scalar,
    with_object,
)
from lyceum.functions.numbers import parse_integer
from lyceum.functions.records import (
    object_or_null,
    build_member,
    extract_members,
    build_object,
    select_members,
    normalize_object,
    get_scalar,
    with_json_value,
)
from lyceum.functions.times import MILLIS, valid_epoch_or_null
from lyceum.operators.rows import repartition_if_needed, union_all
from lyceum.plans.traffic.first_visits import (
    NEW_FLAG,
    RETURNING_FLAG,
    accept_flagged_events,
    find_false_new_flags,
)
from lyceum.sources.behaviour_log import ARRAY_PARTS
from lyceum.sources.tables import JsonFeeds
from lyceum.streaming.job import Batch, Job

FEEDS = "traffic"
FLAT_PARTS = ("page", "appVideo", *ARRAY_PARTS)

RAW_PARTS_SCHEMA = """struct<
    ts string, common string, start string, page string, appVideo string, err string,
    displays array<string>, actions array<string>
>"""


class TopicSpec(NamedTuple):
    """A topic's source ``part`` of the log line, and the field that holds the ``subject`` of its records."""

    part: str
    subject: str


TOPICS = {
    "start": TopicSpec("start", "entry"),
    "page": TopicSpec("page", "page_id"),
    "display": TopicSpec("displays", "item"),
    "action": TopicSpec("actions", "action_id"),
    "video": TopicSpec("appVideo", "video_id"),
    "err": TopicSpec("err", "err.code"),
}


def with_refused_flag(
    lines: DataFrame, reset_seqs: DataFrame, claims: DataFrame | None = None
) -> DataFrame:
    """Add ``is_refused``, true for lines whose ``seq`` is in ``reset_seqs``.

    Only lines that may be flagged as new are joined. A caller that already has them can pass them as ``claims`` to
    avoid an extra scan of all lines.
    """
    claims = lines.where(_may_be_flagged_new()) if claims is None else claims
    joined = claims.join(
        reset_seqs.select("seq", lit(True).alias("is_refused")), "seq", "left"
    )
    return union_all(lines.where(~_may_be_flagged_new()), joined)


def parse_full_events(
    lines: DataFrame,
    reset_seqs: DataFrame | None = None,
    dated: bool = True,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Parse valid lines into ``seq``, ``ts``, the members of ``common`` and each part as JSON.

    The new-visitor flag is reset for lines in ``reset_seqs``.
    ``err`` is the whole line, still nested, without the parts that have their own feeds.
    For ``claims``, see :func:`with_refused_flag`.
    """
    lines = repartition_if_needed(lines.select("seq", "payload"))
    lines = (
        lines.withColumn("is_refused", lit(False))
        if reset_seqs is None
        else with_refused_flag(lines, reset_seqs, claims)
    )
    parsed = with_column_evaluated_once(
        with_object(lines, RAW_PARTS_SCHEMA, "marked"),
        "ts",
        parse_integer(unescape_scalar(col("line.ts"))),
    )
    valid_lines = parsed.where(
        isnotnull(valid_epoch_or_null("ts", MILLIS) if dated else "ts")
        & _has_device_id()
    )
    return with_column_evaluated_once(valid_lines, "redone", _reparsed_fields()).select(
        "seq", "ts", inline(array(_event_struct()))
    )


def build_traffic_records(events: DataFrame) -> DataFrame:
    """Build one record per part of a line, or per element of an array part, with its ``topic`` and JSON ``value``.

    A record has the common fields, the part's fields, ``ts`` (the element's own, if present), and the unique key
    ``line_seq`` and ``element_no``. On a name collision, the device ID and flag come from the line and the subject from
    the part. An error record keeps ``common`` and ``err`` nested, with the device ID and flag at the top level.
    """
    parts = events.select(
        "seq", "ts", "common", inline(array(*map(_object_texts, TOPICS)))
    )
    elements = parts.select("*", posexplode("objects").alias("element_no", "part"))
    return with_json_value(
        elements.where(object_or_null(col("part")).isNotNull()), _record_json()
    ).select("topic", "value")


def split_traffic(job: Job) -> JsonFeeds:
    """Quarantine invalid log lines, correct the new-visitor flag on the valid ones and write the six feeds."""
    feeds = JsonFeeds(job.warehouse.dwd / FEEDS)

    def process_batch(batch: Batch) -> None:
        flags = accept_flagged_events(
            batch, claim_line=when(_may_be_flagged_new(), col("payload"))
        )
        reset_seqs = batch.keep(find_false_new_flags(flags, batch))
        candidate_lines = flags.select("seq", col("claim_line").alias("payload")).where(
            isnotnull("payload")
        )
        batch.write(
            feeds.append,
            build_traffic_records(
                parse_full_events(batch.rows, reset_seqs, claims=candidate_lines)
            ),
        )

    job.each_batch(job.source.stream("ods_log"), process_batch)
    return feeds


def build_traffic_index(feeds: JsonFeeds) -> DataFrame:
    """Return the key, device ID, flag, timestamp and subject of every written record."""
    top_level_fields = [
        "mid",
        "is_new",
        "ts",
        *(topic.subject for name, topic in TOPICS.items() if name != "err"),
    ]
    string_fields_ddl = ", ".join(f"{name} string" for name in top_level_fields)
    records = feeds.parsed(
        f"line_seq bigint, element_no int, err struct<code string>, {string_fields_ddl}"
    )
    subject = coalesce(
        *(
            when(col("topic") == name, col(topic.subject))
            for name, topic in TOPICS.items()
        )
    )
    records = records.withColumns(
        {"seq": col("line_seq"), "ts": col("ts").cast("bigint"), "subject": subject}
    )
    return records.select(
        "seq", "topic", "element_no", "mid", "is_new", "ts", "subject"
    )


def traffic_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic split and return one row per record of the six feeds."""
    return build_traffic_index(
        split_traffic(Job.one_off(spark, "traffic_split", data_dir))
    )


def _may_be_flagged_new() -> Column:
    """Check whether a raw line may be flagged as new. Any encoding the regex misses must escape an ASCII character."""
    return col("payload").rlike(rf'"is_new"\s*:\s*"?{NEW_FLAG}') | col(
        "payload"
    ).contains("\\u00")


def _has_device_id() -> Column:
    """Check whether ``common`` has a ``mid``. For a typical flat object without nulls, matching the key avoids parsing."""
    common = col("line.common")
    matches_fast_path = common.rlike(r'[{,]"mid":') & ~common.rlike(r'":[n{\[]')
    return object_or_null(common).isNotNull() & (
        matches_fast_path | get_scalar(common, "mid").isNotNull()
    )


@cache
def _reparsed_fields() -> Column:
    """Build the fields that need a second parse on a few lines: a corrected ``common`` and an error line's ``rest``."""
    corrected_common = normalize_object(
        build_object(
            extract_members(col("line.common")), lit(f'"is_new":"{RETURNING_FLAG}"')
        )
    )
    error_payload = when(
        object_or_null(col("line.err")).isNotNull(),
        normalize_object(escape_json(col("payload")), without=FLAT_PARTS),
    )
    return struct(
        when(col("is_refused"), corrected_common).alias("common"),
        error_payload.alias("rest"),
    )


@cache
def _event_struct() -> Column:
    """Build a struct of a parsed line's ``common`` members and parts. For a start event, all other parts are null."""
    line = col("line")
    corrected_common = col("redone.common")
    error_payload = col("redone.rest")
    parts = {
        part: line[part] if part in ARRAY_PARTS else object_or_null(line[part])
        for part in FLAT_PARTS
    }
    parts["err"] = when(
        error_payload.isNotNull(),
        build_object(
            extract_members(error_payload), build_member("common", corrected_common)
        ),
    )
    start_part = object_or_null(line.start)
    other_parts = (
        when(start_part.isNull(), value).alias(part) for part, value in parts.items()
    )
    return struct(
        extract_members(coalesce(corrected_common, line.common)).alias("common"),
        start_part.alias("start"),
        *other_parts,
    )


@cache
def _record_json() -> Column:
    part = col("part")
    common = col("common")
    is_error = col("topic") == "err"
    # Two rarely needed overrides: they mask a common field named like the subject, and a part's own device ID or flag.
    subject_key = concat(lit('"'), "subject", lit('":'))
    null_subject = when(common.contains(subject_key), concat(subject_key, lit("null")))
    needs_device_fields = (
        is_error | part.contains('"mid":') | part.contains('"is_new":')
    )
    device_fields = when(
        needs_device_fields,
        extract_members(select_members(build_object(common), "mid", "is_new")),
    )
    has_own_ts = col("is_element") & parse_integer(get_scalar(part, "ts")).isNotNull()
    metadata = {
        "ts": when(~has_own_ts, col("ts")),
        "line_seq": col("seq"),
        "element_no": col("element_no"),
    }
    metadata_members = (build_member(name, value) for name, value in metadata.items())
    return build_object(
        when(~is_error, common),
        null_subject,
        extract_members(part),
        device_fields,
        *metadata_members,
    )


@cache
def _object_texts(name: str) -> Column:
    """Build a struct of a topic's metadata and its candidate ``objects``, as JSON strings that may not be objects."""
    part, subject = TOPICS[name]
    objects = col(part) if part in ARRAY_PARTS else when(isnotnull(part), array(part))
    metadata = {"topic": name, "subject": subject, "is_element": part in ARRAY_PARTS}
    return struct(
        *(lit(value).alias(key) for key, value in metadata.items()),
        objects.alias("objects"),
    )
