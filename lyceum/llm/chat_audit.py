"""Parses formatted conversations to verify that a template round-trips losslessly and produces correct loss masks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lyceum.llm.chat import ChatTemplate
from lyceum.llm.tasks import configure_session

DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
TOTALS_SCHEMA = "n_attachments long, expanded_tokens long"
ROWS_PER_BATCH = 4096


def audit_conversations(
    segments: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute audit metrics per ``conv_id`` by parsing the output of ``format_conversations``.

    ``turns_sha256`` hashes role, newline, text, newline for every turn. ``loss_chars`` and ``loss_sha256`` are the
    length and digest of the unescaped text in the loss spans. Conversations marked ``is_whole`` need no shuffle.
    Digests depend on order, so the segments of any other conversation stream through one task, one batch at a time.
    """
    template = template or ChatTemplate()
    configure_session(segments.sparkSession)
    schema = StructType(
        [
            segments.schema["conv_id"],
            *StructType.fromDDL(f"{DIGESTS_SCHEMA}, {TOTALS_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        audits = (
            {"conv_id": conv_id, **_audit_segments(rows, template)}
            for conv_id, rows in conversations
        )
        while batch_rows := list(islice(audits, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    whole_df = segments.where("is_whole")
    split_df = segments.where(~col("is_whole"))
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("segment")
    )
    return whole_df.mapInArrow(audit_partition, schema).unionByName(
        sorted_df.mapInArrow(audit_partition, schema)
    )


def _audit_segments(segments: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(
        [
            "n_turns",
            "loss_chars",
            "formatted_chars",
            "n_attachments",
            "expanded_tokens",
        ],
        0,
    )
    for segment in segments:
        formatted = segment["formatted"]
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
        counts["n_attachments"] += len(segment["attachments"])
        counts["expanded_tokens"] += segment["expanded_tokens"]
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
