"""Validate the lines of both raw topics and quarantine the invalid ones for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, size, when

from lyceum.operators.rows import screen, repartition_if_needed, union_all
from lyceum.sources.behaviour_log import validate_log_lines
from lyceum.sources.change_log import ROW_CHANGE_TYPES, parse_changes
from lyceum.sources.tables import PlainTable
from lyceum.streaming.job import Batch, Job


def validate_change_lines(lines: DataFrame) -> DataFrame:
    """Parse change log lines from any database and set a rejection ``reason`` on the invalid ones."""
    return screen(
        parse_changes(repartition_if_needed(lines), exact_values=False),
        empty=isnull("payload") | (col("payload") == ""),
        not_object=~col("is_object"),
        bad_ts=isnull("ts"),
        no_data=col("type").isin(*ROW_CHANGE_TYPES)
        & (isnull("data") | (size("data") == 0)),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Validate each line according to its ``topic``, adding a ``reason`` and a ``verdict`` of good or bad."""
    events = validate_log_lines(lines.where(col("topic") == "ods_log"), dated=False)
    changes = validate_change_lines(lines.where(col("topic") == "ods_db"))
    validated_lines = union_all(
        *(df.select(*lines.columns, "reason") for df in (events, changes))
    )
    verdict = when(isnull("reason"), "good").otherwise("bad")
    return validated_lines.withColumn("verdict", verdict).fillna({"reason": "none"})


def quarantine_raw_lines(job: Job) -> PlainTable:
    """Write all raw lines partitioned by verdict, topic and reason. A single write keeps the output exactly-once."""
    table = PlainTable(job.warehouse.ods / "lines", ["verdict", "topic", "reason"])
    lines = union_all(
        *(
            job.source.stream(topic).withColumn("topic", lit(topic))
            for topic in ("ods_log", "ods_db")
        )
    )

    def write_batch(batch: Batch) -> None:
        batch.write(table.append, classify_lines(batch.rows))

    job.each_batch(lines, write_batch)
    return table


def raw_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines of both raw topics with their rejection reasons."""
    lines = quarantine_raw_lines(Job.one_off(spark, "raw_lines", data_dir)).read()
    return lines.where(col("verdict") == "bad").select(
        "topic", "seq", "reason", "payload"
    )
