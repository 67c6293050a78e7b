"""Land the full change log in a typed table, so downstream jobs can read by table and date without parsing JSON."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lyceum.functions.times import (
    SECONDS,
    format_utc_timestamp,
    epoch_to_timestamp,
    epoch_to_utc_date,
)
from lyceum.operators.rows import screen, repartition_if_needed
from lyceum.sources.change_log import parse_changes
from lyceum.sources.tables import PlainTable
from lyceum.streaming.job import Batch, Job

PARTITION_COLUMNS = ("table_folder", "event_date")


def to_landing_schema(changes: DataFrame) -> DataFrame:
    """Map parsed changes to the landing table's schema."""
    return changes.select(
        "seq",
        col("database").alias("source_db"),
        col("table").alias("source_table"),
        col("type").alias("change_type"),
        col("data").alias("new_values"),
        col("old").alias("old_values"),
        "ts",
        format_utc_timestamp(epoch_to_timestamp("ts", SECONDS)).alias("event_time"),
        _table_folder(col("table")).alias("table_folder"),
        epoch_to_utc_date("ts", SECONDS).alias("event_date"),
    )


def land_change_log(job: Job) -> PlainTable:
    """Write well-formed changes partitioned by source table and date, and quarantine malformed lines."""
    table = PlainTable(job.warehouse.ods / "changes", PARTITION_COLUMNS)

    def process_batch(batch: Batch) -> None:
        parsed = parse_changes(repartition_if_needed(batch.rows), ["data", "old"])
        changes = batch.accept(
            screen(parsed, not_object=~col("is_object")), raw_lines=True
        )
        batch.write(
            table.append,
            to_landing_schema(changes).hint("rebalance", *PARTITION_COLUMNS),
        )

    job.each_batch(job.source.stream("ods_db"), process_batch)
    return table


def read_landed_changes(
    table: PlainTable, source_table: str, start_date: date, end_date: date
) -> DataFrame:
    """Read one source table's changes from ``start_date`` to ``end_date`` inclusive, using partition pruning."""
    table_filter = col("table_folder") == _table_folder(lit(source_table))
    partition_filter = table_filter & col("event_date").between(start_date, end_date)
    return (
        table.read()
        .where(partition_filter & (col("source_table") == source_table))
        .drop("table_folder")
    )


def change_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job and return the landed changes without their partition columns."""
    return (
        land_change_log(Job.one_off(spark, "change_log_landing", data_dir))
        .read()
        .drop(*PARTITION_COLUMNS)
    )


def _table_folder(table_name: Column) -> Column:
    """Map a table name to its partition value. Names come from the data, so path-unsafe ones share one partition."""
    return when(table_name.rlike(r"\A[a-z0-9_]{1,100}\z"), table_name).otherwise(
        "other-tables"
    )
