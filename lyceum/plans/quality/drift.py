"""Schema drift detection: compare the fields that sources send with those that the routing rules retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from lyceum.functions.text import split_distinct_names
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import repartition_if_needed
from lyceum.sources.change_log import UPSERT_TYPES, is_site_change, parse_changes
from lyceum.sources.inputs import read_table
from lyceum.sources.rules import get_latest_routing_rules


def detect_schema_drift(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify every observed or configured field as ``kept``, ``pruned``, ``never_sent`` or ``no_rule``."""
    field_key = ["source_table", "field_name"]
    observed_fields = (
        parse_changes(repartition_if_needed(lines), exact_values=False)
        .where(is_site_change(UPSERT_TYPES) & isnotnull("table"))
        .select(
            "seq",
            col("table").alias("source_table"),
            explode("data").alias("field_name", "value"),
        )
        .groupBy(*field_key)
        .agg(
            count("*").alias("sent_count"),
            count_if(isnull("value")).alias("null_count"),
            F.min("seq").alias("first_seq"),
        )
    )
    configured_fields = rules.select(
        "source_table",
        explode(split_distinct_names("sink_columns")).alias("field_name"),
    )
    all_fields = observed_fields.join(
        configured_fields.withColumn("listed", lit(True)), field_key, "full"
    )
    status = (
        when(~col("has_rule"), "no_rule")
        .when(isnull("first_seq"), "never_sent")
        .when(col("listed"), "kept")
        .otherwise("pruned")
    )
    return (
        lookup(
            all_fields, rules.select("source_table"), "source_table", found="has_rule"
        )
        .select(*observed_fields.columns, status.alias("status"))
        .fillna(0, ["sent_count", "null_count"])
    )


def config_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dropped, new and never-sent columns of every source table."""
    rules = get_latest_routing_rules(read_table(spark, data_dir, "config_changes"))
    return detect_schema_drift(read_table(spark, data_dir, "ods_db"), rules)
