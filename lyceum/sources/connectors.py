"""Kafka and JDBC sources and sinks. Each requires its connector JAR on the Spark classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, shiftleft

from lyceum.functions.names import rename_columns, snake_case
from lyceum.sources.inputs import Source
from lyceum.sources.schemas import RAW_TOPICS, RULE_TOPIC, SCHEMAS

# A Kafka record's seq holds the offset in its high bits and the partition in this many low bits.
PARTITION_BITS = 16

JDBC_BATCH_ROWS = 100_000

# Prefixes of the Kafka connector options that skip or delay records.
_OFFSET_OPTIONS = ("starting", "maxoffsetspertrigger", "minoffsetspertrigger")


@dataclass(frozen=True)
class KafkaSource(Source):
    """Reads raw topics and fact feeds from Kafka topics of the same names.

    Like Kafka offsets, ``seq`` is ordered only within a partition, so producers must key records by device or primary
    key. The ``current_papers`` and ``late_rows`` jobs compare ``seq`` across keys and require a single-partition topic.

    ``options`` override the defaults, such as starting new streams at the latest offsets. The routing rules topic
    begins with a snapshot, so it is always read from the earliest offsets and without a per-batch limit.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").load(**self.settings(name, "earliest")),
            name,
        )

    def stream(self, name: str) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka").load(**self.settings(name, "latest")),
            name,
        )

    def settings(self, topic: str, starting_offsets: str) -> dict[str, str]:
        """Build the connector options. ``read_committed`` excludes records from open or aborted transactions."""
        options = self.options
        if topic == RULE_TOPIC:
            starting_offsets = "earliest"
            options = {
                key: value
                for key, value in options.items()
                if not key.lower().startswith(_OFFSET_OPTIONS)
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": topic,
            "startingOffsets": starting_offsets,
            **options,
        }


@dataclass(frozen=True)
class JdbcSource(Source):
    """Reads dimensions from database tables of the same names, reloading them for every batch.

    For large tables, set ``partitionColumn``, its bounds and ``numPartitions`` in ``options``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        return from_database(
            self.spark.read.format("jdbc").load(
                url=self.url, dbtable=name, **self.options
            ),
            name,
        )


@dataclass(frozen=True)
class Sink:
    """An append-only Spark sink with at-least-once delivery: a batch retried after a failure is appended again."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def kafka(cls, servers: str) -> Sink:
        """Create a sink that writes each row's ``value`` and optional ``key`` to the topic in its ``topic`` column."""
        return cls(
            "kafka",
            {"kafka.bootstrap.servers": servers, "kafka.enable.idempotence": "true"},
        )

    @classmethod
    def jdbc(cls, url: str, table: str) -> Sink:
        return cls(
            "jdbc", {"url": url, "dbtable": table, "batchsize": str(JDBC_BATCH_ROWS)}
        )

    def with_options(self, options: Mapping[str, str]) -> Sink:
        """Return a copy with connector options added or overridden, such as credentials, driver or batch size."""
        return Sink(self.format, {**self.options, **options})

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).mode("append").options(**self.options).save()


def from_kafka(records: DataFrame, input_name: str) -> DataFrame:
    """Convert Kafka records to the schema of ``input_name``. Feed records keep their own ``seq``, if present."""
    kafka_seq = shiftleft("offset", PARTITION_BITS) + col("partition")
    payload = col("value").cast("string")
    if input_name in RAW_TOPICS:
        return records.select(
            kafka_seq.alias("seq"),
            col("timestamp").alias("arrived_at"),
            payload.alias("payload"),
        )
    record = col("record")
    columns = {
        column.name: record[column.name].try_cast(column.dataType)
        for column in SCHEMAS[input_name]
    }
    if "seq" in columns:
        columns["seq"] = coalesce(
            record["line_seq"].try_cast("bigint"), columns["seq"], kafka_seq
        )
    parsed = records.withColumn("record", from_json(payload, "map<string,string>"))
    return parsed.select(*(expr.alias(name) for name, expr in columns.items()))


def from_database(df: DataFrame, input_name: str) -> DataFrame:
    """Rename a database table's columns to snake case and cast them to the schema of ``input_name``."""
    return rename_columns(df, snake_case).select(
        *(col(column.name).cast(column.dataType) for column in SCHEMAS[input_name])
    )
