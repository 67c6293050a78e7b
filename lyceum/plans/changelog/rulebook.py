"""Routing rule state for a running job, and the join that applies the rules to changes.

Config events are reduced in Spark and persisted in the job's state, so their history can be arbitrarily long. Only the
rule versions that still apply are collected to the driver, where they determine which tables exist and their columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from lyceum.functions.json import may_contain_string, wanted_or_malformed
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import (
    latest_by_key,
    screen,
    repartition_if_needed,
    union_all,
)
from lyceum.sources.change_log import UPSERT_TYPES, is_site_change, parse_changes
from lyceum.sources.inputs import create_local_df
from lyceum.sources.rules import (
    ALL_TYPES,
    DEFAULT_PRIMARY_KEY,
    OP_DELETE,
    DIMENSION_SINK_TYPE,
    OP_UPDATE,
    parse_rule_events,
)
from lyceum.sources.schemas import RULE_TOPIC
from lyceum.sources.tables import KeyedTable
from lyceum.streaming.job import Batch, Job

RULE_KEY = ("source_table", "source_type")
ROUTE = ("source_table", "sink_table", "sink_columns", "sink_pk")


@dataclass(frozen=True)
class Route:
    """A mapping from a source table to a sink table, with the sink's comma-separated columns and primary key."""

    source_table: str
    sink_table: str | None
    sink_columns: str | None
    sink_pk: str = DEFAULT_PRIMARY_KEY
    in_force: bool = True

    @property
    def columns(self) -> list[str]:
        return (
            []
            if self.sink_columns is None
            else list(dict.fromkeys(self.sink_columns.split(",")))
        )


@dataclass(frozen=True)
class Routing:
    """The distinct ``routes`` and their validity ``periods``, from ``since`` to ``until`` (null if unbounded)."""

    routes: Sequence[Route]
    periods: DataFrame

    @classmethod
    def always(cls, spark: SparkSession, routes: Sequence[Route]) -> Routing:
        """Create a routing whose routes apply regardless of a change's arrival time."""
        schema = (
            ", ".join(f"{name} string" for name in ROUTE)
            + ", since bigint, until bigint"
        )
        return cls(
            routes, create_local_df(spark, [asdict(route) for route in routes], schema)
        )

    def screen(self, lines: DataFrame) -> DataFrame:
        """Return routed inserts, updates and bootstrap inserts with their sink, plus malformed lines with a reason.

        Lines that cannot reference a routed table are only checked for well-formedness. ``arrival`` is set only for
        routes that depend on arrival time. For other routes, changes are ordered by ``seq`` alone.
        """
        may_match_route = may_contain_string(
            col("payload"), sorted({route.source_table for route in self.routes})
        )
        parsed = parse_changes(
            wanted_or_malformed(
                repartition_if_needed(lines), ~col("is_config") & may_match_route
            )
        )

        arrival = unix_micros("arrived_at")
        since = col("since")
        until = col("until")
        in_period = (since.isNull() | (since <= arrival)) & (
            until.isNull() | (arrival < until)
        )
        join_condition = (
            (col("table") == col("source_table"))
            & is_site_change(UPSERT_TYPES)
            & in_period
        )
        routed = screen(parsed, not_object=~col("is_object")).join(
            self.periods, join_condition, "left"
        )
        return routed.where(isnotnull("reason") | isnotnull("source_table")).select(
            *lines.columns,
            "reason",
            when(since.isNotNull(), arrival).alias("arrival"),
            "type",
            "data",
            *ROUTE,
        )


class RoutingConfig:
    """The config events persisted in a job's state, combined with those in the current batch."""

    def __init__(self, batch: Batch):
        self._batch = batch
        self._memory = KeyedTable(batch.job.state / "rules", ["seq"])
        self._known = (
            self._memory.read(batch.number)
            if self._memory.exists(batch.number)
            else None
        )
        # Filtering for config events also scans all of the batch's changes, so compute the result only once.
        self._arrived = batch.keep(parse_rule_events(batch.rows.where("is_config")))

    def latest(self, sink_type: str | None = None) -> Routing:
        """Return each source table's current rule, optionally by sink type. Persists only the latest event per rule."""
        latest_events = latest_by_key(
            union_all(self._arrived, self._known), RULE_KEY, ["seq"]
        )
        self._remember(latest_events)
        active_rules = latest_events.where(
            (col("source_type") == ALL_TYPES) & ~col("op").eqNullSafe(OP_DELETE)
        )
        if sink_type:
            active_rules = active_rules.where(col("sink_type") == sink_type)
        return Routing.always(
            latest_events.sparkSession, _collect_routes(active_rules.select(*ROUTE))
        )

    def timeline(self) -> Routing:
        """Return the version history of the rules. Each version applies only to changes that arrived while it was active.

        Resetting a table discards earlier changes, so no period starts before its table's last reset.
        """
        events = self._batch.keep(
            union_all(self._arrived, self._known).dropDuplicates(["seq"])
        )
        self._remember(events)
        resets = (
            events.where(_resets_table([OP_UPDATE, OP_DELETE]))
            .groupBy("sink_table")
            .agg(F.max("arrival").alias("reset"))
        )
        until = lead("arrival").over(
            Window.partitionBy("source_table").orderBy("arrival", "seq")
        )
        versions = lookup(
            events.where(col("source_type") == ALL_TYPES).withColumn("until", until),
            resets,
            "sink_table",
        )
        periods = (
            versions.where(~col("op").eqNullSafe(OP_DELETE))
            .select(*ROUTE, greatest("arrival", "reset").alias("since"), "until")
            .where(isnull("until") | (col("since") < col("until")))
        )
        return Routing(
            _collect_routes(
                self._batch.keep(periods).select(*ROUTE, isnull("until")).distinct()
            ),
            periods,
        )

    def reset_tables(
        self, table_names: Collection[str], ops: Sequence[str] = (OP_UPDATE, OP_DELETE)
    ) -> set[str]:
        """Return the dimensions in ``table_names`` whose rule is changed by ``ops`` in this batch, ignoring replays."""
        if not table_names:
            return set()
        resets = self._arrived.where(
            _resets_table(ops) & col("sink_table").isin(*table_names)
        )
        if self._known is not None:
            max_seq_by_rule = self._known.groupBy(struct(*RULE_KEY).alias("rule")).agg(
                F.max("seq").alias("seen")
            )
            resets = lookup(
                resets.withColumn("rule", struct(*RULE_KEY)), max_seq_by_rule, "rule"
            )
            resets = resets.where(isnull("seen") | (col("seq") > col("seen")))
        return {
            row.sink_table for row in resets.select("sink_table").distinct().collect()
        }

    def _remember(self, events: DataFrame) -> None:
        self._memory.archive_before(self._batch.number - 1)
        self._batch.write(self._memory.replace, events)


def read_rules_and_changes(job: Job) -> DataFrame:
    """Union the rule and change topics into one stream, so they share a checkpoint and new rules need no restart.

    Sources do not limit the number of rules per batch, so each batch of changes includes all pending rules.
    """
    return union_all(
        job.source.stream(RULE_TOPIC).withColumn("is_config", lit(True)),
        job.source.stream("ods_db").withColumn("is_config", lit(False)),
    )


def _resets_table(ops: Sequence[str]) -> Column:
    """Match ``ops`` events on dimension rules. An update recreates the table, and a delete drops it."""
    return col("op").isin(*ops) & (col("sink_type") == DIMENSION_SINK_TYPE)


def _collect_routes(routes: DataFrame) -> list[Route]:
    return sorted((Route(*row) for row in routes.collect()), key=repr)
