"""Sync every configured dimension table from the change log according to the routing rules.

Pending rules are applied first: tables are created, recreated or dropped, and then the batch's changes are applied
under the updated rules. The latest change for a key replaces the whole row, and changes without a key are quarantined.
Deletes are ignored so that historical facts can still look up their names.

The legacy variant exists for migration reconciliation. It interleaves rules and changes by arrival time, so a change
that arrives before its rule is lost. It also writes non-dimension sinks, and strips the bootstrap prefix from the
entire payload, including values.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, when

from lyceum.functions.json import with_column_evaluated_once
from lyceum.operators.rows import latest_by_key, all_not_null, union_all
from lyceum.plans.changelog.rulebook import (
    Route,
    Routing,
    RoutingConfig,
    read_rules_and_changes,
)
from lyceum.plans.dimensions import invalidation
from lyceum.session import run_concurrently
from lyceum.sources.change_log import (
    BOOTSTRAP_PREFIX,
    UPSERT_TYPES,
    is_site_change,
    parse_changes,
)
from lyceum.sources.dimension_table import (
    CELL_SCHEMA,
    DimensionTable,
    rows_from_changes,
    rows_from_snapshot,
)
from lyceum.sources.folders import Folder
from lyceum.sources.inputs import create_local_df
from lyceum.sources.rules import OP_DELETE, DIMENSION_SINK_TYPE, OP_UPDATE
from lyceum.sources.tables import JsonFeeds
from lyceum.sources.warehouse import Warehouse
from lyceum.streaming.job import Batch, Job


def sync_dimensions(
    job: Job, seed: Sequence[str] = (), recreate_on_update: bool = True
) -> Folder:
    """Maintain one table per dimension rule and publish the cache keys invalidated by updates.

    ``seed`` lists the dimension snapshots in the job's source to use as their tables' initial contents.
    If ``recreate_on_update`` is false, a table keeps its rows when its rule is updated and needs no reload.
    """

    def process_batch(batch: Batch) -> None:
        rules = RoutingConfig(batch)
        reset_ops = [OP_UPDATE, OP_DELETE] if recreate_on_update else [OP_DELETE]
        tables_to_reset = rules.reset_tables(
            DimensionTable.names_in(job.warehouse.dim), reset_ops
        )
        seeds = (
            {name: job.source.table(name) for name in seed} if batch.number == 0 else {}
        )
        _sync_batch(
            batch,
            batch.rows,
            job.warehouse,
            rules.latest(DIMENSION_SINK_TYPE),
            tables_to_reset,
            seeds,
        )

    job.each_batch(read_rules_and_changes(job), process_batch)
    return job.warehouse.dim


def sync_legacy_dimensions(job: Job) -> Folder:
    """Maintain the dimension tables using the legacy logic."""

    def process_batch(batch: Batch) -> None:
        rules = RoutingConfig(batch)
        warehouse = job.warehouse.legacy
        tables_to_reset = rules.reset_tables(DimensionTable.names_in(warehouse.dim))
        _sync_batch(
            batch,
            _strip_reload_prefix(batch.rows),
            warehouse,
            rules.timeline(),
            tables_to_reset,
            {},
        )

    job.each_batch(read_rules_and_changes(job), process_batch)
    return job.warehouse.legacy.dim


def with_row_key(routed_changes: DataFrame, key: Column) -> DataFrame:
    """Add ``row_key`` to routed changes, with a rejection reason where the key is null."""
    return routed_changes.withColumns(
        {"row_key": key, "reason": coalesce("reason", when(key.isNull(), "no_key"))}
    )


def get_latest_changes(keyed_changes: DataFrame) -> DataFrame:
    """Return the latest change for each sink table and row key."""
    changes = keyed_changes.select(
        "sink_table", "row_key", "arrival", "seq", "sink_columns", "data"
    )
    return latest_by_key(changes, ["sink_table", "row_key"], ["arrival", "seq"])


def read_dimension_cells(folder: Folder) -> DataFrame:
    """Read all dimension tables in a folder in long format, with one row per stored value."""
    empty_df = create_local_df(folder.spark, [], CELL_SCHEMA)
    return union_all(
        empty_df,
        *run_concurrently(
            folder.spark, DimensionTable.cells, DimensionTable.all_in(folder)
        ),
    )


def dim_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension tables built from scratch by applying the rules and then the changes."""
    return read_dimension_cells(
        sync_dimensions(Job.one_off(spark, "dimension_sync", data_dir))
    )


def dim_sync_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension tables produced by the legacy logic."""
    return read_dimension_cells(
        sync_legacy_dimensions(Job.one_off(spark, "legacy_dimension_sync", data_dir))
    )


def _sync_batch(
    batch: Batch,
    raw_changes: DataFrame,
    warehouse: Warehouse,
    routing: Routing,
    tables_to_reset: Collection[str],
    seeds: Mapping[str, DataFrame],
) -> None:
    """Write one batch of changes. Tables in ``tables_to_reset`` are recreated, or dropped if they have no rule."""
    validated = batch.keep_parsed(
        with_row_key(routing.screen(raw_changes), col("data")[col("sink_pk")])
    )
    keyed_changes = batch.accept(validated).where(all_not_null("sink_table"))
    batch.write(
        JsonFeeds(warehouse.dwd / invalidation.FEED).append,
        invalidation.build_invalidation_records(validated),
    )
    latest_changes = batch.keep(
        get_latest_changes(keyed_changes).sortWithinPartitions("sink_table")
    )
    changed_tables = {
        row.sink_table
        for row in latest_changes.select("sink_table").distinct().collect()
    }
    active_tables = (
        {route.sink_table for route in routing.routes if route.in_force}
        | changed_tables
        | set(seeds)
    )

    def sync_table(name: str) -> None:
        table = DimensionTable(warehouse.dim, name)
        rows = rows_from_changes(
            latest_changes.where(col("sink_table") == name),
            _get_sink_columns(name, routing.routes),
        )
        if name not in active_tables:
            table.drop(batch.number)
        elif name in seeds:
            unchanged_rows = rows_from_snapshot(seeds[name]).join(
                rows, "_key", "left_anti"
            )
            table.replace(union_all(rows, unchanged_rows), batch.number)
        elif name in tables_to_reset or not table.exists(batch.number):
            table.replace(rows, batch.number)
        elif name in changed_tables:
            table.upsert(rows, batch.number)

    run_concurrently(
        raw_changes.sparkSession,
        sync_table,
        {*active_tables, *tables_to_reset} - {None},
    )


def _get_sink_columns(table: str, routes: Sequence[Route]) -> list[str]:
    return list(
        dict.fromkeys(
            column
            for route in routes
            if route.sink_table == table
            for column in route.columns
        )
    )


def _strip_reload_prefix(raw_changes: DataFrame) -> DataFrame:
    """Strip the bootstrap prefix from changes, filtering first so that stripping cannot make other changes eligible."""
    has_prefix = coalesce(col("payload").contains(BOOTSTRAP_PREFIX), lit(False))
    stripped = when(
        col("is_object"), replace("payload", lit(BOOTSTRAP_PREFIX))
    ).otherwise(col("payload"))
    parsed = parse_changes(raw_changes.where(has_prefix), images=[]).where(
        ~col("is_object") | is_site_change(UPSERT_TYPES)
    )
    return union_all(
        raw_changes.where(~has_prefix),
        with_column_evaluated_once(parsed, "payload", stripped).select(
            *raw_changes.columns
        ),
    )
