"""Apply the change log to stored dimensions, for backfills that run without the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lyceum.operators.rows import latest_by_key, all_not_null, union_all
from lyceum.session import run_concurrently, materialize
from lyceum.sources.change_log import UPSERT_TYPES, parse_table_changes
from lyceum.sources.schemas import DIMENSIONS
from lyceum.sources.tables import PlainTable
from lyceum.streaming.job import Job


def dimension_changes(
    lines: DataFrame, names: Sequence[str], keep: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return inserts, updates and bootstrap inserts with a non-null ``id`` from the named dimensions' source tables."""
    fields = dict.fromkeys(
        column for name in names for column in DIMENSIONS[name].names
    )
    return parse_table_changes(
        lines, list(map(_source_table, names)), UPSERT_TYPES, list(fields), keep
    ).where(all_not_null("id"))


def update_dimensions(job: Job, *names: str) -> list[DataFrame]:
    """Upsert the latest change per ``id`` into each named dimension, then write and return the results."""
    changes = dimension_changes(job.source.table("ods_db"), names)
    latest_changes = materialize(latest_by_key(changes, ["table", "id"], ["seq"]))

    def upsert_dimension(name: str) -> DataFrame:
        existing = job.source.table(name)
        upserts = latest_changes.where(col("table") == _source_table(name)).select(
            *existing.columns
        )
        merged = union_all(upserts, existing.join(upserts, "id", "left_anti"))
        return PlainTable(job.warehouse.backfill.dim / name).replace(merged).read()

    return run_concurrently(job.spark, upsert_dimension, names)


def _source_table(dimension: str) -> str:
    return dimension.removeprefix("dim_")
