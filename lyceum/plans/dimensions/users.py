"""Merge, history and export jobs for the user dimension, the only dimension that grows with the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from lyceum.functions.names import camel_case, rename_columns
from lyceum.functions.times import date_to_epoch_millis
from lyceum.operators.ordered import Previous, RunningSum, with_running_measures
from lyceum.operators.rows import (
    latest_by_key,
    all_not_null,
    filter_rejected,
    screen,
    union_all,
)
from lyceum.plans.dimensions.current import dimension_changes
from lyceum.session import materialize
from lyceum.sources.tables import KeyedTable, PlainTable
from lyceum.streaming.job import Job

USERS_TABLE = "dim_user_info"
TRACKED_COLUMNS = ("user_level", "nick_name")


def compute_upserts(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id's latest change if it differs from the target row, with ``outcome`` set to inserted or updated."""
    row = struct(*target.columns)
    return (
        latest_by_key(changes, ["id"], ["seq"])
        .join(target.select("id", row.alias("stored")), "id", "left")
        .where(~row.eqNullSafe(col("stored")))
        .select(
            *target.columns,
            when(isnull("stored"), "inserted").otherwise("updated").alias("outcome"),
        )
    )


def merge_users(job: Job) -> DataFrame:
    """Merge user changes into a copy of the dimension snapshot and return the table with each row's outcome.

    The merge is idempotent: only rows that differ are written, so replaying the same changes writes nothing.
    """
    table = KeyedTable(job.warehouse.backfill.dim / USERS_TABLE, ["id"])
    if not table.exists():
        table.replace(job.source.table(USERS_TABLE))
    upserts = materialize(
        compute_upserts(
            table.read(), dimension_changes(job.source.table("ods_db"), [USERS_TABLE])
        )
    )
    if not upserts.isEmpty():
        table.upsert(upserts.drop("outcome"))
    return (
        table.read()
        .join(upserts.select("id", "outcome"), "id", "left")
        .fillna({"outcome": "unchanged"})
    )


def build_user_scd2(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a user's tracked attributes were unchanged.

    Changes are ordered by ``ts``, however late they arrive. The snapshot row has no timestamp and sorts first.
    """
    states = union_all(
        changes.where(all_not_null("ts")).select("id", *TRACKED_COLUMNS, "ts", "seq"),
        snapshot.select("id", *TRACKED_COLUMNS),
    )
    state = struct(*TRACKED_COLUMNS)
    with_previous = with_running_measures(
        materialize(states), ["id"], ["ts", "seq"], before=Previous(state)
    )
    version_starts = materialize(
        with_previous.where(~state.eqNullSafe(col("before"))).drop("before")
    )
    numbered = with_running_measures(
        version_starts, ["id"], ["ts", "seq"], earlier=RunningSum(lit(1))
    )
    versions = numbered.fillna({"earlier": 0}).withColumn(
        "version_no", (col("earlier") + 1).cast("int")
    )
    version_ends = versions.select(
        "id", (col("version_no") - 1).alias("version_no"), col("ts").alias("valid_to")
    )
    return versions.join(version_ends, ["id", "version_no"], "left").select(
        "id", "version_no", *TRACKED_COLUMNS, col("ts").alias("valid_from"), "valid_to"
    )


def build_user_history(job: Job) -> PlainTable:
    """Write every version of each user's level and nickname with its validity period."""
    versions = build_user_scd2(
        job.source.table(USERS_TABLE),
        dimension_changes(job.source.table("ods_db"), [USERS_TABLE]),
    )
    return PlainTable(job.warehouse.backfill.dim / "dim_user_history").replace(versions)


def export_users(job: Job) -> PlainTable:
    """Write users as JSON for applications, with camelCase names and the birthday in epoch milliseconds.

    Users with an unparseable birthday are exported without the epoch value and reported in the job's quarantine table.
    """
    users = job.source.table(USERS_TABLE).withColumn(
        "birthday_ts", date_to_epoch_millis("birthday")
    )
    export = PlainTable(
        job.warehouse.root / "export" / "users", file_format="json"
    ).replace(rename_columns(users, camel_case))
    validated = screen(
        users, bad_birthday=isnotnull("birthday") & isnull("birthday_ts")
    )
    job.set_aside(filter_rejected(validated).select("id", "birthday", "reason"))
    return export


def user_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after merging the change log into it."""
    return merge_users(Job.one_off(spark, "user_merge", data_dir))


def user_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of every user's level and nickname."""
    return build_user_history(Job.one_off(spark, "user_history", data_dir)).read()


def user_dim_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension as exported to applications."""
    return export_users(Job.one_off(spark, "user_export", data_dir)).read()
