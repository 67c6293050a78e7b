"""Erase deleted accounts' rows, which the user dimension, feeds and raw topics otherwise retain indefinitely.

The job writes filtered copies and leaves the originals unchanged. The output directory can be used as an input source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from lyceum.functions.json import with_object
from lyceum.functions.numbers import sum_or_zero
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import latest_by_key, all_not_null, repartition_if_needed
from lyceum.session import run_concurrently, materialize
from lyceum.sources.change_log import (
    ROW_CHANGE_TYPES,
    SITE_DATABASE,
    parse_table_changes,
)
from lyceum.sources.inputs import create_local_df
from lyceum.sources.tables import PlainTable
from lyceum.streaming.job import Job

ACCOUNTS_TABLE = "user_info"

# The user ID column of each table. The two raw topics carry the user ID in their JSON payload instead.
USER_COLUMNS = {
    "dim_user_info": "id",
    "video_feed": "uid",
    "exam_paper_feed": "user_id",
    "exam_question_feed": "user_id",
}
TABLES = ("ods_db", "ods_log", *USER_COLUMNS)

REPORT_SCHEMA = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint, users_erased bigint"


def find_deleted_accounts(change_log: DataFrame) -> DataFrame:
    """Return each ``user`` whose latest change, ordered by ``ts``, is a delete."""
    changes = parse_table_changes(
        change_log, [ACCOUNTS_TABLE], ROW_CHANGE_TYPES, ["id"]
    ).where(all_not_null("id", "ts"))
    latest_changes = latest_by_key(
        changes.select("id", "type", "ts", "seq"), ["id"], ["ts", "seq"]
    )
    return latest_changes.where(col("type") == "delete").select(col("id").alias("user"))


def with_user(df: DataFrame, table: str) -> DataFrame:
    """Add a ``user`` column with each row's user ID, or null if it has none. ``table`` must be one of ``TABLES``."""
    if table in USER_COLUMNS:
        return df.withColumn("user", col(USER_COLUMNS[table]))
    if table == "ods_log":
        schema = "struct<common struct<uid string>>"
        user_id = col("line.common.uid")
    else:
        schema = "struct<database string, table string, data struct<id string, user_id string>>"
        payload_user_id = when(
            col("line.table") == ACCOUNTS_TABLE, col("line.data.id")
        ).otherwise(col("line.data.user_id"))
        user_id = when(col("line.database") == SITE_DATABASE, payload_user_id)
    return (
        with_object(repartition_if_needed(df), schema)
        .withColumn("user", user_id)
        .drop("line")
    )


def erase_closed_accounts(job: Job) -> PlainTable:
    """Copy each table without the rows of deleted accounts, verify the copies, and write an erasure report."""
    deleted_accounts = materialize(find_deleted_accounts(job.source.table("ods_db")))

    def flag_deleted_accounts(df: DataFrame, table: str) -> DataFrame:
        return lookup(with_user(df, table), deleted_accounts, "user", found="is_closed")

    def erase_from_table(table: str) -> dict:
        flagged = flag_deleted_accounts(job.source.table(table), table)
        output = PlainTable(job.warehouse.root / "erased" / f"{table}.parquet")
        output.publish(flagged.where(~col("is_closed")).drop("user", "is_closed"))
        (rows_before, rows_erased, users_erased), (rows_after, rows_missed, _) = (
            _count_erasure_targets(flagged),
            _count_erasure_targets(flag_deleted_accounts(output.read(), table)),
        )
        if rows_missed:
            raise RuntimeError(
                f"{output.folder.path} still holds {rows_missed} rows of closed accounts"
            )
        return dict(
            table_name=table,
            rows_before=rows_before,
            rows_erased=rows_erased,
            rows_after=rows_after,
            users_erased=users_erased,
        )

    report = create_local_df(
        job.spark, run_concurrently(job.spark, erase_from_table, TABLES), REPORT_SCHEMA
    )
    return PlainTable(job.warehouse.dws / "erasure_report").replace(report)


def learner_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the erasure job and return the number of rows and users erased per table."""
    return erase_closed_accounts(Job.one_off(spark, "erasure", data_dir)).read()


def _count_erasure_targets(flagged: DataFrame) -> tuple[int, int, int]:
    """Count the total rows, the rows of deleted accounts, and the distinct deleted accounts in ``flagged``."""
    counts_by_user = flagged.groupBy(
        when(col("is_closed"), col("user")).alias("closed")
    ).count()
    rows_to_erase = sum_or_zero(when(isnotnull("closed"), col("count")))
    return tuple(
        counts_by_user.agg(sum_or_zero("count"), rows_to_erase, count("closed")).first()
    )
