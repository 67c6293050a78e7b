"""Cart, favourite and reviewer counts and average rating per course, updated incrementally from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide, when

from lyceum.functions.numbers import one_if, sum_or_zero
from lyceum.operators.rows import latest_by_key, all_not_null, union_all
from lyceum.plans.dimensions.catalog import with_course_name
from lyceum.sources.change_log import ROW_CHANGE_TYPES, parse_table_changes
from lyceum.sources.tables import KeyedTable
from lyceum.streaming.job import Batch, Job

# Maps each source table to the output column that counts distinct users with an active record in it.
USER_COUNT_COLUMNS = {
    "cart_info": "cart_users",
    "favor_info": "favor_users",
    "review_info": "reviewers",
}
TOTAL_COLUMNS = (*USER_COUNT_COLUMNS.values(), "ratings", "stars")

RECORD_KEY = ("table", "id")
COURSE_USER_KEY = ("course_id", "table", "user_id")


def compute_user_deltas(records: DataFrame, sign: int = 1) -> DataFrame:
    """Return each active record's contribution to its user's course totals, or its retraction when ``sign`` is -1."""
    is_active = (
        (col("type") != "delete")
        & all_not_null("user_id", "course_id")
        & ~col("deleted").eqNullSafe("1")
    )
    is_rating = (col("table") == "review_info") & col("review_stars").isin(*"12345")
    stars = when(is_rating, col("review_stars").try_cast("int"))
    measures = {"records": lit(1), "ratings": one_if(is_rating), "stars": stars}
    return records.where(is_active).select(
        *COURSE_USER_KEY,
        *((sign * measure).alias(name) for name, measure in measures.items()),
    )


def compute_course_deltas(user_totals: DataFrame) -> DataFrame:
    """Compute each user's change to the course totals.

    A user count goes up when the user gains their first active record and down when they lose their last.
    """
    user_count_delta = one_if(col("records") > 0) - one_if(col("held_before") > 0)
    delta_columns = (
        when(col("table") == table, user_count_delta).alias(name)
        for table, name in USER_COUNT_COLUMNS.items()
    )
    return user_totals.select("course_id", *delta_columns, "ratings", "stars")


def track_course_feedback(job: Job) -> KeyedTable:
    """Upsert totals for courses whose carts, favourites or reviews changed, and delete courses with none left.

    A record's state is its change with the highest ``ts``, so an out-of-order change never overwrites a newer one. Each
    batch retracts the previous contributions of its records and adds the new ones; other records are not recomputed.
    """
    course_totals = KeyedTable(job.warehouse.dws / "course_feedback", ["course_id"])
    record_state = KeyedTable(job.state / "records", RECORD_KEY)
    user_state = KeyedTable(job.state / "holders", COURSE_USER_KEY)

    def process_batch(batch: Batch) -> None:
        fields = ["id", "user_id", "course_id", "deleted", "review_stars"]
        changes = parse_table_changes(
            batch.rows, list(USER_COUNT_COLUMNS), ROW_CHANGE_TYPES, fields
        ).where(all_not_null("id", "ts"))
        current = batch.keep(
            latest_by_key(changes.drop("database"), RECORD_KEY, ["ts", "seq"])
        )
        retractions = None
        if (
            previous := record_state.recall(current.select(*RECORD_KEY), batch.number)
        ) is not None:
            retractions = compute_user_deltas(batch.keep(previous), -1)
            current = batch.keep(
                latest_by_key(union_all(previous, current), RECORD_KEY, ["ts", "seq"])
            )
        deltas = union_all(compute_user_deltas(current), retractions).withColumn(
            "held_before", lit(0)
        )
        if (
            previous_counts := user_state.recall(
                deltas.select(*COURSE_USER_KEY), batch.number
            )
        ) is not None:
            deltas = union_all(
                deltas, previous_counts.withColumn("held_before", col("records"))
            )
        user_totals = batch.keep(
            _sum_by_keys(
                deltas, COURSE_USER_KEY, ("held_before", "records", "ratings", "stars")
            )
        )

        totals = union_all(
            compute_course_deltas(user_totals),
            course_totals.recall(user_totals.select("course_id"), batch.number),
        )
        totals = _sum_by_keys(totals, ("course_id",), TOTAL_COLUMNS).withColumn(
            "average_stars", try_divide("stars", "ratings")
        )
        enriched_totals = with_course_name(
            totals, job.dimension("dim_course_info", "course_name")
        )
        batch.write(record_state.upsert, current)
        batch.write(
            user_state.upsert,
            user_totals.select(*COURSE_USER_KEY, "records"),
            deleted=col("records") == 0,
        )
        batch.write(
            course_totals.upsert,
            enriched_totals,
            deleted=sum(map(col, USER_COUNT_COLUMNS.values())) == 0,
        )

    job.each_batch(job.source.stream("ods_db"), process_batch)
    return course_totals


def course_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct cart, favourite and review user counts and rating metrics per course."""
    return (
        track_course_feedback(Job.one_off(spark, "course_feedback", data_dir))
        .read()
        .drop("stars")
    )


def _sum_by_keys(
    df: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(sum_or_zero(name).alias(name) for name in measures))
