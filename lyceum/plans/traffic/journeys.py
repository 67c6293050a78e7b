"""User journey analysis: page transitions, the purchase funnel and click-through rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    avg,
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    posexplode,
    struct,
    transform,
    try_subtract,
    when,
)

from lyceum.functions.times import MILLIS, MINUTE
from lyceum.operators.lookup import lookup
from lyceum.operators.ordered import Previous, with_running_measures
from lyceum.operators.rows import all_not_null, union_all
from lyceum.plans.dimensions.catalog import with_course_name
from lyceum.session import materialize
from lyceum.sources.behaviour_log import parse_log_events, prefilter_lines
from lyceum.sources.inputs import read_table

MAX_TRANSITION_GAP_MS = 30 * MINUTE * MILLIS

# The item type of a course, and the funnel's pages in order, each mapped to the name of its count column.
COURSE_ITEM_TYPE = "course_id"
PURCHASE_STEPS = {
    "course_detail": "viewed",
    "cart": "carted",
    "checkout": "checked_out",
    "payment": "paid",
}


def transitions(lines: DataFrame) -> DataFrame:
    """Aggregate page-to-page transitions; ``to_page`` is null if no view followed within the maximum gap."""
    views = (
        parse_log_events(prefilter_lines(lines, "page_id"), "page.page_id", dated=False)
        .groupBy("mid", "ts", col("page.page_id").alias("from_page"))
        .agg(F.min("seq").alias("seq"))
        .where(all_not_null("from_page"))
    )
    # Bitwise NOT reverses the sort order, so Previous returns the next page view.
    reversed_sort_keys = {
        "ts_reversed": bitwise_not("ts"),
        "seq_reversed": bitwise_not("seq"),
    }
    view = struct("ts", col("from_page").alias("page"))
    with_next_view = with_running_measures(
        materialize(views).withColumns(reversed_sort_keys),
        ["mid"],
        list(reversed_sort_keys),
        following=Previous(view),
    )
    gap = try_subtract("following.ts", "ts")
    transition_stats = with_next_view.groupBy(
        "from_page",
        when(gap <= MAX_TRANSITION_GAP_MS, col("following.page")).alias("to_page"),
    ).agg(
        count("*").alias("moves"),
        count_distinct("mid").alias("devices"),
        avg(when(gap <= MAX_TRANSITION_GAP_MS, gap)).alias("mean_gap_ms"),
    )
    transition_stats = materialize(transition_stats)
    share = (col("moves") / col("views")).alias("share")
    totals = transition_stats.groupBy("from_page").agg(F.sum("moves").alias("views"))
    return lookup(transition_stats, totals, "from_page").select(
        "from_page", "to_page", "moves", "devices", share, "mean_gap_ms"
    )


def compute_funnel(
    lines: DataFrame, steps: Mapping[str, str] = PURCHASE_STEPS
) -> DataFrame:
    """Count the devices that reach each of the ``steps`` strictly after the previous one, per day and course.

    Each step needs only a lookup and a min aggregation, so a device's views are never collected or sorted.
    """
    funnel_keys = ["event_date", "course_id", "mid"]
    views = (
        parse_log_events(
            prefilter_lines(lines, *steps),
            "page.page_id",
            "page.item_type",
            "page.item",
        )
        .where(
            (col("page.item_type") == COURSE_ITEM_TYPE)
            & isnotnull("page.item")
            & col("page.page_id").isin(*steps)
        )
        .select(
            "event_date",
            col("page.item").alias("course_id"),
            "mid",
            "page.page_id",
            "ts",
        )
    )
    views = materialize(views)
    step_results: list[DataFrame] = []
    for page in steps:
        candidates = views.where(col("page_id") == page)
        if step_results:
            with_previous_step = lookup(
                candidates, step_results[-1].drop("page_id"), funnel_keys
            )
            candidates = with_previous_step.where(col("ts") > col("reached_at"))
        step_results.append(
            candidates.groupBy(*funnel_keys, "page_id").agg(
                F.min("ts").alias("reached_at")
            )
        )
    first_step, *_, last_step = steps.values()
    return (
        union_all(*step_results)
        .groupBy("event_date", "course_id")
        .pivot("page_id", list(steps))
        .agg(count("reached_at"))
        .withColumnsRenamed(dict(steps))
        .fillna(0)
        .withColumn("conversion", col(last_step) / col(first_step))
    )


def compute_click_through(lines: DataFrame, courses: DataFrame) -> DataFrame:
    """Count impressions and clicks per course and slot, attributing a click to the course's first slot in its line."""
    fields = (
        "displays.item",
        "displays.item_type",
        "actions.action_id",
        "actions.item",
    )
    events = parse_log_events(prefilter_lines(lines, "displays"), *fields, dated=False)
    displayed_courses = transform(
        "displays",
        lambda display: when(display.item_type == COURSE_ITEM_TYPE, display.item),
    )
    clicked_items = transform(
        "actions", lambda action: when(action.action_id == "click", action.item)
    )
    course = col("course_id")
    slot = col("position") + 1
    was_clicked = array_contains("clicks", course) & (
        array_position("shown", course) == slot
    )
    metrics = (
        events.select(
            "mid", displayed_courses.alias("shown"), clicked_items.alias("clicks")
        )
        .select("*", posexplode("shown").alias("position", "course_id"))
        .where(all_not_null("course_id"))
        .groupBy("course_id", slot.alias("slot"))
        .agg(
            count("*").alias("impressions"),
            count_if(was_clicked).alias("clicked"),
            count_distinct("mid").alias("devices"),
        )
        .withColumn("click_rate", col("clicked") / col("impressions"))
    )
    return with_course_name(metrics, courses, after="slot")


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions and exits from each page."""
    return transitions(read_table(spark, data_dir, "ods_log"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's daily funnel from detail page through cart and checkout to payment."""
    return compute_funnel(read_table(spark, data_dir, "ods_log"))


def display_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click-through rate per course and display slot."""
    return compute_click_through(
        read_table(spark, data_dir, "ods_log"),
        read_table(spark, data_dir, "dim_course_info"),
    )
