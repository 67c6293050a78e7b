"""Event-time window aggregations that run the same way on a table, a backlog and a live stream.

Every batch is first pre-aggregated into *panes*: partial aggregates per key and time slice, which are stored with
the job's state. The two run modes then differ:

* a live run streams the panes into a watermarked window aggregation, and appends each window once when it closes;
* a catch-up run ends by merging its panes with those stored for the same days. It publishes only the days whose
  metrics changed. Unchanged rows keep their write time and revision, so they are not sent downstream again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    date_add,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from lyceum.functions.times import DAY, format_utc_timestamp, timestamp_to_utc_date
from lyceum.operators.rows import union_all
from lyceum.sources.tables import DailyTable, PlainTable
from lyceum.streaming.job import Batch, Job

Finalizer = Callable[[DataFrame], DataFrame]

# The column in which a catch-up run records the ID of the batch that last changed a row.
REVISION_COLUMN = "revision"


@dataclass(frozen=True)
class WindowedAggregation:
    """An aggregation over ``event_time`` windows aligned to UTC midnight.

    Attributes:
        columns: The DDL schema of the aggregated columns. Columns that are not measures are the grouping keys.
        measures: The aggregate function for each measure, applied to both raw values and partial aggregates.
        length: The window duration in seconds, at most one day.
        slide: The slide interval in seconds, for overlapping windows.
    """

    columns: str
    measures: Mapping[str, Callable[[str], Column]]
    length: int = DAY
    slide: int | None = None

    def totals(self, df: DataFrame) -> DataFrame:
        """Aggregate raw rows or panes into one row per ``window`` and key."""
        return self._add_up(df, self.window())

    def panes(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate into one row per key and pane, a time slice that never crosses a window boundary."""
        pane_window = F.window(
            "event_time", f"{gcd(self.length, self.slide or 0)} seconds"
        )
        panes_df = self._add_up(
            df, pane_window, F.max("event_time").alias("event_time")
        ).drop("window")
        return panes_df.withColumn("event_date", timestamp_to_utc_date("event_time"))

    def first_totals(self, panes_df: DataFrame) -> DataFrame:
        """Compute :meth:`totals` from a single batch's panes, avoiding a shuffle if each total has only one pane."""
        if self.slide and "ts" not in self._keys():
            return self.totals(panes_df)
        return panes_df.select(self.window(), *self._keys(), *self.measures)

    def window(self) -> Column:
        return F.window(
            "event_time",
            f"{self.length} seconds",
            f"{self.slide or self.length} seconds",
        )

    def _keys(self) -> list[str]:
        return [
            name
            for name in StructType.fromDDL(self.columns).names
            if name not in self.measures
        ]

    def _add_up(
        self, df: DataFrame, window: Column, *extra_aggregates: Column
    ) -> DataFrame:
        aggregates = [
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        ]
        return df.groupBy(window, *self._keys()).agg(*aggregates, *extra_aggregates)


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace ``window`` with its start and end as strings (``stt``, ``edt``) and its start date."""
    return df.select(
        format_utc_timestamp("window.start").alias("stt"),
        format_utc_timestamp("window.end").alias("edt"),
        *(name for name in df.columns if name != "window"),
        timestamp_to_utc_date("window.start").alias("event_date"),
    )


def with_window_date(df: DataFrame) -> DataFrame:
    """Replace a one-day ``window`` with its date."""
    return df.select(
        timestamp_to_utc_date("window.start").alias("event_date"), "*"
    ).drop("window")


def accept_timestamped_rows(
    batch: Batch,
    validated_df: DataFrame,
    raw_lines: bool = False,
    needed: Sequence[str] = (),
) -> DataFrame:
    """Call :meth:`Batch.accept`, also rejecting rows whose ``event_time`` is beyond the job's ``max_ahead``, if set.

    If ``needed`` lists the other columns used downstream, they are cached so that validation runs only once.
    This helps when validation involves a lookup; repeating a plain scan costs no more than caching it.
    """
    if batch.job.max_ahead is not None:
        exceeds_max_ahead = (
            unix_seconds("event_time") > int(time.time()) + batch.job.max_ahead
        )
        validated_df = validated_df.withColumn(
            "reason", coalesce("reason", when(exceeds_max_ahead, "future_ts"))
        )
    if needed:
        validated_df = batch.keep_needed(validated_df, ["event_time", *needed])
    return batch.accept(validated_df, raw_lines)


def publish_windows(
    job: Job,
    stream_df: DataFrame,
    prepare_batch: Callable[[Batch], DataFrame],
    aggregation: WindowedAggregation,
    finalize: Finalizer,
    table: DailyTable,
) -> DailyTable:
    """Run a windowed aggregation over ``stream_df`` and write the results to ``table``.

    ``prepare_batch`` converts a batch into input rows for ``aggregation``. ``finalize`` converts the totals of
    complete windows into the published metrics and must keep the ``window`` column. Rows are stored with their
    write time as ``ts``.
    """
    pane_table = PlainTable(job.state / "panes")

    def build_metrics(totals_df: DataFrame) -> DataFrame:
        return with_window_bounds(finalize(totals_df)).withColumn(
            "ts", unix_millis(current_timestamp())
        )

    def write_panes(batch: Batch) -> None:
        if batch.number == 0 and table.batches() and not pane_table.batches():
            raise ValueError(
                f"{table.folder.path} was written by a job with another progress record"
            )
        batch.write(pane_table.append, aggregation.panes(prepare_batch(batch)))

    if job.live:
        job.each_batch(stream_df, write_panes)
        watermarked_df = pane_table.stream(
            f"{aggregation.columns}, event_time timestamp"
        ).withWatermark("event_time", job.lateness)
        append_closed_windows(
            job, aggregation.totals(watermarked_df), table, build_metrics
        )
    else:
        job.gather_then(
            stream_df,
            write_panes,
            lambda: _publish_changes(
                job, aggregation, pane_table, build_metrics, table
            ),
        )
    return table


def append_closed_windows(
    job: Job,
    closed_windows_df: DataFrame,
    table: PlainTable | DailyTable,
    finalize: Finalizer | None = None,
) -> None:
    """Append the output of a watermarked aggregation, which emits all rows of a window in one batch, to a table."""
    staging_table = PlainTable(job.state / "closed")

    def append_batch(batch: Batch) -> None:
        # The aggregation must be fully evaluated once, even if the write is skipped for a replayed batch, or its state
        # is not saved. The coalesce moves no rows; it drops a sort order that stops Spark 4.1 from caching the batch.
        df = batch.keep(batch.rows.coalesce(batch.rows.rdd.getNumPartitions()))
        if batch.number and df.isEmpty():
            return
        if finalize:
            # Stateful queries run without AQE. Reading back from a staging table re-enables skew join splitting.
            staging_table.append(df, batch.number)
            df = finalize(staging_table.read_batch(batch.number))
        batch.write(table.append, df)

    job.each_batch(closed_windows_df, append_batch, step="close")


def read_published_metrics(table: DailyTable) -> DataFrame:
    """Read a summary table without its write time, revision and partition columns."""
    return table.read().drop("ts", REVISION_COLUMN, "event_date")


def _publish_changes(
    job: Job,
    aggregation: WindowedAggregation,
    pane_table: PlainTable,
    build_metrics: Finalizer,
    table: DailyTable,
) -> None:
    """Update the output table and the daily pane table through the last batch of ``pane_table``.

    Each table tracks the last batch it contains, so either can catch up after an interrupted run.
    """
    daily_pane_table = DailyTable(job.state / "daily_panes")
    latest_batch_id = pane_table.last_batch()
    published_batch_id = table.last_batch()
    merged_batch_id = daily_pane_table.last_batch()
    table.archive_replaced()
    if (
        pending_df := pane_table.read_after(min(published_batch_id, merged_batch_id))
    ) is None:
        return
    with Batch(job, pending_df, latest_batch_id) as batch:
        if published_batch_id == merged_batch_id == -1:
            panes_df, existing_df = pending_df, None
            totals_df = (
                aggregation.totals(panes_df)
                if latest_batch_id
                else aggregation.first_totals(panes_df)
            )
        else:
            window_days, pane_days = _get_affected_days(aggregation, pending_df)
            panes_df = union_all(
                daily_pane_table.read(pane_days) if merged_batch_id >= 0 else None,
                pane_table.read_after(merged_batch_id),
            )
            existing_df = table.read(window_days) if published_batch_id >= 0 else None
            totals_df = aggregation.totals(panes_df).where(
                timestamp_to_utc_date("window.start").cast("string").isin(window_days)
            )
        if merged_batch_id < latest_batch_id:
            batch.write(
                daily_pane_table.supersede_days,
                aggregation.panes(panes_df) if latest_batch_id else panes_df,
            )
        if published_batch_id < latest_batch_id:
            _write_changed_days(
                batch,
                build_metrics(totals_df).withColumn(
                    REVISION_COLUMN, lit(latest_batch_id).cast("bigint")
                ),
                existing_df,
                table,
            )
    pane_table.archive_before(latest_batch_id)


def _write_changed_days(
    batch: Batch,
    metrics_df: DataFrame,
    existing_df: DataFrame | None,
    table: DailyTable,
) -> None:
    """Overwrite the daily partitions where ``metrics_df`` differs from ``existing_df``, preserving unchanged rows."""
    if existing_df is None:
        batch.write(table.replace_days, metrics_df)
        return
    # Round doubles before comparing: their last digits depend on summation order, which must not count as a change.
    compare_columns = {
        name: F.round(name, 9) if dtype == "double" else col(name)
        for name, dtype in metrics_df.dtypes
    }
    join_key = struct(
        *(
            column.alias(name)
            for name, column in compare_columns.items()
            if name not in ("ts", REVISION_COLUMN)
        )
    )
    new_df, old_df = (
        df.select(join_key.alias("content"), struct(*metrics_df.columns).alias(side))
        for side, df in (("new", metrics_df), ("old", existing_df))
    )
    joined_df = batch.keep(
        new_df.join(old_df, "content", "full").withColumn(
            "day", col("content.event_date").cast("string")
        )
    )
    changed_days = [
        row.day
        for row in joined_df.where(isnull("new") | isnull("old"))
        .select("day")
        .distinct()
        .collect()
    ]
    current_df = joined_df.where(
        isnotnull("new") & col("day").isin(changed_days)
    ).select(coalesce("old", "new").alias("row"))
    batch.write(table.replace_days, current_df.select("row.*"), emptied=changed_days)


def _get_affected_days(
    aggregation: WindowedAggregation, panes_df: DataFrame
) -> tuple[set[str], set[str]]:
    """Return the start dates of the panes' windows, and all dates that windows starting on those dates can span."""
    start_date = timestamp_to_utc_date("window.start")
    date_range = array(
        start_date, date_add(start_date, 1 if aggregation.slide else 0)
    ).cast("array<string>")
    date_pairs = [
        row[0]
        for row in panes_df.select(aggregation.window())
        .select(date_range)
        .distinct()
        .collect()
    ]
    return {pair[0] for pair in date_pairs}, {
        day for pair in date_pairs for day in pair
    }
