"""Compute running measures per key across the micro-batches of a stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from lyceum.operators.ordered import (
    Measure,
    with_running_measures,
    summarize,
    with_measure_values,
)
from lyceum.operators.rows import union_all
from lyceum.sources.tables import KeyedTable
from lyceum.streaming.job import Batch


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    batch: Batch | None,
    kept: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Apply :func:`~lyceum.operators.ordered.with_running_measures` in arrival order.

    If ``batch`` is given, earlier batches are included too. State is stored as one summary row per key in a table next
    to the job's checkpoint, and is prepended to the batch as that key's first row. Unlike Spark's keyed state, this
    avoids sending all rows of a hot key to a single task. Each job supports only one such state table.
    ``df`` is cached for the batch, unless ``kept`` indicates that it already is.
    """
    if batch is None:
        return with_running_measures(df, keys, ["seq"], **measures)
    state_table = KeyedTable(batch.job.state / "history", keys)
    df = with_measure_values(df if kept else batch.keep(df), measures)
    if (state_df := state_table.recall(df.select(*keys), batch.number)) is not None:
        df = union_all(df, batch.keep(state_df))
    batch.write(
        state_table.upsert,
        summarize(df, keys, ["seq"], measures).dropna("all", subset=list(measures)),
    )
    column_measures = {
        name: replace(measure, value=col(name)) for name, measure in measures.items()
    }
    return with_running_measures(df, keys, ["seq"], **column_measures).where(
        isnotnull("seq")
    )
