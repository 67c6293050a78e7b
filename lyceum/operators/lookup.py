"""Lookup joins that add the attributes of a keyed table to fact rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from lyceum.operators.rows import all_not_null

MissingPolicy = Literal["keep", "drop", "fail"]


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    *,
    missing: MissingPolicy = "keep",
    found: str | None = None,
) -> DataFrame:
    """Join the non-key columns of ``table`` to ``facts`` on ``keys``. Null keys never match.

    ``missing`` controls how unmatched facts are handled: keep them with null attributes, drop them, or fail the
    job. If ``found`` is set, a boolean column of that name indicates whether each row matched.

    No broadcast hint is applied. Spark broadcasts ``table`` when its size is below the session's threshold, and
    otherwise shuffles both sides and splits skewed partitions. Skew handling only applies if both sides are
    shuffled for this join, so the keys are packed into a new struct: a side that was just grouped by the same
    keys would otherwise reuse its partitioning and send all facts for a hot key to one task.
    """
    if missing not in get_args(MissingPolicy):
        raise ValueError(
            f"missing must be one of {get_args(MissingPolicy)}, not {missing!r}"
        )
    keys = [keys] if isinstance(keys, str) else list(keys)
    join_key = struct(*keys)
    attributes = [name for name in table.columns if name not in keys]
    lookup_df = table.where(all_not_null(*keys)).select(
        join_key.alias("_entry"), *attributes
    )
    # The hash comparison is logically redundant, but gives a sort-merge join a primitive sort key.
    join_condition = (F.hash(join_key) == F.hash("_entry")) & (
        join_key == col("_entry")
    )
    joined = facts.join(
        lookup_df, join_condition, "inner" if missing == "drop" else "left"
    )
    if missing == "fail":
        error_message = concat(
            lit(f"no row found for {', '.join(keys)} = "), join_key.cast("string")
        )
        joined = joined.where(
            when(isnull("_entry"), raise_error(error_message)).otherwise(True)
        )
    if found:
        joined = joined.withColumn(found, isnotnull("_entry"))
    return joined.drop("_entry")


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *attributes: str,
    **lookup_options: str,
) -> DataFrame:
    """Add a dimension's ``attributes`` via :func:`lookup`, joining its ``id`` to the foreign key column ``key``."""
    return lookup(
        facts,
        dimension.select(col("id").alias(key), *attributes),
        key,
        **lookup_options,
    )
