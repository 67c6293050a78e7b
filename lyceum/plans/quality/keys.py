"""Key checks: orphan keys that fail dimension lookups, and hot keys that skew a feed."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from lyceum.operators.lookup import enrich
from lyceum.operators.rows import all_not_null, union_all
from lyceum.sources.inputs import ParquetSource, Source

# Each feed's lookups in order, mapping the join key to the dimension table it references.
LOOKUP_CHAINS = {
    "exam_paper_feed": {"paper_id": "dim_test_paper", "course_id": "dim_course_info"},
    "video_feed": {"video_id": "dim_video_info", "chapter_id": "dim_chapter_info"},
}

SKEW_CHECK_COLUMNS = {
    "video_feed": ("mid", "video_id"),
    "exam_paper_feed": ("paper_id", "user_id"),
}

# The sketch's count error is under 0.1% of the rows, so a key with a 1% share is always reported and 0.5% never is.
HOT_KEY_MIN_SHARE = 0.0075
MAX_TRACKED_KEYS = 4096


def find_orphan_keys(source: Source, feed: str) -> DataFrame:
    """Count fact rows per dimension table and missing ID, attributing each row to its first failed lookup."""
    chain = LOOKUP_CHAINS[feed]
    join_keys = list(chain)
    agg_funcs = {"fact_rows": F.sum, "first_seq": F.min, "last_seq": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    facts = source.table(feed).withColumns(
        {"fact_rows": lit(1), "first_seq": col("seq"), "last_seq": col("seq")}
    )
    key_stats = facts.groupBy(join_keys[0]).agg(*agg_exprs)
    failures = []
    for key, next_key in zip_longest(join_keys, join_keys[1:]):
        key_stats = enrich(
            key_stats,
            source.table(chain[key]),
            key,
            *filter(None, [next_key]),
            found=f"has_{key}",
        )
        failure = struct(
            lit(chain[key]).alias("dim_table"), col(key).alias("missing_id")
        )
        failures.append(when(~col(f"has_{key}"), failure))
    orphans = key_stats.withColumn("failure", coalesce(*failures)).where(
        all_not_null("failure")
    )
    return orphans.groupBy("failure.dim_table", "failure.missing_id").agg(*agg_exprs)


def find_hot_keys(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find each column's hot keys using frequent-item sketches, in a single pass with no shuffle by key."""

    def build_sketch(column: str):
        top_k = call_function(
            "approx_top_k",
            col(column),
            lit(ceil(1 / HOT_KEY_MIN_SHARE) + 1),
            lit(MAX_TRACKED_KEYS),
        )
        return struct(
            lit(column).alias("key_name"),
            count(column).alias("total_rows"),
            top_k.alias("top"),
        )

    return (
        feed.agg(array(*map(build_sketch, columns)).alias("sketches"))
        .select(inline("sketches"))
        .select(
            "key_name", inline("top").alias("key_value", "estimated_rows"), "total_rows"
        )
        .where(
            isnotnull("key_value")
            & (col("estimated_rows") >= HOT_KEY_MIN_SHARE * col("total_rows"))
        )
    )


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose dimension lookups would fail, with the number of fact rows affected by each."""
    source = ParquetSource(spark, data_dir)
    return union_all(*(find_orphan_keys(source, feed) for feed in LOOKUP_CHAINS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices, videos, papers and users that account for roughly 1% or more of their feed."""
    source = ParquetSource(spark, data_dir)
    return union_all(
        *(
            find_hot_keys(source.table(feed), columns)
            for feed, columns in SKEW_CHECK_COLUMNS.items()
        )
    )
