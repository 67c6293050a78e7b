"""Parse ``config_changes``, the CDC feed of the routing rules.

A rule routes changes from ``source_table`` to ``sink_table``, projected to ``sink_columns`` and keyed by ``sink_pk``.
It is identified by its source table and ``source_type``; only rules that cover all change types are used for routing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, unix_micros, when

from lyceum.functions.json import with_object
from lyceum.operators.rows import latest_by_key

ALL_TYPES = "ALL"
DIMENSION_SINK_TYPE = "dim"
DEFAULT_PRIMARY_KEY = "id"

# CDC op codes that invalidate a rule's previous version. The others are r (snapshot) and c (create).
OP_UPDATE = "u"
OP_DELETE = "d"

RULE_FIELDS = (
    "source_table",
    "source_type",
    "sink_table",
    "sink_type",
    "sink_columns",
    "sink_pk",
)


def parse_rule_events(raw_df: DataFrame) -> DataFrame:
    """Parse each valid config record into ``seq``, ``arrival`` (in microseconds), ``op`` and the rule's fields."""
    rule_schema = f"struct<{', '.join(f'{name} string' for name in RULE_FIELDS)}>"
    line = col("line")
    return (
        with_object(
            raw_df, f"struct<op string, before {rule_schema}, after {rule_schema}>"
        )
        .withColumn(
            "rule", when(line.op == OP_DELETE, line.before).otherwise(line.after)
        )
        .where(isnotnull("rule.source_table"))
        .select("seq", unix_micros("arrived_at").alias("arrival"), "line.op", "rule.*")
        .fillna({"sink_pk": DEFAULT_PRIMARY_KEY})
    )


def get_latest_routing_rules(raw_df: DataFrame) -> DataFrame:
    """Return the active routing rule for each source table after applying all config changes."""
    events_df = parse_rule_events(raw_df).where(col("source_type") == ALL_TYPES)
    latest_df = latest_by_key(events_df, ["source_table"], ["seq"])
    return latest_df.where(~col("op").eqNullSafe(OP_DELETE)).select(*RULE_FIELDS)
