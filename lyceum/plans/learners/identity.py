"""Identity resolution: group devices and user accounts that are transitively linked by shared sign-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from lyceum.functions.json import with_object
from lyceum.operators.graph import connected_components
from lyceum.operators.lookup import lookup
from lyceum.operators.rows import complete, repartition_if_needed, union_all
from lyceum.session import materialize
from lyceum.sources.behaviour_log import PLACEHOLDER_DEVICE_ID
from lyceum.sources.inputs import read_table


def extract_device_user_pairs(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Return distinct (``mid``, ``uid``) pairs, excluding the placeholder device; ``uid`` is null when signed out."""
    log_pairs = with_object(
        repartition_if_needed(lines), "struct<common struct<mid string, uid string>>"
    ).select("line.common.*")
    return (
        union_all(log_pairs, reports.select("mid", "uid"))
        .where(col("mid") != PLACEHOLDER_DEVICE_ID)
        .distinct()
    )


def resolve_identities(pairs: DataFrame) -> DataFrame:
    """Assign every device and user to an identity group, identified by the group's smallest device ID.

    Most devices have a single user and inherit that user's group. Only shared devices link users, so the connected
    components search runs on a graph far smaller than the set of device-user pairs.
    """
    pairs = materialize(pairs)
    device_owners = pairs.groupBy("mid").agg(F.min("uid").alias("owner"))
    edges = lookup(pairs, device_owners, "mid").select(
        col("owner").alias("source"), col("uid").alias("target")
    )
    users = pairs.select("uid").transform(complete).distinct()
    nodes = union_all(
        device_owners.select(
            lit("device").alias("node_type"),
            col("mid").alias("node_id"),
            col("owner").alias("node"),
        ),
        users.select(
            lit("user").alias("node_type"),
            col("uid").alias("node_id"),
            col("uid").alias("node"),
        ),
    )
    node_components = lookup(nodes, connected_components(edges), "node").withColumn(
        "component", coalesce("component", "node")
    )
    node_components = materialize(node_components)

    is_device = col("node_type") == "device"
    groups = node_components.groupBy("component").agg(
        F.min(when(is_device, col("node_id"))).alias("group_id"),
        count_if(is_device).alias("group_devices"),
        count_if(~is_device).alias("group_users"),
    )
    # A device with no sign-ins has no component and forms a singleton group.
    return (
        lookup(node_components, groups, "component")
        .withColumn("group_id", coalesce("group_id", "node_id"))
        .select("node_type", "node_id", "group_id", "group_devices", "group_users")
        .fillna({"group_devices": 1, "group_users": 0})
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity group of every device and user in the behaviour log and the video feed."""
    return resolve_identities(
        extract_device_user_pairs(
            read_table(spark, data_dir, "ods_log"),
            read_table(spark, data_dir, "video_feed"),
        )
    )
