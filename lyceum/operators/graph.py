"""Graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Each pass is checkpointed to shared storage, so query plans stay short and executor loss costs at most one pass.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from lyceum.operators.lookup import lookup
from lyceum.operators.rows import union_all
from lyceum.session import materialize, materialize_with_metrics

# Number of PageRank iterations between checkpoints.
STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` connected to at least one other node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020):
    each node is relabelled with the lowest-hash node among itself and its neighbours, shrinking the graph by a constant
    factor. The number of passes is logarithmic in the size of a component, regardless of its diameter.
    """
    source, target = col("source"), col("target")
    label_mappings = []
    for salt in count():
        both_directions = array(
            struct(source, target),
            struct(target.alias("source"), source.alias("target")),
        )
        symmetric_edges = (
            edges.where(source != target).select(inline(both_directions)).distinct()
        )
        edges, metrics = materialize_with_metrics(symmetric_edges, edges=F.count("*"))
        if label_mappings and not metrics["edges"]:
            break
        ranked_nodes = [
            struct(xxhash64(lit(salt), node).alias("rank"), node.alias("node"))
            for node in (source, target)
        ]
        mapping = materialize(
            edges.groupBy(source.alias("node")).agg(
                F.min(least(*ranked_nodes)).node.alias("component")
            )
        )
        label_mappings.append(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, mapping, "source"), mapping, "target"
        )

    labels = label_mappings.pop()
    while label_mappings:
        labels = _relabel_nodes(label_mappings.pop(), labels, "component")
    return labels


def _relabel_nodes(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    new_labels = mapping.select(
        col("node").alias(column), col("component").alias("_name")
    )
    return (
        lookup(df, new_labels, column)
        .withColumn(column, coalesce("_name", column))
        .drop("_name")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``rank`` of each ``node``, weighted by edge ``weight``, teleporting from dangling nodes.

    Each iteration uses one join to propagate scores along the edges and one aggregation to sum them. Iteration stops
    once the error in every rank is at most ``tolerance``. Teleportation is uniform, so each iteration simply adds 1 to
    every node's incoming score, and the final scores are normalised to sum to 1.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_prob = (damping * col("weight") / col("outgoing")).alias("share")
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select(
        col("node").alias("source"),
        col("node").alias("target"),
        lit(0.0).alias("share"),
    )
    transitions = materialize(
        union_all(
            lookup(edges, out_weights, "source").select(
                "source", "target", transition_prob
            ),
            self_loops,
        )
    )

    scores = self_loops.select("source", lit(1.0).alias("visits"))
    total = 0.0
    decay = damping**STEPS_PER_PASS
    while True:
        for _ in range(STEPS_PER_PASS):
            contributions = transitions.join(scores, "source").groupBy(
                col("target").alias("source")
            )
            scores = contributions.agg(
                (1 + F.sum(col("share") * col("visits"))).alias("visits")
            )
        scores, metrics = materialize_with_metrics(scores, total=F.sum("visits"))
        delta = (metrics["total"] or 0.0) - total
        total = metrics["total"] or 0.0
        # Scores never decrease, and each pass adds at most `decay` times the previous delta, which bounds the error.
        if delta * decay / (1 - decay) <= tolerance * total:
            return scores.select(
                col("source").alias("node"),
                try_divide("visits", lit(total)).alias("rank"),
            )
