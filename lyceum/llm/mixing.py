"""Mixes sources to target weights under a token budget, using only DataFrame operations.

The budget is allocated top-down over a hierarchy such as domain, language, source. Siblings split their parent's
budget by weight. A node's shortfall is redistributed to its siblings, and only their combined shortfall goes to the
parent's siblings. Each leaf then samples its documents epoch by epoch, with a different seeded order per epoch, until
its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lyceum.llm.corpus import clean_text
from lyceum.llm.tasks import unique_column_name
from lyceum.session import configure, materialize, materialize_with_metrics

WILDCARD = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. ``weights`` maps a node's path to its weight relative to its siblings; the default is 1.

    ``WILDCARD`` in a path matches any name, and the matching path with the fewest wildcards takes precedence. A weight
    of 0 excludes a node and its descendants. The budget is ``tokens`` if set, otherwise ``share`` times the corpus
    token count. No document is sampled more than ``max_epochs`` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = [*self.weights.values(), self.share, self.tokens or 0]
        if self.max_epochs < 1 or not all(
            isfinite(value) and value >= 0 for value in values
        ):
            raise ValueError(
                "weights and the budget must be finite and not negative, and max_epochs at least 1"
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` elements of ``path``."""
        weight = lit(1.0)
        for pattern in sorted(
            (key for key in self.weights if len(key) == depth),
            key=lambda key: -key.count(WILDCARD),
        ):
            matches = lit(True)
            for level, name in enumerate(pattern):
                matches = (
                    matches if name == WILDCARD else matches & (path[level] == name)
                )
            weight = when(matches, float(self.weights[pattern])).otherwise(weight)
        return weight


def word_count() -> Column:
    """Count the words in ``text`` as an approximation of its token count."""
    return regexp_count(clean_text(), lit(r"[^\x20\x09-\x0D]+"))


def mix_sources(
    documents: DataFrame,
    levels: Sequence[Column | str],
    tokens: Column,
    config: MixtureConfig,
) -> DataFrame:
    """Return each sampled row once per zero-based ``epoch`` it appears in, with ``place`` as that epoch's sort key.

    Existing columns with these two names are replaced. ``levels`` define the path from the root to a document's leaf,
    and ``tokens`` is its size. Each leaf takes the shortest prefix that reaches its budget, so it overshoots by less
    than one document. If the corpus is too small for the budget, all of it is repeated ``max_epochs`` times.

    A null level name is treated as "". Null or negative token counts are treated as 0, and such documents are included
    if they fall within the selected prefix. Rows with the same ``doc_id`` and ``text`` share a sort key and are
    selected together. Empty input produces empty output.
    """
    configure(documents.sparkSession)
    sizes = materialize(_document_sizes(documents, levels, tokens))
    cutoffs = materialize(
        _compute_cutoffs(
            sizes,
            materialize(_allocate_budgets(sizes, len(levels), config)),
            config.seed,
        )
    )

    path_col = unique_column_name(documents, "_path")
    leaf_col = unique_column_name(documents, "_leaf")
    # Spark broadcasts the leaf table when it is small enough, which avoids shuffling the texts.
    leaves = cutoffs.select(
        col("path").alias(path_col),
        struct("whole_epochs", "last_place").alias(leaf_col),
    )
    joined_df = documents.withColumn(path_col, _path(levels)).join(leaves, path_col)
    whole_epochs = col(leaf_col)["whole_epochs"]
    in_prefix = (
        _epoch_sort_key(config.seed, whole_epochs, _document_hash())
        <= col(leaf_col)["last_place"]
    )
    n_epochs = whole_epochs + when(in_prefix, 1).otherwise(0)
    exploded_df = joined_df.where(n_epochs > 0).withColumn(
        "epoch", explode(sequence(lit(0), n_epochs - 1))
    )
    return exploded_df.withColumn(
        "place", _epoch_sort_key(config.seed, col("epoch"), _document_hash())
    ).drop(path_col, leaf_col)


def plan_mixture(
    documents: DataFrame,
    levels: Sequence[Column | str],
    tokens: Column,
    config: MixtureConfig,
) -> DataFrame:
    """Return ``path``, ``documents``, ``tokens`` and ``budget`` for each leaf that :func:`mix_sources` can sample."""
    return _allocate_budgets(
        _document_sizes(documents, levels, tokens), len(levels), config
    )


def _path(levels: Sequence[Column | str]) -> Column:
    return array(
        *(coalesce(coalesce(level).cast("string"), lit("")) for level in levels)
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _epoch_sort_key(seed: int, epoch: Column, doc_hash: Column) -> Column:
    """Return a sort key in [0, 2^62) that orders documents within an epoch."""
    return shiftrightunsigned(xxhash64(lit(seed), epoch, doc_hash), 2)


def _document_sizes(
    documents: DataFrame, levels: Sequence[Column | str], tokens: Column
) -> DataFrame:
    size = greatest(tokens.cast("long"), lit(0))
    return documents.select(
        _path(levels).alias("path"),
        _document_hash().alias("identity"),
        size.alias("tokens"),
    )


def _allocate_budgets(
    sizes: DataFrame, n_levels: int, config: MixtureConfig
) -> DataFrame:
    """Allocate the budget top-down. A node's capacity is the sum over its leaves, so they can always fill its share."""
    totals = sizes.groupBy("path").agg(
        count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )
    leaves, metrics = materialize_with_metrics(totals, tokens=F.sum("tokens"))
    leaves = leaves.where(col("tokens") > 0)
    path = col("path")
    for depth in range(1, n_levels + 1):
        leaves = leaves.where(config.weight(path, depth) > 0)

    budget = (
        round(config.share * (metrics["tokens"] or 0))
        if config.tokens is None
        else config.tokens
    )
    parents = None
    for depth in range(1, n_levels + 1):
        nodes = leaves.groupBy(F.slice(path, 1, depth).alias("path")).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        )
        nodes = nodes.withColumn("parent", F.slice(path, 1, depth - 1))
        nodes = (
            nodes.withColumn("to_share", lit(budget))
            if parents is None
            else nodes.join(parents, "parent")
        )
        nodes = _allocate_sibling_budgets(
            nodes, config.weight(path, depth), col("tokens") * config.max_epochs
        )
        parents = nodes.select(path.alias("parent"), col("budget").alias("to_share"))
    return nodes.select("path", "documents", "tokens", "budget")


def _allocate_sibling_budgets(
    nodes: DataFrame, weight: Column, capacity: Column
) -> DataFrame:
    """Add an integer ``budget`` by water-filling: siblings get equal tokens per unit of weight, capped at capacity.

    Siblings are sorted in the order in which they saturate. Each one's rate assumes that all preceding siblings are
    saturated and splits the remaining budget between it and those that follow. The rate rises with every sibling that
    actually saturates and falls afterwards, so its maximum is the correct rate.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(capacity / weight, "path")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = col("to_share") - coalesce(
        F.sum(capacity).over(preceding_window), lit(0)
    )
    reverse_window = sibling_window.orderBy(desc(capacity / weight), desc("path"))
    nodes = nodes.withColumn(
        "rate", remaining_budget / F.sum(weight).over(reverse_window)
    )
    nodes = nodes.withColumn(
        "share", least(capacity, F.max("rate").over(sibling_window) * weight)
    )
    # Rounding the running total, not each share, keeps the sum exact.
    preceding_total = coalesce(F.sum("share").over(preceding_window), lit(0.0))
    rounded_share = (
        F.round(preceding_total + col("share")) - F.round(preceding_total)
    ).cast("long")
    return nodes.withColumn("budget", least(capacity, rounded_share))


def _compute_cutoffs(sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Compute each leaf's ``whole_epochs`` and ``last_place``, the last sort key of its partial epoch (null if none).

    Avoids sorting an entire leaf: its n documents are bucketed into about sqrt(n) sort key ranges, the range totals
    identify where the budget is reached, and only that range is searched.
    """
    leaves = budgets.select(
        "path",
        call_function("div", col("budget"), col("tokens"))
        .cast("int")
        .alias("whole_epochs"),
        (col("budget") % col("tokens")).alias("wanted"),
        (2.0**62 / sqrt("documents")).cast("long").alias("range_width"),
    )
    sort_key = _epoch_sort_key(seed, col("whole_epochs"), col("identity"))
    position_cols = {
        "place": sort_key,
        "range": call_function("div", sort_key, col("range_width")),
    }
    bucketed_df = sizes.join(leaves.where(col("wanted") > 0), "path").withColumns(
        position_cols
    )
    range_cutoffs = _find_budget_cutoff(bucketed_df, "range")
    key_cutoffs = _find_budget_cutoff(
        bucketed_df.drop("wanted").join(range_cutoffs, ["path", "range"]), "place"
    )
    return leaves.join(key_cutoffs, "path", "left").select(
        "path", "whole_epochs", col("place").alias("last_place")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's ``order_col`` value where cumulative tokens reach ``wanted``, and the tokens needed from it."""
    totals = df.groupBy("path", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    remaining_df = totals.withColumn("wanted", col("wanted") - preceding_tokens)
    return remaining_df.where(col("wanted").between(1, col("tokens"))).select(
        "path", order_col, "wanted"
    )
