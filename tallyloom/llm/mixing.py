"""Mix sources to target weights by allocating a token budget over a domain-language-source tree.

Each node splits its budget among its children by weight. Budget that exceeds a child's capacity is
redistributed to its siblings, and to an ancestor's siblings only when the whole subtree is
exhausted. Each leaf then samples documents epoch by epoch, in seeded order, to fill its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyloom.functions.evaluation import prevent_inlining
from tallyloom.llm.texts import TextBuffer, apply_text_udf, sanitize_text
from tallyloom.storage import (
    materialize_lookup_table,
    materialize,
    materialize_with_metric,
)

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"
WEIGHT_SCALE = 10**6
NARROWING_BITS = (6, 12)
_WIDE_DECIMAL = "decimal(38,0)"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture. Weights are relative among sibling nodes.

    `domains` maps sources to domains; unmapped sources belong to the domain `unknown`.
    `weights` maps each level in `LEVELS` to weights by node name. A key may also be a full path
    such as `web/en`, which takes precedence over the name. Unlisted nodes use `default_weight`, and
    a weight of 0 excludes a subtree. The budget is `tokens` if set, otherwise `share` times the
    corpus token count. Each document is used at most `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        all_weights = chain.from_iterable(
            weights.values() for weights in self.weights.values()
        )
        if (
            min(
                self.default_weight,
                self.share,
                self.tokens or 0,
                self.max_epochs - 1,
                *all_weights,
            )
            < 0
        ):
            raise ValueError(
                "weights and budgets cannot be negative, nor max_epochs below 1"
            )
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(f"weights belong to one of the levels {LEVELS}")


def _count_words(column: pa.Array) -> pa.Array:
    return pa.array(np.diff(TextBuffer(column).words().offsets))


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. This is the default token count."""
    return apply_text_udf(_count_words, "long", sanitize_text())


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    return create_map(*map(lit, chain(*mapping.items())))[key] if mapping else lit(None)


def _leaf_path(config: MixtureConfig) -> list[Column]:
    lang, source = (
        coalesce(col(level).cast("string"), lit(UNKNOWN)) for level in LEVELS[1:]
    )
    domain = coalesce(_map_lookup(source, config.domains), lit(UNKNOWN))
    return [domain.alias("domain"), lang.alias("lang"), source.alias("source")]


def _node_weight(config: MixtureConfig, path: Sequence[str]) -> Column:
    """Return the integer-scaled weight of each node at the last level of `path`."""
    scaled_weights = {
        name: round(weight * WEIGHT_SCALE)
        for name, weight in config.weights.get(path[-1], {}).items()
    }
    lookups = (
        _map_lookup(key, scaled_weights)
        for key in (concat_ws("/", *path), col(path[-1]))
    )
    return coalesce(*lookups, lit(round(config.default_weight * WEIGHT_SCALE)))


def _water_fill_budgets(
    nodes: DataFrame, parent_cols: Sequence[str], level: str
) -> DataFrame:
    """Split each `parent_budget` among child nodes by `weight`, capped at their `capacity`.

    Children saturate in order of capacity-to-weight ratio, so cumulative sums identify all that do.
    The others split the remaining budget, rounded so that the allocations sum to it exactly.
    """
    parent_window = Window.partitionBy(*parent_cols, "parent_budget")
    ordered_window = parent_window.orderBy(col("capacity") / col("weight"), level)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    capacity = col("capacity")
    weight = col("weight")
    budget = col("parent_budget")
    remaining_weight = (
        F.sum(weight).over(parent_window) - F.sum(weight).over(running_window) + weight
    )
    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    is_saturated = col("is_dry")
    active_weight = when(is_saturated, 0).otherwise(weight)
    residual = (
        budget - F.sum(when(is_saturated, capacity).otherwise(0)).over(parent_window)
    ).cast(_WIDE_DECIMAL)

    def prorate(weights: Column) -> Column:
        return call_function(
            "div", residual * weights, F.sum(active_weight).over(parent_window)
        )

    running_weight = F.sum(active_weight).over(running_window)
    allocation = when(is_saturated, capacity).otherwise(
        prorate(running_weight) - prorate(running_weight - weight)
    )
    return nodes.withColumn(
        "is_dry",
        capacity.cast(_WIDE_DECIMAL) * remaining_weight
        <= remaining_budget.cast(_WIDE_DECIMAL) * weight,
    ).select(*parent_cols, level, allocation.alias("budget"))


def allocate_budgets(
    leaf_totals: DataFrame, config: MixtureConfig, token_budget: int
) -> DataFrame:
    """Add a `budget` to each leaf, given its `LEVELS` columns and available tokens (`supply`).

    Budgets sum to `token_budget`, or to the total capacity of the enabled leaves if that is lower.
    """
    paths = [LEVELS[: depth + 1] for depth in range(len(LEVELS))]
    enabled_leaves = leaf_totals.filter(
        least(*(_node_weight(config, path) for path in paths)) > 0
    )
    budgets = None
    for *parent_cols, level in paths:
        nodes = (
            enabled_leaves.groupBy(*parent_cols, level)
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumn(
                "weight", _node_weight(config, [*parent_cols, level]).cast("long")
            )
        )
        nodes = (
            nodes.join(budgets, parent_cols)
            if parent_cols
            else nodes.withColumn("budget", lit(token_budget))
        )
        budgets = _water_fill_budgets(
            nodes.withColumnRenamed("budget", "parent_budget"), parent_cols, level
        )
    return leaf_totals.join(budgets, list(LEVELS), "left").fillna({"budget": 0})


def _sampling_key(config: MixtureConfig) -> Column:
    """Return the seeded hash that orders documents in their leaf's final epoch."""
    return xxhash64(lit(config.seed).cast("long"), "full_epochs", "doc_id", "n_tokens")


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find the sampling key at which each leaf's cumulative token count reaches its `remainder`.

    Keys are uniform, so summing tokens by increasingly long key prefixes locates the bucket that
    contains the cutoff. Only that bucket's documents are sorted, avoiding a full sort of the leaf.
    """

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy(*LEVELS, "remainder", order_col).agg(
            F.sum("n_tokens").alias("own")
        )
        preceding_tokens = F.sum("own").over(
            Window.partitionBy(*LEVELS).orderBy(order_col)
        ) - col("own")
        return (
            totals.withColumn("remainder", col("remainder") - preceding_tokens)
            .filter(col("remainder").between(1, col("own")))
            .drop("own")
        )

    candidates = (
        doc_sizes.join(leaves, list(LEVELS))
        .filter("remainder > 0")
        .withColumn("draw", _sampling_key(config))
    )
    for bits in NARROWING_BITS:
        candidates = candidates.withColumn("bucket", shiftright("draw", 64 - bits))
        cutoff_buckets = materialize_lookup_table(
            find_cutoff(candidates, "bucket"), "last-buckets"
        )
        candidates = candidates.drop("remainder").join(
            cutoff_buckets, [*LEVELS, "bucket"]
        )
    return find_cutoff(candidates, "draw").select(
        *LEVELS, col("draw").alias("last_draw")
    )


def _with_token_counts(
    docs: DataFrame,
    config: MixtureConfig,
    token_count: Column | None,
    *extra_cols: Column,
) -> DataFrame:
    n_tokens = prevent_inlining(
        (word_count() if token_count is None else token_count).cast("long")
    )
    doc_sizes = docs.select(
        *extra_cols, "doc_id", *_leaf_path(config), n_tokens.alias("n_tokens")
    )
    return doc_sizes.filter("n_tokens > 0")


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each leaf's `supply`, `budget`, `full_epochs` and partial-epoch cutoff `last_draw`."""
    doc_sizes, total_tokens = materialize_with_metric(
        _with_token_counts(docs, config, token_count), "sizes", F.sum("n_tokens")
    )
    leaf_totals = materialize(
        doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply")), "leaves"
    )
    token_budget = (
        round(config.share * total_tokens) if config.tokens is None else config.tokens
    )
    epoch_cols = {
        "full_epochs": expr("budget div supply"),
        "remainder": expr("budget % supply"),
    }
    leaves = materialize_lookup_table(
        allocate_budgets(leaf_totals, config, token_budget).withColumns(epoch_cols),
        "budgets",
    )
    cutoffs = _find_sampling_cutoffs(doc_sizes, leaves, config)
    return leaves.join(cutoffs, list(LEVELS), "left").drop("remainder")


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and `epoch` (0-based), with `domain` and `n_tokens`.

    `token_count` gives each document's size and defaults to its word count. Documents are never
    truncated, so each leaf includes the one that reaches its budget. The text is scanned twice and
    is not shuffled as long as the leaf table is small enough to broadcast.

    A null language or source is treated as `unknown`. Documents with no tokens, such as null or
    empty texts, are never sampled. Rows in a leaf with the same id (including null) and size share
    a sampling key and are sampled together. Empty input produces empty output. Other columns are
    preserved unless an added column has the same name.
    """
    plan = materialize_lookup_table(plan_mixture(docs, config, token_count), "mixture")
    in_last_epoch = coalesce(_sampling_key(config) <= col("last_draw"), lit(False))
    epoch_count = (col("full_epochs") + in_last_epoch.cast("int")).cast("int")
    added_cols = ("domain", "n_tokens", "epoch")
    return (
        _with_token_counts(
            docs,
            config,
            token_count,
            struct("*").dropFields(*added_cols).alias("document"),
        )
        .join(plan, list(LEVELS))
        .select(
            "*",
            posexplode(array_repeat(lit(True), epoch_count)).alias("epoch", "is_used"),
        )
        .select("document.*", *added_cols)
    )
