"""Mix sources to target weights by allocating token budgets down a hierarchy of domains, languages and sources.

Each node splits its budget among its children by weight. If a child cannot fill its share, the shortfall is
redistributed to its siblings, and moves up a level only once all of them are at capacity. Each leaf then reads its
documents in a different seeded order per epoch until it reaches its token budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import document_key, deduplicate_by_key, unique_column_name
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import with_preceding_aggregate
from tillhouse.session import scratch_table

WILDCARD = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """The hierarchy's columns (``levels``) and the weight of each node relative to its siblings.

    A node is identified by its path, such as ``("web", "en")``, where ``WILDCARD`` matches any value. If several paths
    match, the one with the fewest wildcards applies, with ties going to the first. Unmatched nodes default to weight 1,
    and weight 0 excludes a node. No leaf is read more than ``max_epochs`` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    max_epochs: float = 4
    seed: int = 0

    def __post_init__(self):
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError("A path has one value for each of the first levels.")
        if not all(
            0 <= value < math.inf for value in (self.max_epochs, *self.weights.values())
        ):
            raise ValueError("Weights and epochs must be finite and not negative.")

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the given depth of the ``path`` column."""
        cases = []
        for path in sorted(
            (path for path in self.weights if len(path) == depth),
            key=lambda path: path.count(WILDCARD),
        ):
            matches = lit(True)
            for level, value in enumerate(path):
                if value != WILDCARD:
                    matches &= col("path")[level].eqNullSafe(value)
            cases.append(when(matches, float(self.weights[path])))
        return coalesce(*cases, lit(1.0))


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    config: MixtureConfig,
    total_tokens: int | None = None,
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with ``n_tokens`` and ``tokens_taken``.

    ``tokens`` is the token count of a row. Only the last document of a leaf can be partially taken, and its text is
    not truncated. ``tokens_taken`` sums to exactly ``total_tokens`` (default: the corpus size), or to the maximum the
    config allows if that is lower. Null is a regular node value. Documents without tokens are never sampled, and rows
    with the same id, text and path are deduplicated.
    """
    key_col = unique_column_name(docs, "_key")
    path = array(*(col(level).cast("string") for level in config.levels))
    key = struct(document_key().alias("document"), path.alias("path"))
    token_counts = docs.select(key.alias("key"), tokens.cast("long").alias("n_tokens"))
    doc_sizes = scratch_table(
        token_counts.filter("n_tokens > 0").select("key.*", "n_tokens").distinct()
    )
    leaves = scratch_table(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("leaf_tokens"))
    )
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("leaf_tokens")).first()[0] or 0

    sampled = _sample_to_budget(
        doc_sizes,
        scratch_table(allocate_leaf_budgets(leaves, config, total_tokens)),
        config.seed,
    )
    # Match the join key types exactly so the join reuses the deduplication shuffle.
    keyed = docs.withColumn(key_col, key.cast(sampled.schema["key"].dataType))
    deduplicated = deduplicate_by_key(
        keyed.drop("epoch", "n_tokens", "tokens_taken"), key_col
    )
    return deduplicated.join(sampled.withColumnRenamed("key", key_col), key_col).drop(
        key_col
    )


def allocate_leaf_budgets(
    leaves: DataFrame, config: MixtureConfig, total_tokens: int
) -> DataFrame:
    """Compute the token ``budget`` of each leaf (``path``, ``leaf_tokens``) that the config does not exclude.

    A node's capacity is the total capacity of its subtree. A parent therefore keeps its full share as long as its
    children can absorb it, so a shortfall is redistributed among siblings first.
    """
    if total_tokens < 0:
        raise ValueError("The number of tokens must not be negative.")
    depths = range(1, len(config.levels) + 1)
    eligible = leaves.withColumn(
        "capacity", floor(col("leaf_tokens") * config.max_epochs)
    ).filter("capacity > 0")
    for depth in depths:
        eligible = eligible.filter(config.weight(depth) > 0)

    budgets = None
    for depth in depths:
        nodes = (
            eligible.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(
                F.sum("capacity").alias("capacity"),
                F.sum("leaf_tokens").alias("leaf_tokens"),
            )
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": config.weight(depth),
                }
            )
        )
        if budgets is None:
            nodes = nodes.withColumn("to_share", lit(total_tokens).cast("long"))
        else:
            nodes = nodes.join(
                budgets.select("path", "budget").toDF("parent", "to_share"), "parent"
            )
        budgets = _allocate_sibling_budgets(nodes).select(
            "path", "leaf_tokens", "budget"
        )
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget among its children, adding a ``budget`` column.

    A parent may have millions of children, e.g. when every host is a source, so siblings with the same capacity and
    weight are allocated as one group (a *kind*). There are few groups, since n distinct capacities require more than
    n * n / 2 tokens. If only part of a group is rounded up, the first nodes in path order get the extra token.
    """
    group_keys = ["parent", "capacity", "weight"]
    kinds = _fill_kinds(
        nodes.groupBy(*group_keys, "to_share").agg(count("*").alias("members"))
    )
    allocated = join_lookup(
        nodes, kinds.select(*group_keys, "each", "rounded_up"), group_keys, "inner"
    ).withColumn("one", lit(1))
    ranked = with_preceding_aggregate(
        allocated, group_keys, ["path"], F.sum, "one", "place"
    )
    rounds_up = coalesce("place", lit(0)) < col("rounded_up")
    return ranked.withColumn(
        "budget", least(col("each") + rounds_up.cast("long"), col("capacity"))
    )


def _fill_kinds(kinds: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: siblings get equal tokens per unit of weight, capped at their capacity.

    Each group yields a trial level by assuming that the groups that saturate before it are at capacity and the rest
    share the remaining budget. The true level is the maximum trial level. Every member gets ``each`` tokens, and
    leftover tokens are assigned by the largest remainder method.
    """

    def group_total(col_name: str) -> Column:
        return col("members") * col(col_name)

    parent_window = Window.partitionBy("parent")
    saturation_level = col("capacity") / col("weight")
    saturation_asc = parent_window.orderBy(saturation_level, "capacity", "weight")
    saturation_desc = parent_window.orderBy(
        saturation_level.desc(), desc("capacity"), desc("weight")
    )
    remaining = col("to_share") - (
        F.sum(group_total("capacity")).over(saturation_asc) - group_total("capacity")
    )
    base_budget = col("each")
    by_remainder = parent_window.orderBy(
        base_budget == col("capacity"), base_budget - col("share"), "capacity", "weight"
    )
    preceding_members = F.sum("members").over(by_remainder) - col("members")
    return (
        kinds.withColumn(
            "trial_level",
            remaining / F.sum(group_total("weight")).over(saturation_desc),
        )
        .withColumn(
            "share",
            least(
                F.max("trial_level").over(parent_window) * col("weight"),
                col("capacity"),
            ),
        )
        .withColumn("each", floor("share"))
        .withColumn(
            "rounded_up",
            col("to_share")
            - F.sum(group_total("each")).over(parent_window)
            - preceding_members,
        )
    )


def _sample_to_budget(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Sample documents from each leaf up to its token budget.

    Only the final, partial epoch needs sorting. Its running total is computed over evenly sized slices.
    """
    randomized = (
        doc_sizes.join(budgets, "path")
        .withColumns(
            {
                "full_epochs": expr("budget div leaf_tokens"),
                "rest": col("budget") % col("leaf_tokens"),
            }
        )
        .withColumn("draw", xxhash64(lit(seed), "full_epochs", "document"))
        .drop("budget", "leaf_tokens")
    )
    with_offsets = with_preceding_aggregate(
        randomized, ["path"], ["draw", "document"], F.sum, "n_tokens", "before"
    )
    last_epoch_tokens = least(col("rest") - coalesce("before", lit(0)), col("n_tokens"))
    tokens_taken = when(col("epoch") < col("full_epochs"), col("n_tokens")).otherwise(
        last_epoch_tokens
    )
    return (
        with_offsets.withColumn(
            "epoch", explode(sequence(lit(0), col("full_epochs").cast("int")))
        )
        .select(
            struct("document", "path").alias("key"),
            "epoch",
            "n_tokens",
            tokens_taken.alias("tokens_taken"),
        )
        .filter("tokens_taken > 0")
    )
