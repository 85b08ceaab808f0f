"""Graph algorithms implemented as iterative joins and aggregations, without collecting adjacency lists.

Each iteration is written to shared storage. This truncates the lineage, tolerates executor loss, and gives the
planner accurate sizes for the shrinking tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.records import union_all
from tillhouse.session import checkpoint, create_scratch_dir, scratch_table

# Number of hops after which the search appends its layers to one table and prunes the visited memberships.
HOPS_PER_FOLD = 16

_MEMBERSHIPS_PER_TASK = 2_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node in it) and ``component_size``.

    ``edges`` has the columns ``node`` and ``neighbour``. Each iteration merges every node into the member of its
    neighbourhood with the lowest hash. This removes a constant fraction of the nodes, so even a long chain takes a
    logarithmic number of iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    symmetric_edges = edges.select("node", "neighbour").union(
        edges.select("neighbour", "node")
    )
    remaining_edges = scratch_table(
        symmetric_edges.filter("node <> neighbour").distinct()
    )
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not remaining_edges.isEmpty():
        leaders = scratch_table(
            _choose_leaders(remaining_edges, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        remaining_edges = scratch_table(_contract_edges(remaining_edges, leaders))

    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = labels.toDF("leader", "final")
        labels = mapping.join(resolved, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    labels = scratch_table(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_lookup(labels, components, ["leader"], "inner").drop("leader")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and distance in ``hops``.

    ``memberships`` has the columns ``node`` and ``hub``, and nodes that share a hub are one hop apart. This is a
    multi-source breadth-first search with no depth limit; ties go to the smallest source. It traverses the hubs, so
    their members are never expanded into pairs.
    """
    spark = memberships.sparkSession
    visited_path = f"{create_scratch_dir(memberships.sparkSession, 'settled')}/rows"
    frontier = scratch_table(
        sources.select("node", col("node").alias("source"), lit(0).alias("hops"))
    )
    while True:
        memberships = scratch_table(memberships)
        *layers, frontier = _expand_frontier(memberships, frontier)
        union_all(layers).write.mode("append").parquet(visited_path)
        if frontier.isEmpty():
            return spark.read.schema(frontier.schema).parquet(visited_path)
        # All members of an expanded node's hubs have been reached, so those hubs can be pruned.
        visited_hubs = (
            memberships.join(union_all(layers), "node", "left_semi")
            .select("hub")
            .distinct()
        )
        memberships = join_lookup(memberships, visited_hubs, ["hub"], "left_anti")


def _expand_frontier(memberships: DataFrame, frontier: DataFrame) -> list[DataFrame]:
    """Return the frontier and up to ``HOPS_PER_FOLD`` further layers, stopping after the first empty one.

    The memberships are partitioned and sorted once by node and once by hub, so each hop shuffles only its own layer
    and writes once.
    """
    num_partitions = 2 + memberships.count() // _MEMBERSHIPS_PER_TASK

    def persist_sorted_by(key: str) -> DataFrame:
        return (
            memberships.repartition(num_partitions, key)
            .sortWithinPartitions(key)
            .persist()
        )

    def propagate(
        messages: DataFrame, edges: DataFrame, src_column: str, dst_column: str
    ) -> DataFrame:
        min_exprs = [F.min(name).alias(name) for name in ("source", "hops")]
        return edges.join(messages, src_column).groupBy(dst_column).agg(*min_exprs)

    by_node = persist_sorted_by("node")
    by_hub = persist_sorted_by("hub")
    try:
        layers = [frontier]
        while (
            len(layers) == 1
            or len(layers) <= HOPS_PER_FOLD
            and not layers[-1].isEmpty()
        ):
            reached = propagate(
                propagate(layers[-1], by_node, "node", "hub"), by_hub, "hub", "node"
            )
            # The graph is undirected, so any previously visited node here is in one of the last two layers.
            unvisited = reached.join(union_all(layers[-2:]), "node", "left_anti")
            layers.append(checkpoint(unvisited.withColumn("hops", col("hops") + 1)))
        return layers
    finally:
        by_node.unpersist()
        by_hub.unpersist()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    salt = lit(seed)
    candidates = edges.groupBy("node").agg(
        min_by("neighbour", xxhash64(salt, "neighbour")).alias("best")
    )
    should_merge = xxhash64(salt, "best") < xxhash64(salt, "node")
    return candidates.select(
        "node", when(should_merge, col("best")).otherwise(col("node")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders, "node")
        .join(leaders.toDF("neighbour", "other_leader"), "neighbour")
        .filter("leader <> other_leader")
        .select(col("leader").alias("node"), col("other_leader").alias("neighbour"))
        .distinct()
    )
