"""Connected components of a graph that consists mostly of star subgraphs centered on their minimum node ID."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.session import scratch_table

# Once the contracted graph has at most this many edges, a single task can process it in a few megabytes of memory.
LAST_LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the graph with a representative node ID as its ``component``.

    ``edges`` must have the long columns ``node`` and ``neighbour``. The first iteration merges every node into the
    minimum node of its neighbourhood, which contracts star subgraphs. Later iterations choose representatives by
    hash, which halves even a path graph. Each iteration is materialized to shared storage; the caller should
    materialize ``edges`` there too.
    """
    mappings = []
    for seed in count():
        representatives = scratch_table(_choose_representatives(edges, seed))
        mappings.append(representatives)
        edges = scratch_table(
            edges.join(representatives, "node")
            .join(representatives.toDF("neighbour", "other"), "neighbour")
            .filter("component <> other")
            .select(
                greatest("component", "other").alias("node"),
                least("component", "other").alias("neighbour"),
            )
            .distinct()
        )
        if edges.count() <= LAST_LINKS:
            break
    labels = edges.coalesce(1).mapInArrow(
        _union_find_partition, "node long, component long"
    )
    for mapping in reversed(mappings):
        labels = relabel_components(mapping, labels)
    return scratch_table(labels)


def relabel_components(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap each row's ``component`` using the node-to-component ``mapping``, leaving unmatched rows unchanged."""
    joined = labels.join(
        mapping.select("node", "component").toDF("component", "_merged"),
        "component",
        "left",
    )
    return joined.withColumn("component", coalesce("_merged", "component")).select(
        labels.columns
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name) if seed else col(col_name)

    min_endpoint = when(
        sort_key("node") < sort_key("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("node"), min_endpoint.alias("choice")
    )
    return candidates.groupBy("node").agg(
        min_by("choice", sort_key("choice")).alias("component")
    )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for node, neighbour in zip(
            batch["node"].to_pylist(), batch["neighbour"].to_pylist()
        ):
            min_root, max_root = sorted((find_root(node), find_root(neighbour)))
            parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": np.array(nodes, np.int64),
            "component": np.array([*map(find_root, nodes)], np.int64),
        }
    )
