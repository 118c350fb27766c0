"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks the nodes randomly and assigns every node a leader: the lowest-ranked node
that any task finds connected to it. The graph is then contracted to the leaders. Each iteration
removes at least a constant fraction of the nodes, so even a path of millions of hosts converges in
a few dozen iterations, each cheaper than the last.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, min_by

from netweir.functions.addresses import long_to_ipv4
from netweir.graph.links import build_host_edges
from netweir.plans.stored import Lookup, ScratchScope
from netweir.sources.datasets import load

# Number of Arrow batches of edges that a task processes at once, which bounds its memory usage.
_BATCHES_PER_BLOCK = 200


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each `node` a `leader`. Tasks emit one row per node per block of edges, regardless of its degree."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Multiplying by an odd number permutes the 64-bit integers, so every node gets a unique rank.
        multiplier = np.int64(random.Random(iteration).getrandbits(63) | 1)
        for block in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
            node_ids = np.concatenate([block["src"], block["dst"]])
            ranks, first_indices, inverse = np.unique(
                node_ids * multiplier, return_index=True, return_inverse=True
            )
            nodes = node_ids[first_indices]
            endpoints = inverse.reshape(2, -1)
            parents = np.arange(ranks.size)
            while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(parents, grandparents := parents[parents]):
                    parents = grandparents
                endpoints = parents[endpoints]
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[parents], "ticket": ranks[parents]}
            )

    candidates = edges.mapInArrow(
        find_local_leaders, "node BIGINT, leader BIGINT, ticket BIGINT"
    )
    return candidates.groupBy("node").agg(min_by("leader", "ticket").alias("leader"))


def _replace_with_leaders(df: DataFrame, col_name: str, leaders: Lookup) -> DataFrame:
    """Replace the nodes in `col_name` with their leaders. Nodes without one have no edges left and are unchanged."""
    joined = leaders.join_spread(df.withColumnRenamed(col_name, "node"), "node", "left")
    return joined.withColumn(col_name, coalesce("leader", "node")).drop(
        "node", "leader"
    )


def find_component_leaders(input_edges: DataFrame) -> Lookup:
    """Map each `node` in the edges (`src`, `dst`, 64-bit integers) to a `leader` unique to its component."""
    with ScratchScope() as scratch:
        edges = scratch.store(input_edges.select("src", "dst"))
        mappings: list[Lookup] = []
        while not mappings or not edges.isEmpty():
            mappings.append(scratch.lookup(_choose_leaders(edges, len(mappings))))
            contracted = _replace_with_leaders(
                _replace_with_leaders(edges, "src", mappings[-1]), "dst", mappings[-1]
            )
            edges = scratch.store(_to_undirected_edges(contracted.filter("src != dst")))

        # Compose the mappings in reverse order so that only the final join is as large as the full graph.
        leaders = mappings.pop()
        for mapping in reversed(mappings):
            resolved = _replace_with_leaders(
                mapping.rows.toDF("src", "dst"), "dst", leaders
            )
            leaders = scratch.lookup(
                resolved.select(col("src").alias("node"), col("dst").alias("leader"))
            )
        return scratch.release(leaders)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest reachable node id) and `component_size`."""
    nodes = find_component_leaders(_to_undirected_edges(edges)).rows
    components = nodes.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return Lookup(components).join_spread(nodes, "leader").drop("leader")


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the host graph to verify network segment isolation."""
    return connected_components(
        build_host_edges(load(spark, data_dir, "flow_records"))
    ).select(
        long_to_ipv4("node").alias("host"),
        long_to_ipv4("component").alias("component"),
        "component_size",
    )
