"""PageRank over the host graph.

In each iteration a node receives contributions from its incoming edges, plus a uniform share of the
teleport and dangling-node mass. That share needs a global sum, which would add a second pass per
iteration. Because propagation is linear, the iterations instead track one unit of weight per node over
1, 2, ... steps. A score is the sum over k of the weight after k steps times the share from k iterations ago.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from netweir.functions.addresses import long_to_ipv4
from netweir.functions.numbers import ceil_div
from netweir.graph.links import build_host_edges
from netweir.plans.stored import Lookup, ScratchScope, MaterializedFrame, cached
from netweir.sources.datasets import load

DAMPING = 0.85
ITERATIONS = 10


def page_rank(
    input_edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    shard_targets: int = 10_000,
) -> DataFrame:
    """Return each `node` with its `in_degree`, `out_degree` and `score`, ignoring duplicate edges and self-loops.

    Dangling nodes distribute their score evenly across all nodes, so the scores sum to 1.
    """
    with ScratchScope() as scratch:
        edges = scratch.store(input_edges.filter("src != dst").distinct())
        nodes = scratch.lookup(_compute_degrees(edges).selectExpr("*", "1D AS weight"))
        shard_counts = nodes.rows.select(
            "node", ceil_div("out_degree", shard_targets).alias("shards"), "out_degree"
        )
        hubs = scratch.lookup(shard_counts.filter("shards > 1"))
        states = [nodes]
        with cached(_build_adjacency_lists(edges, hubs)) as adjacency:
            for _ in range(iterations):
                states.append(
                    scratch.lookup(
                        _propagate_weights(states[-1], adjacency, hubs, damping)
                    )
                )

        step_dfs = [
            state.rows.withColumn("steps", lit(step))
            for step, state in enumerate(states)
        ]
        weights = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), step_dfs
        )
        totals = dict(weights.groupBy("steps").sum("weight").collect())
        shares = _compute_uniform_shares(
            [totals.get(step, 0.0) for step in range(len(states))]
        )
        score = F.sum(col("weight") * get(lit(shares), "steps")).alias("score")
        degrees = [F.max(name).alias(name) for name in ("in_degree", "out_degree")]
        return MaterializedFrame(weights.groupBy("node").agg(*degrees, score)).rows


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("stack(2, dst, true, src, false) AS (node, incoming)")
        .groupBy("node")
        .agg(
            expr("count_if(incoming) AS in_degree"),
            expr("count_if(NOT incoming) AS out_degree"),
        )
    )


def _build_adjacency_lists(edges: DataFrame, hubs: Lookup) -> DataFrame:
    """Build adjacency lists of bounded length. Hubs are split across tasks by `shard` to avoid skew."""
    shard = zeroifnull(pmod(xxhash64("dst"), col("shards"))).alias("shard")
    return (
        hubs.join(edges.withColumnRenamed("src", "node"), "node", "left")
        .groupBy("node", shard)
        .agg(
            collect_list("dst").alias("targets"),
            coalesce(F.max("out_degree"), count("*")).alias("degree"),
        )
    )


def _propagate_weights(
    state: Lookup, adjacency: DataFrame, hubs: Lookup, damping: float
) -> DataFrame:
    """Propagate each node's weight along its outgoing edges without shuffling the adjacency lists."""
    weights = state.rows.select("node", "weight")
    if state.is_small:
        sources = adjacency.join(broadcast(weights), "node")
    else:
        shard = "explode(sequence(0L, coalesce(shards, 1) - 1)) AS shard"
        replicated_weights = hubs.join(weights, "node", "left").selectExpr(
            "node", shard, "weight"
        )
        sources = adjacency.join(
            replicated_weights.hint("shuffle_hash"), ["node", "shard"]
        )
    contributions = sources.selectExpr(
        "explode(targets) AS node", "weight / degree AS inflow"
    )
    return contributions.groupBy("node").agg(
        (F.sum("inflow") * damping).alias("weight")
    )


def _compute_uniform_shares(totals: list[float]) -> list[float]:
    """Return the per-node share added 0, 1, ... iterations ago, given the total weight after 0, 1, ... steps."""
    shares: list[float] = []
    for step in range(len(totals)):
        propagated_mass = math.sumprod(shares, totals[1 : step + 1])
        shares.insert(0, (1 - propagated_mass) / max(totals[0], 1.0))
    return shares


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's PageRank centrality in the directed traffic graph."""
    ranked = page_rank(build_host_edges(load(spark, data_dir, "flow_records")))
    return ranked.select(
        long_to_ipv4("node").alias("host"), "in_degree", "out_degree", "score"
    )
