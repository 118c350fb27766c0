"""Tests for graph jobs on difficult topologies: long paths, high-degree hubs and time-dependent paths."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from netweir.graph.components import connected_components
from netweir.graph.rank import page_rank
from netweir.graph.reach import compute_hop_frontiers, trace_logins
from netweir.plans.stored import ScratchScope
from tests.compare import as_rows


def links(spark, edges):
    return spark.createDataFrame(edges, "src BIGINT, dst BIGINT")


def test_connected_components_of_long_path_star_and_self_loop(spark, as_at_scale):
    path = Random(1).sample(range(1000, 2**62), 600)
    star = [(999, leaf) for leaf in range(300)]
    components_df = connected_components(
        links(spark, [*pairwise(path), *star, (500, 500)])
    )
    expected_components = [path, [999, *range(300)], [500]]
    expected = [
        (node, min(component), len(component))
        for component in expected_components
        for node in component
    ]
    assert sorted(
        as_rows(components_df.select("node", "component", "component_size"))
    ) == sorted(expected)


def test_page_rank_with_sharded_hub_matches_reference_implementation(spark):
    edges = (
        [(0, leaf) for leaf in range(1, 40)]
        + [(leaf, leaf // 3) for leaf in range(1, 25)]
        + [(40, 0)]
    )
    adjacency = {node: [dst for src, dst in edges if src == node] for node in range(41)}
    scores = dict.fromkeys(adjacency, 1 / 41)
    for _ in range(3):
        next_scores = dict.fromkeys(adjacency, 0.15 / 41)
        for node, score in scores.items():
            for target in adjacency[node] or adjacency:
                next_scores[target] += 0.85 * score / len(adjacency[node] or adjacency)
        scores = next_scores
    ranks_df = page_rank(
        links(spark, [*edges, *edges[:5], (7, 7)]), iterations=3, shard_targets=4
    )
    assert dict(as_rows(ranks_df.select("node", "score"))) == pytest.approx(
        scores, rel=1e-12
    )


def test_longer_path_with_earlier_arrival_reaches_more_hosts(spark):
    logins = [
        ("o", "c", 50),
        ("o", "a", 1),
        ("a", "b", 1),
        ("b", "c", 3),
        ("c", "d", 9),
        ("c", "x", 2),
        ("d", "o", 9),
    ]
    reached_df = trace_logins(
        spark.createDataFrame(logins, "ip_src STRING, ip_dst STRING, at BIGINT"),
        spark.sql("SELECT 'o' AS host"),
    )
    actual = {
        host: (hops, reached_at and reached_at.microsecond)
        for host, hops, reached_at in as_rows(reached_df)
    }
    assert actual == {
        "o": (0, None),
        "a": (1, 1),
        "b": (2, 1),
        "c": (1, 3),
        "d": (4, 9),
    }


def test_hop_frontier_contains_only_new_or_earlier_arrivals(spark):
    logins = [
        ("o", "a", 1),
        ("o", "b", 5),
        ("o", "c", 1),
        ("a", "b", 2),
        ("a", "c", 3),
        ("b", "d", 9),
        ("b", "e", 3),
    ]
    logins = spark.createDataFrame(logins, "ip_src STRING, ip_dst STRING, at BIGINT")
    with ScratchScope() as scratch:
        frontiers = compute_hop_frontiers(
            logins, spark.sql("SELECT 'o' AS host"), scratch
        )
        assert [
            "".join(sorted(row[0] for row in as_rows(frontier.rows)))
            for frontier in frontiers
        ] == ["o", "abc", "bd", "e", ""]
