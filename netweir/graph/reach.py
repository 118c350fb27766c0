"""Temporal reachability: find hosts an intruder could reach through time-ordered logins (lateral movement)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from netweir.functions.flows import is_login
from netweir.functions.numbers import MIN_LONG
from netweir.functions.times import from_micros, with_valid_time
from netweir.models.labels import get_latest_verdicts
from netweir.plans.pruning import bloom_filter_by_keys
from netweir.plans.stored import (
    Lookup,
    ScratchScope,
    MaterializedFrame,
    read_materialized_parts,
)
from netweir.sources.datasets import load

_NUM_BUCKETS = 4096


def extract_remote_logins(flows: DataFrame) -> DataFrame:
    """Return distinct logins as `ip_src`, `ip_dst` and `at` (a timestamp in microseconds)."""
    logins = flows.filter(is_login()).dropna(subset=["ip_src", "ip_dst"])
    return (
        with_valid_time(logins, "timestamp_start", "at")
        .select("ip_src", "ip_dst", "at")
        .distinct()
    )


def _hash_bucket(host_col: str) -> Column:
    return pmod(xxhash64(host_col), lit(_NUM_BUCKETS)).alias("bucket")


def compute_hop_frontiers(
    logins: DataFrame, origins: DataFrame, scratch: ScratchScope
) -> list[Lookup]:
    """Return one frontier per hop count, from 0: the hosts whose earliest `arrival` improves at that hop.

    A host can appear in several frontiers, because a longer path may arrive earlier and make more logins usable.
    A revisit follows only the logins between the new and previous arrival times, so no login is traversed twice.
    Logins are bucketed by source host, so each hop reads only the buckets of its frontier.
    """
    by_source = logins.withColumnRenamed("ip_src", "host").select(
        "*", _hash_bucket("host")
    )
    logins = scratch.store(
        by_source.hint("rebalance", "bucket").sortWithinPartitions("bucket")
    )
    seeds = origins.distinct().selectExpr(
        "host", "0 AS hops", f"{MIN_LONG}L AS arrival", "BIGINT(NULL) AS former"
    )
    frontiers = [scratch.lookup(seeds)]
    while buckets := [
        bucket
        for (bucket,) in frontiers[-1]
        .rows.select(_hash_bucket("host"))
        .distinct()
        .collect()
    ]:
        outgoing = frontiers[-1].join_spread(
            logins.filter(f"bucket IN ({', '.join(map(str, buckets))})"), "host"
        )
        candidates = outgoing.filter(
            "at >= arrival AND (former IS NULL OR at < former)"
        ).selectExpr("ip_dst AS host", "at")
        visited = bloom_filter_by_keys(
            read_materialized_parts(frontiers).select("host", "arrival"),
            candidates,
            ["host"],
        )
        best = visited.unionByName(candidates, allowMissingColumns=True).groupBy("host")
        best = best.agg(
            lit(len(frontiers)).alias("hops"),
            F.min("at").alias("arrival"),
            F.min("arrival").alias("former"),
        )
        frontiers.append(
            scratch.lookup(best.filter("arrival < former OR former IS NULL"))
        )
    return frontiers


def trace_logins(logins: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `host` reachable by logins from an origin, with its minimum `hops` and earliest `reached_at`."""
    with ScratchScope() as scratch:
        arrivals = read_materialized_parts(
            compute_hop_frontiers(logins, origins, scratch)
        ).groupBy("host")
        reached = MaterializedFrame(
            arrivals.agg(F.min("hops").alias("hops"), F.min("arrival").alias("arrival"))
        ).rows
    return reached.select(
        "host",
        "hops",
        when(col("hops") > 0, from_micros("arrival")).alias("reached_at"),
    )


def login_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts reachable over SSH or Telnet from hosts that analysts labelled malicious."""
    origins = (
        get_latest_verdicts(load(spark, data_dir, "host_labels"))
        .filter("malicious")
        .select("host")
    )
    return trace_logins(
        extract_remote_logins(load(spark, data_dir, "flow_records")), origins
    )
