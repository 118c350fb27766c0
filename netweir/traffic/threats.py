"""Detect traffic patterns that suggest an attack: scanning and beaconing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from netweir.functions.flows import is_probe
from netweir.functions.numbers import floor_to, total
from netweir.functions.times import HOUR, MINUTE, from_micros, with_valid_time
from netweir.plans.percentiles import percentile, rank_distinct_values
from netweir.plans.pruning import bloom_filter_by_keys
from netweir.plans.running import max_before, with_running_aggregates
from netweir.plans.stored import Lookup
from netweir.sources.datasets import load

MIN_SCAN_TARGETS = 15
MIN_BEACON_CONTACTS = 10

_HOST_SERVICE_KEY = ["ip_src", "ip_dst", "port_dst"]


def find_scans(flows: DataFrame, min_targets: int = MIN_SCAN_TARGETS) -> DataFrame:
    """Return the hours in which a host probed at least `min_targets` distinct addresses or ports."""
    probes = with_valid_time(
        flows.filter(is_probe()).dropna(subset=_HOST_SERVICE_KEY),
        "timestamp_start",
        "at",
    )
    hourly_counts = probes.groupBy(
        "ip_src", from_micros(floor_to("at", HOUR)).alias("start_hour")
    ).agg(
        count("*").alias("probes"),
        count_distinct("ip_dst").alias("target_hosts"),
        count_distinct("port_dst").alias("target_ports"),
    )
    is_host_scan = col("target_hosts") >= min_targets
    is_port_scan = col("target_ports") >= min_targets
    scan_kind = (
        when(~is_port_scan, "hosts").when(~is_host_scan, "ports").otherwise("both")
    )
    return hourly_counts.filter(is_host_scan | is_port_scan).withColumn(
        "scan_kind", scan_kind
    )


def find_beacons(
    flows: DataFrame, min_contacts: int = MIN_BEACON_CONTACTS
) -> DataFrame:
    """Return host-service pairs where at least 80% of the gaps between contacts are within 10% of the median."""
    contacts = flows.dropna(subset=_HOST_SERVICE_KEY).select(
        *_HOST_SERVICE_KEY, "timestamp_start"
    )
    frequent_pairs = (
        contacts.groupBy(*_HOST_SERVICE_KEY)
        .count()
        .filter(col("count") >= min_contacts)
    )
    candidates = with_valid_time(
        bloom_filter_by_keys(contacts, frequent_pairs, _HOST_SERVICE_KEY),
        "timestamp_start",
        "at",
    )
    contact_times = candidates.select(*_HOST_SERVICE_KEY, "at").distinct()
    gaps = (
        with_running_aggregates(
            contact_times,
            _HOST_SERVICE_KEY,
            ["at"],
            floor_to("at", MINUTE),
            previous=max_before("at"),
        )
        .filter(col("previous").isNotNull())
        .withColumn("gap", col("at") - col("previous"))
    )
    ranked_gaps = rank_distinct_values(
        gaps,
        _HOST_SERVICE_KEY,
        "gap",
        F.min("previous").alias("first"),
        F.max("at").alias("last"),
    )
    pair_stats = ranked_gaps.groupBy(*_HOST_SERVICE_KEY).agg(
        (F.sum("occurrences") + 1).alias("contacts"),
        from_micros(F.min("first")).alias("first_contact"),
        from_micros(F.max("last")).alias("last_contact"),
        percentile("gap", 50).alias("median_gap_us"),
    )
    is_regular = F.abs(col("gap") - col("median_gap_us")) * 10 <= col("median_gap_us")
    return (
        Lookup(pair_stats.filter(col("contacts") >= min_contacts))
        .join_spread(ranked_gaps, _HOST_SERVICE_KEY)
        .groupBy(*pair_stats.columns)
        .agg(total(when(is_regular, col("occurrences"))).alias("regular_gaps"))
        .filter("regular_gaps * 5 >= (contacts - 1) * 4")
    )


def scan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that probed 15 or more addresses or ports within an hour."""
    return find_scans(load(spark, data_dir, "flow_records"))


def beacon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that contact a service at regular intervals, as malware and monitoring agents do."""
    return find_beacons(load(spark, data_dir, "flow_records"))
