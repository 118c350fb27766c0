"""Traffic reports by zone and address block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    when,
)

from netweir.functions.addresses import ipv4_to_long
from netweir.functions.columns import with_non_null_column
from netweir.functions.numbers import total
from netweir.functions.times import flow_day
from netweir.operators.address_plan import BlockIndex, valid_blocks
from netweir.plans.pruning import bloom_filter_by_keys
from netweir.sources.datasets import load


def traffic_between_zones(flows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return daily totals by source and destination zone, counting each flow once.

    An address is `invalid` if it isn't IPv4, `unlisted` if no block contains it, and `unlabelled` if
    its block has no zone.
    """

    def resolve_zone(endpoint: str) -> Column:
        return (
            when(col(f"{endpoint}_number").isNull(), "invalid")
            .when(col(f"{endpoint}_block_id").isNull(), "unlisted")
            .otherwise(coalesce(f"{endpoint}_zone", lit("unlabelled")))
            .alias(f"{endpoint}_zone")
        )

    flows_with_day = flows.select(
        flow_day().alias("flow_day"), "ip_src", "ip_dst", "packets", "bytes"
    )
    tagged = BlockIndex(blocks).tag_ends(flows_with_day)
    return tagged.groupBy("flow_day", resolve_zone("src"), resolve_zone("dst")).agg(
        count("*").alias("record_count"),
        total("packets").alias("total_packets"),
        total("bytes").alias("total_bytes"),
    )


def usage_per_block(flows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count active source hosts and their traffic per valid block. A host in nested blocks counts in each.

    An address has one enclosing network per prefix length, so it is matched to blocks with an equi-join.
    """
    valid_blocks_df = valid_blocks(blocks)
    join_keys = ["prefix_length", "network"]
    prefix_lengths = valid_blocks_df.agg(collect_set("prefix_length")).scalar()
    sender_totals = flows.groupBy("ip_src").agg(
        count("*").alias("records"), total("bytes").alias("bytes")
    )
    host_networks = (
        with_non_null_column(sender_totals, "address", ipv4_to_long("ip_src"))
        .withColumn("lengths", prefix_lengths)
        .select(
            "address", "records", "bytes", explode("lengths").alias("prefix_length")
        )
        .withColumn("host_bits", expr("shiftleft(1L, 32 - prefix_length) - 1"))
        .filter("prefix_length >= 31 OR address & host_bits NOT IN (0, host_bits)")
        .withColumn("network", expr("address & ~host_bits"))
    )
    network_usage = (
        bloom_filter_by_keys(host_networks, valid_blocks_df, join_keys)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("hosts"),
            F.sum("records").alias("records"),
            F.sum("bytes").alias("bytes"),
        )
    )
    return valid_blocks_df.join(network_usage, join_keys, "left").selectExpr(
        "block_id",
        "cidr",
        "host_count",
        "zeroifnull(hosts) AS active_hosts",
        "zeroifnull(records) AS record_count",
        "zeroifnull(bytes) AS total_bytes",
        "zeroifnull(hosts) / host_count AS active_share",
    )


def zone_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily traffic within and between the zones of the address plan."""
    return traffic_between_zones(
        load(spark, data_dir, "flow_records"), load(spark, data_dir, "address_blocks")
    )


def block_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utilization of each address block."""
    return usage_per_block(
        load(spark, data_dir, "flow_records"), load(spark, data_dir, "address_blocks")
    )
