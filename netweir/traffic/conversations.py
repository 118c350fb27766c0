"""Stitch the unidirectional flows that exporters report into bidirectional conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from netweir.functions.numbers import total
from netweir.functions.times import parse_time
from netweir.sources.datasets import load


def aggregate_conversations(flows: DataFrame) -> DataFrame:
    """Return one row per protocol and endpoint pair, with totals for each direction.

    Endpoint A sorts first by address string, then by port, and forward means A to B. This canonical
    ordering allows a single aggregation instead of a self-join.
    """
    is_forward = col("is_forward")
    normalized = (
        flows.dropna(subset=["ip_src", "ip_dst", "port_src", "port_dst", "ip_proto"])
        .withColumn(
            "is_forward",
            expr("ip_src < ip_dst OR ip_src = ip_dst AND port_src <= port_dst"),
        )
        .selectExpr(
            "*",
            "IF(is_forward, ip_src, ip_dst) AS ip_a",
            "IF(is_forward, port_src, port_dst) AS port_a",
            "IF(is_forward, ip_dst, ip_src) AS ip_b",
            "IF(is_forward, port_dst, port_src) AS port_b",
        )
    )
    return normalized.groupBy("ip_proto", "ip_a", "port_a", "ip_b", "port_b").agg(
        count_if(is_forward).alias("forward_records"),
        count_if(~is_forward).alias("backward_records"),
        total(when(is_forward, col("bytes"))).alias("forward_bytes"),
        total(when(~is_forward, col("bytes"))).alias("backward_bytes"),
        F.min(parse_time("timestamp_start")).alias("first_start"),
        F.max(parse_time("timestamp_end")).alias("last_end"),
    )


def stitch_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bidirectional conversations in the flow table."""
    return aggregate_conversations(load(spark, data_dir, "flow_records"))
