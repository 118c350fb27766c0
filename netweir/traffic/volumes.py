"""Traffic volume reports by protocol, service, host and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping_id,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from netweir.functions.columns import with_non_null_column
from netweir.functions.flows import service_port
from netweir.functions.numbers import floor_to, total
from netweir.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    flow_day,
    from_micros,
    with_valid_time,
)
from netweir.plans.stored import Lookup
from netweir.sources.datasets import load

BANDWIDTH_INTERVAL = 5 * MINUTE
MAX_FLOW_DURATION = DAY


def totals_by_protocol(flows: DataFrame) -> DataFrame:
    """Return record, packet, byte and flow totals per protocol, without normalizing protocol names."""
    sums = [
        total(counter).alias(f"total_{counter}")
        for counter in ("packets", "bytes", "flows")
    ]
    return flows.groupBy("ip_proto").agg(count("*").alias("record_count"), *sums)


def daily_top_senders(flows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` hosts by bytes sent, with their share of the daily total.

    Destinations are counted in a second pass over the top senders only, to avoid shuffling every host pair.
    """
    valid_flows = with_non_null_column(
        flows.filter(col("ip_src").isNotNull() & (col("bytes") > 0)),
        "flow_day",
        flow_day(),
    )
    sender_totals = valid_flows.groupBy("flow_day", "ip_src").agg(
        F.sum("bytes").alias("total_bytes")
    )
    # Filtering on rank lets each task keep only its local top N before the shuffle by day.
    rank = row_number().over(
        Window.partitionBy("flow_day").orderBy(desc("total_bytes"), "ip_src")
    )
    top_senders = sender_totals.withColumn("talker_rank", rank).filter(
        col("talker_rank") <= top_n
    )
    daily_totals = sender_totals.groupBy("flow_day").agg(
        F.sum(col("total_bytes").cast("double")).alias("day_bytes")
    )
    return (
        Lookup(top_senders.join(daily_totals, "flow_day"))
        .join(valid_flows, ["flow_day", "ip_src"])
        .groupBy("flow_day", "talker_rank", "ip_src", "total_bytes")
        .agg(
            count("*").alias("record_count"),
            count_distinct("ip_dst").alias("destinations"),
            (col("total_bytes") / F.max("day_bytes")).alias("byte_share"),
        )
    )


def rollup_by_service(flows: DataFrame) -> DataFrame:
    """Roll up traffic by day, protocol and service port. `detail_level` is the number of grouping columns."""
    dimensions = ["flow_day", "ip_proto", "service_port"]
    enriched = flows.withColumns(
        {"flow_day": flow_day(), "service_port": service_port()}
    )
    # Pre-aggregate per source to avoid expanding every flow into all four rollup levels.
    per_source = enriched.groupBy(*dimensions, "ip_src").agg(
        count("*").alias("records"), F.sum("bytes").alias("bytes")
    )
    return (
        per_source.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("detail_level"),
            F.sum("records").alias("record_count"),
            total("bytes").alias("total_bytes"),
            count_distinct("ip_src").alias("sources"),
        )
        .select("detail_level", *dimensions, "record_count", "total_bytes", "sources")
    )


def bandwidth_series(flows: DataFrame, interval: int = BANDWIDTH_INTERVAL) -> DataFrame:
    """Compute each exporter's bandwidth per time bucket, prorating each flow's bytes over its duration.

    Flows that end before they start or last more than a day indicate clock errors and are excluded.
    """
    nonempty_flows = flows.filter(col("peer_ip_src").isNotNull() & (col("bytes") > 0))
    parsed = with_valid_time(
        with_valid_time(nonempty_flows, "timestamp_start", "start_us"),
        "timestamp_end",
        "end_us",
    )
    start = col("start_us")
    end = col("end_us")
    bucket_start = col("slot_us")
    buckets = sequence(
        floor_to(start, interval), greatest(start, end - 1), lit(interval).cast("long")
    )
    overlap = least(end, bucket_start + interval) - greatest(start, bucket_start)
    overlap_ratio = when(end == start, 1.0).otherwise(overlap / (end - start))
    return (
        parsed.filter((end - start).between(0, MAX_FLOW_DURATION))
        .withColumn("slot_us", explode(buckets))
        .groupBy("peer_ip_src", "slot_us")
        .agg(
            count("*").alias("active_flows"),
            F.sum(col("bytes") * overlap_ratio).alias("slot_bytes"),
        )
        .select(
            "peer_ip_src",
            from_micros("slot_us").alias("slot_start"),
            "active_flows",
            "slot_bytes",
            (col("slot_bytes") * 8 / (interval / SECOND)).alias("bits_per_second"),
        )
    )


def protocol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow table's totals per protocol, for validating a load."""
    return totals_by_protocol(load(spark, data_dir, "flow_records"))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten senders by bytes."""
    return daily_top_senders(load(spark, data_dir, "flow_records"))


def service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up records, bytes and distinct sources from daily per-service totals to the grand total."""
    return rollup_by_service(load(spark, data_dir, "flow_records"))


def exporter_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bandwidth time series for each exporter at five-minute intervals."""
    return bandwidth_series(load(spark, data_dir, "flow_records"))
