"""Topic throughput, partition skew, offset gap and latency metrics, computed from messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    least,
    length,
    lit,
    max_by,
    min_by,
    try_subtract,
    when,
    zeroifnull,
)

from netweir.functions.numbers import floor_to, trunc_div, ceil_div, total
from netweir.functions.times import (
    MINUTE,
    SECOND,
    from_micros,
    to_micros,
    with_valid_time,
)
from netweir.operators.payload import decode_messages
from netweir.plans.percentiles import percentile, rank_distinct_values
from netweir.plans.running import chunk_by_number
from netweir.schema import PARTITION_KEY
from netweir.sources.datasets import FLOW_TOPIC, load
from netweir.sources.message_log import open_topic_archive
from netweir.sources.topics import MAX_BATCH_MESSAGES


def value_size() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return zeroifnull(length("msg_value")).cast("long")


def load_per_minute(messages: DataFrame) -> DataFrame:
    """Aggregate message and byte counts per topic and minute, including their per-second peaks."""
    per_second = messages.groupBy(
        "topic", floor_to(to_micros("msg_timestamp"), SECOND).alias("second")
    ).agg(
        count("*").alias("messages"),
        F.sum(value_size()).alias("bytes"),
        F.max(value_size()).alias("largest"),
    )
    return per_second.groupBy(
        "topic", from_micros(floor_to("second", MINUTE)).alias("minute_start")
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        F.max("largest").alias("largest_value"),
        F.max("messages").alias("peak_messages"),
        F.max("bytes").alias("peak_bytes"),
    )


def load_per_partition(messages: DataFrame) -> DataFrame:
    """Compute each partition's load, both absolute and relative to its topic."""
    partition_stats = messages.groupBy(*PARTITION_KEY).agg(
        count("*").alias("messages"),
        F.sum(value_size()).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    message_count = col("messages")
    topic_window = Window.partitionBy("topic")
    return partition_stats.withColumns(
        {
            "message_share": message_count / F.sum(message_count).over(topic_window),
            "load_ratio": message_count / avg(message_count).over(topic_window),
            "busiest": message_count == F.max(message_count).over(topic_window),
        }
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets, with the timestamps of the messages before and after each gap.

    Consecutive messages are compared within offset chunks, in parallel. Only the first and last
    message of each chunk are then compared across the whole partition.
    """
    chunked = messages.select(
        *PARTITION_KEY,
        chunk_by_number("msg_offset").alias("chunk"),
        "msg_offset",
        "msg_timestamp",
    )
    message_ranges = chunked.selectExpr(
        "*",
        "msg_offset AS low",
        "msg_timestamp AS low_time",
        "msg_offset AS high",
        "msg_timestamp AS high_time",
    )
    chunk_ranges = chunked.groupBy(*PARTITION_KEY, "chunk").agg(
        F.min("msg_offset").alias("low"),
        min_by("msg_timestamp", "msg_offset").alias("low_time"),
        F.max("msg_offset").alias("high"),
        max_by("msg_timestamp", "msg_offset").alias("high_time"),
    )

    def find_gaps(offset_ranges: DataFrame, *extra_keys: str) -> DataFrame:
        offset_window = Window.partitionBy(*PARTITION_KEY, *extra_keys).orderBy("low")
        first_missing = lag("high").over(offset_window) + 1
        return offset_ranges.select(
            *PARTITION_KEY,
            first_missing.alias("first_missing"),
            try_subtract("low", lit(1)).alias("last_missing"),
            (col("low") - first_missing).alias("missing_count"),
            lag("high_time").over(offset_window).alias("time_before"),
            col("low_time").alias("time_after"),
        ).filter("missing_count > 0")

    return find_gaps(message_ranges, "chunk").unionByName(find_gaps(chunk_ranges))


def backlog_at_mean_rate(
    messages: DataFrame, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Compute the backlog after each minute, given one batch per minute capped at the topic's mean rate.

    The backlog is the cumulative surplus of arrivals over capacity minus its running minimum,
    because unused capacity does not carry over. The windows contain one row per minute.
    """
    per_minute = messages.groupBy(
        "topic", floor_to(to_micros("msg_timestamp"), MINUTE).alias("minute")
    ).agg(count("*").alias("arrivals"))
    topic_window = Window.partitionBy("topic")
    running_window = topic_window.orderBy("minute")
    mean_load = ceil_div(
        F.sum("arrivals").over(topic_window), F.max("elapsed").over(topic_window)
    )
    surplus_before = col("surplus") - col("arrivals") + col("batch_limit")
    return (
        per_minute.withColumn(
            "elapsed",
            trunc_div(col("minute") - F.min("minute").over(topic_window), MINUTE) + 1,
        )
        .withColumn("batch_limit", least(mean_load, lit(max_messages)))
        .withColumn(
            "surplus",
            F.sum("arrivals").over(running_window)
            - col("batch_limit") * col("elapsed"),
        )
        .withColumn(
            "backlog",
            col("surplus")
            - F.min(least("surplus", surplus_before)).over(running_window),
        )
        .select(
            "topic",
            from_micros("minute").alias("minute_start"),
            "arrivals",
            "batch_limit",
            "backlog",
        )
    )


def delays_per_exporter(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from flow end to message timestamp, per exporter.

    A negative delay indicates clock skew.
    """
    records = decode_messages(
        messages, ["msg_timestamp"], ["peer_ip_src", "timestamp_end"]
    )
    delays = with_valid_time(records, "timestamp_end", "end_us").select(
        "peer_ip_src", (to_micros("msg_timestamp") - col("end_us")).alias("delay")
    )
    return (
        rank_distinct_values(delays, ["peer_ip_src"], "delay")
        .groupBy("peer_ip_src")
        .agg(
            F.sum("occurrences").alias("record_count"),
            *[
                percentile("delay", percent).alias(f"p{percent}_us")
                for percent in (50, 95, 99)
            ],
            F.max("delay").alias("max_us"),
            total(when(col("delay") < 0, col("occurrences"))).alias("negative_count"),
        )
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and peak throughput per topic and minute, for sizing brokers and consumers."""
    return load_per_minute(load(spark, data_dir, "topic_messages"))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew for each topic. The busiest partition limits consumer throughput."""
    return load_per_partition(load(spark, data_dir, "topic_messages"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset gaps, which indicate lost or deleted messages."""
    return find_offset_gaps(load(spark, data_dir, "topic_messages"))


def trigger_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog under a one-minute trigger whose batch limit only matches the average load."""
    return backlog_at_mean_rate(load(spark, data_dir, "topic_messages"))


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each exporter's flows take to reach the flow topic."""
    return delays_per_exporter(open_topic_archive(data_dir).read(spark, FLOW_TOPIC))
