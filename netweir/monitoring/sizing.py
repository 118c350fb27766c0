"""Metrics for tuning the pipeline: payload size, compression, trigger interval and executor idle timeout."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract,
    struct,
)

from netweir.functions.avro import varint_size, encode_zigzag
from netweir.functions.numbers import floor_to, trunc_div, ceil_div, total
from netweir.functions.times import DAY, SECOND, to_micros, with_time_partitions
from netweir.monitoring.consumers import committed
from netweir.operators.payload import decode_messages
from netweir.plans.running import (
    max_before,
    chunk_by_number,
    sum_before,
    with_range_chunks,
    with_running_aggregates,
)
from netweir.plans.stored import Lookup, MaterializedFrame, create_scratch_folder
from netweir.schema import (
    FLOW_FIELDS,
    FLOW_SCHEMA,
    MESSAGE_KEY,
    PARTITION_KEY,
    POSITION_COLUMNS,
    wire_layout,
)
from netweir.sources.datasets import load
from netweir.sources.kafka import PRODUCER_SETTINGS, MESSAGES_PER_TASK
from netweir.sources.log_publisher import topic_folder_column
from netweir.sources.topics import MAX_BATCH_MESSAGES

# Kafka producer compression codecs, mapped to their names in Spark's Parquet writer.
CODECS = {"snappy": "snappy", "lz4": "lz4_raw", "zstd": "zstd", "gzip": "gzip"}
SENDER_BATCH_BYTES = int(PRODUCER_SETTINGS["kafka.batch.size"])

TRIGGER_SECONDS = (10, 60, 300, 900, 3600)

# Spark's default executor idle timeout under dynamic allocation.
DEFAULT_IDLE_SECONDS = 60


def bytes_per_field(messages: DataFrame) -> DataFrame:
    """Compute the Avro-encoded size per topic and field: total bytes, maximum bytes and share of the payload."""

    def encoded_size(name: str, avro_type: str) -> Column:
        if avro_type == "long":
            return varint_size(encode_zigzag(name))
        return varint_size(octet_length(name) * 2) + octet_length(name)

    def field_stats(name: str) -> Column:
        return struct(
            lit(name).alias("field"),
            F.sum(name).alias("wire_bytes"),
            F.max(name).alias("largest_bytes"),
        )

    records = decode_messages(messages.filter(col("msg_value").isNotNull()), ["topic"])
    sizes = records.withColumns(
        {
            name: encoded_size(name, avro_type).cast("long")
            for name, avro_type in wire_layout(FLOW_SCHEMA)
        }
    )
    return (
        sizes.groupBy("topic")
        .agg(
            count("*").alias("messages"),
            array(*map(field_stats, FLOW_FIELDS)).alias("fields"),
        )
        .selectExpr(
            "*",
            "aggregate(fields.wire_bytes, 0L, (sum, more) -> sum + more) AS payload",
            "inline(fields)",
        )
        .selectExpr(
            "topic",
            "field",
            "messages",
            "wire_bytes",
            "largest_bytes",
            "wire_bytes / payload AS byte_share",
        )
    )


def compression_per_codec(
    messages: DataFrame, batch_bytes: int = SENDER_BATCH_BYTES
) -> DataFrame:
    """Estimate the size of message values per topic and codec when compressed in batches of `batch_bytes`.

    Spark's Parquet writer simulates this without a shuffle: a page of plain-encoded, length-prefixed values
    compresses like a producer batch. Sizes come from listing the output files.
    """
    parquet_options = {
        "parquet.page.size": batch_bytes,
        "parquet.enable.dictionary": False,
        "parquet.column.statistics.enabled": False,
        "parquet.size.statistics.enabled": False,
    }
    non_null_messages = messages.filter(col("msg_value").isNotNull()).withColumn(
        "folder", topic_folder_column()
    )
    sorted_values = non_null_messages.sortWithinPartitions(
        "folder", *POSITION_COLUMNS
    ).select("folder", "msg_value")
    raw_sizes = non_null_messages.groupBy("topic", "folder").agg(
        F.sum(length("msg_value")).alias("value_bytes")
    )
    with create_scratch_folder(messages.sparkSession) as folder:
        for codec, parquet_codec in CODECS.items():
            sorted_values.write.options(
                **parquet_options, compression=parquet_codec
            ).partitionBy("folder").parquet(f"{folder}/codec={codec}")
        files = messages.sparkSession.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        )
        partition_cols = [
            regexp_extract("path", f"/{name}=([^/]+)/", 1).alias(name)
            for name in ("codec", "folder")
        ]
        compressed_sizes = files.groupBy(*partition_cols).agg(
            F.sum("length").alias("wire_bytes")
        )
        batch_count = ceil_div("value_bytes", batch_bytes)
        ratio = col("value_bytes") / col("wire_bytes")
        output_cols = [
            "topic",
            "codec",
            batch_count.alias("batches"),
            "value_bytes",
            "wire_bytes",
            ratio.alias("ratio"),
        ]
        return MaterializedFrame(
            raw_sizes.join(compressed_sizes, "folder").select(output_cols)
        ).rows


def estimate_files_per_interval(
    messages: DataFrame,
    intervals: Sequence[int] = TRIGGER_SECONDS,
    max_messages: int = MAX_BATCH_MESSAGES,
    task_messages: int = MESSAGES_PER_TASK,
) -> DataFrame:
    """Estimate the batch count, and the file count under each table layout, per topic and trigger interval.

    Each trigger consumes up to `max_messages` of the oldest pending messages. A batch runs one task per
    `task_messages` in a topic partition, and each task writes one file per table partition it touches.
    """
    records = decode_messages(
        messages, [*MESSAGE_KEY, "msg_timestamp"], ["timestamp_end"]
    )
    order_cols = ["msg_timestamp", *POSITION_COLUMNS]
    row_index = sum_before(lit(1))
    dated_records = MaterializedFrame(
        with_time_partitions(records, ["flow_day", "flow_hour"]).drop("timestamp_end")
    ).rows
    topic_indexed = with_running_aggregates(
        with_range_chunks(dated_records, ["topic", *order_cols]),
        ["topic"],
        order_cols,
        "chunk",
        place=row_index,
    )
    slot = floor_to(to_micros("msg_timestamp"), math.gcd(*intervals) * SECOND)
    indexed = MaterializedFrame(
        with_running_aggregates(
            topic_indexed, PARTITION_KEY, order_cols, "chunk", own_place=row_index
        ).withColumn("slot", slot)
    ).rows

    # `unused` is the capacity that earlier triggers left unfilled. Adding a message's index in the topic determines its batch.
    slots = indexed.groupBy("topic", "slot").agg(F.min("place").alias("ahead"))
    slots = slots.withColumn("interval_seconds", explode(lit(list(intervals))))
    trigger_index = trunc_div(
        floor_to(
            "slot", interval_micros := col("interval_seconds").cast("long") * SECOND
        ),
        interval_micros,
    )
    spare_capacity = trigger_index * max_messages - col("ahead")
    stream_key = ["topic", "interval_seconds"]
    slots = with_running_aggregates(
        slots,
        stream_key,
        ["slot"],
        floor_to("slot", DAY),
        unused=max_before(spare_capacity),
    )
    slots = Lookup(
        slots.select(
            *stream_key, "slot", greatest("unused", spare_capacity).alias("unused")
        )
    )
    batch = floor_to(col("unused") + col("place"), max_messages)
    batched = slots.join_spread(indexed, ["topic", "slot"]).withColumn("batch", batch)

    group_cols = [*stream_key, "batch", "msg_partition"]
    start_indexes = Lookup(
        batched.groupBy(group_cols).agg(F.min("own_place").alias("first"))
    )
    task = struct(
        "msg_partition", trunc_div(col("own_place") - col("first"), task_messages)
    )
    stats = start_indexes.join_spread(batched, group_cols).withColumn("task", task)

    # Roll up one column at a time, counting the previous level's groups and summing its metrics.
    group_cols = [*stream_key, "batch", "task", "flow_day", "flow_hour"]
    rollup_aggs = [F.sum("messages").alias("messages")]
    stats = stats.groupBy(*group_cols).agg(count("*").alias("messages"))
    for name in ("hourly_files", "daily_files", "unpartitioned_files", "batches"):
        group_cols.pop()
        stats = stats.groupBy(*group_cols).agg(count("*").alias(name), *rollup_aggs)
        rollup_aggs.insert(0, F.sum(name).alias(name))
    return stats


def idle_time_per_stream(
    history: DataFrame, idle_seconds: int = DEFAULT_IDLE_SECONDS
) -> DataFrame:
    """Compute each stream's busy and idle time from committed batches, and count gaps longer than `idle_seconds`."""
    batches = (
        committed(history)
        .groupBy("stream_name", "batch_id")
        .agg(
            to_micros(F.min("planned_at")).alias("began"),
            to_micros(F.max("committed_at")).alias("ended"),
        )
    )
    with_previous_end = with_running_aggregates(
        batches,
        ["stream_name"],
        ["batch_id"],
        chunk_by_number("batch_id"),
        free=max_before("ended"),
    )
    idle_gap = greatest(col("began") - col("free"), lit(0))
    return with_previous_end.groupBy("stream_name").agg(
        count("*").alias("batches"),
        (total(greatest(col("ended") - col("began"), lit(0))) / SECOND).alias(
            "busy_seconds"
        ),
        (total(idle_gap) / SECOND).alias("idle_seconds"),
        (F.max(idle_gap) / SECOND).alias("longest_pause_seconds"),
        count_if(idle_gap > idle_seconds * SECOND).alias("executor_releases"),
    )


def payload_field_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each topic's payload size by field, since payload size is the brokers' bottleneck."""
    return bytes_per_field(load(spark, data_dir, "topic_messages"))


def wire_compression_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the compression ratio of producer batches for each topic and codec."""
    return compression_per_codec(load(spark, data_dir, "topic_messages"))


def trigger_interval_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's commit and file counts for trigger intervals from ten seconds to one hour."""
    return estimate_files_per_interval(load(spark, data_dir, "topic_messages"))


def executor_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each consumer was idle long enough for dynamic allocation to release its executors."""
    return idle_time_per_stream(load(spark, data_dir, "stream_offsets"))
