"""Consumer lag, throughput and delivery audits, computed from checkpoint history.

The history has one row per stream, batch and partition, with a half-open offset range [start, end).
Offsets have gaps, so all metrics count actual messages rather than offset differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, expr, lit, max_by, when

from netweir.functions.numbers import MIN_LONG
from netweir.functions.times import SECOND, to_micros
from netweir.monitoring.topics import value_size
from netweir.plans.ranges import with_suffix_totals
from netweir.plans.running import (
    min_before,
    chunk_by_number,
    sum_before,
    with_running_aggregates,
)
from netweir.schema import PARTITION_KEY, CONSUMER_KEY
from netweir.sources.datasets import load


def committed(history: DataFrame) -> DataFrame:
    return history.filter(col("committed_at").isNotNull())


def get_committed_offsets(history: DataFrame) -> DataFrame:
    """Return `next_offset` per stream and partition: the last committed end offset, where the stream would resume."""
    return (
        committed(history)
        .groupBy(*CONSUMER_KEY)
        .agg(max_by("end_offset", "batch_id").alias("next_offset"))
    )


def _rename_offset_to_position(messages: DataFrame) -> DataFrame:
    return messages.withColumnRenamed("msg_offset", "position")


def lag_per_partition(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each stream's lag on every partition of its topics, including partitions it has never read."""
    partitions = messages.select(*PARTITION_KEY).distinct()
    consumer_partitions = (
        history.select("stream_name", "topic").distinct().join(partitions, "topic")
    )
    resume_offsets = consumer_partitions.join(
        get_committed_offsets(history), list(CONSUMER_KEY), "left"
    ).select(
        *CONSUMER_KEY,
        col("next_offset").alias("saved_offset"),
        coalesce("next_offset", lit(MIN_LONG)).alias("position"),
    )
    return with_suffix_totals(
        _rename_offset_to_position(messages),
        resume_offsets,
        PARTITION_KEY,
        pending_messages=sum_before(lit(1)),
        pending_bytes=sum_before(value_size()),
        oldest_pending=min_before("msg_timestamp"),
    ).drop("position")


def throughput_per_batch(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each batch's message and byte counts, and its throughput if it was fully committed."""
    unpivot_offsets = expr(
        "stack(2, start_offset, 1, greatest(start_offset, end_offset), -1) AS (position, sign)"
    )
    boundaries = history.select(
        *CONSUMER_KEY, "batch_id", "planned_at", "committed_at", unpivot_offsets
    )
    suffix_totals = with_suffix_totals(
        _rename_offset_to_position(messages),
        boundaries,
        PARTITION_KEY,
        messages=sum_before(lit(1)),
        bytes=sum_before(value_size()),
    )
    range_totals = suffix_totals.groupBy(
        *CONSUMER_KEY, "batch_id", "planned_at", "committed_at"
    ).agg(expr("sum(sign * messages) AS messages"), expr("sum(sign * bytes) AS bytes"))
    duration_seconds = (
        to_micros(F.max("committed_at")) - to_micros(F.min("planned_at"))
    ) / SECOND
    batches = range_totals.groupBy("stream_name", "batch_id").agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        F.max("messages").alias("largest_range"),
        when(every(col("committed_at").isNotNull()), duration_seconds).alias(
            "duration_seconds"
        ),
    )
    return batches.selectExpr(
        "*",
        "IF(duration_seconds > 0, messages / duration_seconds, NULL) AS records_per_second",
    )


def audit_read_coverage(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Count each partition's messages by how many of a stream's committed ranges cover them.

    Uses a sweep line over the offsets, since coverage depth changes only at range boundaries. The
    number of messages at or after a boundary is added to a category (read once, read again) when the
    depth enters that category, and subtracted when it leaves.
    """
    unpivot_offsets = expr(
        f"stack(3, start_offset, 1, end_offset, -1, {MIN_LONG}L, 0) AS (position, side)"
    )
    boundaries = (
        committed(history)
        .select(
            *CONSUMER_KEY,
            (col("start_offset") < col("end_offset")).alias("covers"),
            unpivot_offsets,
        )
        .groupBy(*CONSUMER_KEY, "position")
        .agg(
            expr("sum(IF(covers, side, 0)) AS step"),
            expr("bool_or(side = 1) AS is_start"),
            expr("bool_or(side = -1) AS is_end"),
        )
    )
    coverage = with_running_aggregates(
        boundaries,
        CONSUMER_KEY,
        ["position"],
        chunk_by_number("position"),
        depth=sum_before("step"),
    )
    suffix_totals = with_suffix_totals(
        _rename_offset_to_position(messages),
        coverage,
        PARTITION_KEY,
        onwards=sum_before(lit(1)),
    )

    def count_covered(depth_condition: str) -> Column:
        return expr(
            f"sum(onwards * (INT(depth + step {depth_condition}) - INT(depth {depth_condition})))"
        )

    counts = suffix_totals.groupBy(*CONSUMER_KEY).agg(
        count_covered("= 1").alias("read_once"),
        count_covered("> 1").alias("read_again"),
        expr("max(onwards) AS messages"),
        expr("max(onwards) FILTER (WHERE is_start) AS from_first_start"),
        expr("min(onwards) FILTER (WHERE is_end) AS from_last_end"),
    )
    return counts.selectExpr(
        *CONSUMER_KEY,
        "read_once",
        "read_again",
        "messages - from_first_start AS before_start",
        "least(from_first_start, from_last_end) AS pending",
        "from_first_start - read_once - read_again - pending AS skipped",
        "read_again = 0 AND skipped = 0 AS exactly_once",
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag in messages, bytes and time."""
    return lag_per_partition(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "stream_offsets")
    )


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's batch sizes and throughput in records per second."""
    return throughput_per_batch(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "stream_offsets")
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each consumer read every message exactly once."""
    return audit_read_coverage(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "stream_offsets")
    )
