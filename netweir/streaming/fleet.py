"""Concurrent multi-topic ingestion, with one stream and one table per topic."""

from __future__ import annotations

import hashlib
import logging
import re
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from netweir.functions.numbers import total
from netweir.functions.times import HOUR, floor_time, parse_time
from netweir.operators.payload import (
    decode_messages,
    is_decode_error,
    try_decode_messages,
)
from netweir.operators.publish import publish_load
from netweir.plans.stored import Lookup
from netweir.schema import MESSAGE_KEY, PARTITION_KEY, POSITION_COLUMNS
from netweir.sources.datasets import load
from netweir.sources.message_log import MessageLog, open_topic_archive
from netweir.sources.topics import EARLIEST, MAX_BATCH_MESSAGES
from netweir.streaming.ingest import Ingest
from netweir.workspace import Workspace

log = logging.getLogger(__name__)

_MAX_CONCURRENT_STREAMS = 8


@dataclass(frozen=True)
class MultiTopicIngestResult:
    """Summaries of all ingested tables, and the error for each topic stopped by a corrupt message."""

    landed: DataFrame
    stopped: dict[str, StreamingQueryException]


def table_name_for(topic: str) -> str:
    """Return a valid, deterministic table name that is unique to `topic`."""
    slug = re.sub("[^a-z0-9]+", "_", topic.lower())[:64]
    return f"{slug}_{hashlib.sha256(topic.encode()).hexdigest()[:12]}".lstrip("_")


def ingest_each_topic(
    spark: SparkSession,
    message_log: MessageLog,
    workspace: Workspace,
    summarise: Callable[[DataFrame], DataFrame],
    envelope_columns: Sequence[str] = (),
    max_messages: int = MAX_BATCH_MESSAGES,
    in_order: bool = False,
) -> MultiTopicIngestResult:
    """Ingest the backlog of every topic in a log. A corrupt message stops only its topic; other errors are raised.

    Each stream lists and reads only its own topic's files. `summarise` receives a few tables at a time,
    with a `topic` column, so query plans don't grow with the number of topics.
    """
    summary_table = workspace.table("summaries")
    errors_by_topic = {}
    summary_table.ensure(
        spark,
        summarise(
            decode_messages(message_log.read(spark), ["topic", *envelope_columns])
        ).schema,
    )

    def ingest_topic(topic: str, topic_log: MessageLog) -> DataFrame:
        table = workspace.table(table_name_for(topic))
        run = workspace.catch_up(table_name_for(topic))
        backlog = topic_log.as_backlog(spark, topic, max_messages, in_order)
        # A stream captures the session config at startup, so only one may start at a time.
        with startup_lock:
            query = Ingest(
                backlog, topic, table, run, EARLIEST, max_messages, envelope_columns
            ).launch(spark)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if not is_decode_error(error):
                raise
            log.error("the ingest of %s stopped at a damaged message", topic)
            errors_by_topic[topic] = error
        return table.read(spark).withColumn("topic", lit(topic))

    startup_lock = threading.Lock()
    with ThreadPoolExecutor(_MAX_CONCURRENT_STREAMS) as pool:
        for topic_group in batched(
            message_log.split_by_topic(spark).items(), _MAX_CONCURRENT_STREAMS
        ):
            summary_table.append(
                summarise(
                    reduce(
                        DataFrame.unionByName,
                        pool.map(ingest_topic, *zip(*topic_group)),
                    )
                )
            )
    return MultiTopicIngestResult(summary_table.read(spark), errors_by_topic)


def build_corruption_report(messages: DataFrame) -> DataFrame:
    """Return each partition's `first_damaged_offset`, if any, and the valid message count before it (`sound_messages`)."""
    corrupt_df = try_decode_messages(messages, MESSAGE_KEY, fields=[]).filter(
        col("damage").isNotNull()
    )
    first_corrupt_offsets = Lookup(
        corrupt_df.groupBy(*PARTITION_KEY).agg(
            F.min("msg_offset").alias("first_damaged_offset")
        )
    )
    is_before_corruption = coalesce(
        col("msg_offset") < col("first_damaged_offset"), lit(True)
    )
    return (
        first_corrupt_offsets.join(messages, PARTITION_KEY, "left")
        .groupBy(*PARTITION_KEY, "first_damaged_offset")
        .agg(count_if(is_before_corruption).alias("sound_messages"))
    )


def ingest_stop_on_damage(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Ingest each edge topic up to its end or first corrupt message, and report progress per partition."""
    edge_log = open_topic_archive(data_dir, "edge_messages")
    workspace = Workspace(spark, "ingest_stop_on_damage")
    result = ingest_each_topic(
        spark,
        edge_log,
        workspace,
        lambda df: df.groupBy(*PARTITION_KEY).count(),
        POSITION_COLUMNS,
        max_messages,
        in_order=True,
    )
    return (
        build_corruption_report(edge_log.read(spark))
        .join(result.landed, list(PARTITION_KEY), "left")
        .select(
            *PARTITION_KEY,
            col("topic").isin(list(result.stopped)).alias("stopped"),
            "first_damaged_offset",
            "sound_messages",
            coalesce("count", lit(0)).alias("rows_landed"),
        )
    )


def load_test_round_trip(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Publish every finite load request, ingest each topic, and reconcile sent and ingested totals by hour."""
    workspace = Workspace(spark, "load_test_round_trip")
    message_log = MessageLog(workspace.path("topics"))
    runs_df = load(spark, data_dir, "producer_runs")
    blocks_df = load(spark, data_dir, "address_blocks")
    batches_df = publish_load(runs_df, blocks_df, message_log.publisher(spark))
    end_hour = floor_time(parse_time("timestamp_end"), HOUR).alias("end_hour")

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("topic", end_hour).agg(
            count("*").alias("rows_landed"), F.sum("bytes").alias("bytes_landed")
        )

    result = ingest_each_topic(
        spark, message_log, workspace, aggregate_by_hour, max_messages=max_messages
    )
    for error in result.stopped.values():
        raise error
    sent_df = batches_df.select(
        "topic",
        end_hour,
        expr("cycles AS messages_sent"),
        expr("bytes * cycles AS bytes_sent"),
    )
    aggregations = [
        total(name).alias(name)
        for name in ("messages_sent", "rows_landed", "bytes_sent", "bytes_landed")
    ]
    return (
        sent_df.unionByName(result.landed, allowMissingColumns=True)
        .groupBy("topic", "end_hour")
        .agg(*aggregations)
    )
