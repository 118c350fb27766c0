"""Streams that publish to a topic: topic replication and continuous load generation."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from netweir.operators.generate import ENDLESS, filter_runs_by_kind
from netweir.operators.payload import value_hex
from netweir.operators.publish import SENDER_COLUMNS, build_encoded_batches
from netweir.schema import POSITION_COLUMNS
from netweir.sources.datasets import FLOW_TOPIC, load
from netweir.sources.message_log import (
    MessageLog,
    stream_flow_topic,
    open_topic_archive,
)
from netweir.sources.topics import MAX_BATCH_MESSAGES, Publisher, TopicStore
from netweir.streaming.runner import StreamRun, batch_label, for_each_batch
from netweir.workspace import Workspace

# The source partition and offset of a copied message. A message log stores these columns alongside the envelope.
ORIGIN_COLUMNS = "source_partition INT, source_offset BIGINT"


def start_topic_copy(
    messages: DataFrame, target: TopicStore, topic: str, run: StreamRun
) -> StreamingQuery:
    """Publish each message to `topic` without decoding it, in offset order within each source partition."""
    publisher = target.publisher(messages.sparkSession)
    outgoing = messages.withColumn("topic", lit(topic)).withColumnsRenamed(
        {"msg_partition": "source_partition", "msg_offset": "source_offset"}
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publisher.send(
            batch_df.orderBy("source_partition", "source_offset"), batch_label(batch_id)
        )

    return for_each_batch(
        outgoing,
        publish_batch,
        run,
        [target.path] if isinstance(target, MessageLog) else [],
    )


class SoakTest:
    """A stream that publishes the same messages in every batch until it is stopped."""

    def __init__(
        self,
        messages: DataFrame,
        publisher: Publisher,
        checkpoint: str,
        interval_seconds: float = 0,
    ):
        self.cycles_sent = 0
        self._last_cycle: int | None = None
        self._idle = threading.Event()
        send = publisher.repeating(messages)

        def send_cycle(batch_df: DataFrame, batch_id: int) -> None:
            if self._last_cycle is None or self.cycles_sent < self._last_cycle:
                send()
                self.cycles_sent += 1
            else:
                self._idle.set()

        rate_stream = (
            messages.sparkSession.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        self.query = for_each_batch(
            rate_stream,
            send_cycle,
            StreamRun(checkpoint, False, interval_seconds),
            sinks=[],
        )

    def stop(self, after_cycles: int = 0) -> None:
        """Stop gracefully between cycles, once at least `after_cycles` cycles have been sent."""
        self._last_cycle = after_cycles
        try:
            while self.query.isActive and not self._idle.wait(0.1):
                pass
        finally:
            self.query.stop()
        if not self._idle.is_set() and (error := self.query.exception()):
            raise error


def sent_per_producer(messages: DataFrame) -> DataFrame:
    """Count the distinct values, complete cycles and total messages published per producer and topic."""
    producer_key = ["run_id", "client_id", "topic"]
    value_counts = messages.groupBy(*producer_key, "msg_value").count()
    return value_counts.groupBy(*producer_key).agg(
        count("*").alias("distinct_values"),
        F.min("count").alias("cycles_sent"),
        F.sum("count").alias("messages_sent"),
    )


def repartition_topic(
    spark: SparkSession,
    data_dir: str,
    scale_factor: int = 2,
    max_messages: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Rebalance the flow topic over `scale_factor` times as many partitions and return the offset mapping."""
    workspace = Workspace(spark, "repartition_topic")
    num_partitions = (
        open_topic_archive(data_dir)
        .read(spark, FLOW_TOPIC)
        .select("msg_partition")
        .distinct()
        .count()
    )
    target = MessageLog(
        workspace.path("topics"), partitions=max(scale_factor * num_partitions, 1)
    )
    messages = stream_flow_topic(spark, data_dir, max_messages, in_order=True)
    start_topic_copy(
        messages, target, FLOW_TOPIC, workspace.catch_up()
    ).awaitTermination()
    return target.read(spark, FLOW_TOPIC, ORIGIN_COLUMNS).select(
        "source_partition",
        "source_offset",
        *POSITION_COLUMNS,
        "msg_timestamp",
        value_hex().alias("value_hex"),
    )


def replay_endless_stream(
    spark: SparkSession, data_dir: str, min_cycles: int = 3
) -> DataFrame:
    """Replay the `ENDLESS` runs as a soak test for at least `min_cycles` cycles and return per-producer counts."""
    workspace = Workspace(spark, "replay_endless_stream")
    message_log = MessageLog(workspace.path("topics"))
    runs = filter_runs_by_kind(load(spark, data_dir, "producer_runs"), ENDLESS)
    batches = build_encoded_batches(runs, load(spark, data_dir, "address_blocks"))
    messages = batches.select("topic", "msg_value", "run_id", "client_id")
    SoakTest(messages, message_log.publisher(spark), workspace.path("checkpoint")).stop(
        after_cycles=min_cycles
    )
    return sent_per_producer(message_log.read(spark, extra_columns=SENDER_COLUMNS))
