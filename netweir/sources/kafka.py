"""Kafka source and sink. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from netweir.functions.times import to_utc_ntz
from netweir.plans.expand import repeat_rows
from netweir.sources.topics import (
    EARLIEST,
    MAX_BATCH_MESSAGES,
    SendRejectedError,
    StartingOffsets,
    validate_starting_offsets,
)

# Producer settings tuned for throughput: 256 KiB batches, 10 ms linger, leader-only acks, snappy.
PRODUCER_SETTINGS = {
    "kafka.batch.size": "262144",
    "kafka.linger.ms": "10",
    "kafka.acks": "1",
    "kafka.compression.type": "snappy",
}

# Partitions with more messages than this per batch are split across tasks to avoid stragglers.
MESSAGES_PER_TASK = 250_000
_EARLIEST_OFFSET = -2
_MAX_CONCURRENT_CLIENTS = 32


@dataclass(frozen=True)
class KafkaCluster:
    """A Kafka cluster with `brokers` as its bootstrap servers.

    options: passed to the connector unchanged, such as `kafka.security.protocol` for authentication
        or `minPartitions` to run more tasks than the topic has partitions.
    partitions: the topic's partition count. Required only when starting from explicit offsets,
        because the connector expects an offset for every partition.
    """

    brokers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 0
    limit_is_exact: ClassVar[bool] = True

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = None,
        start: StartingOffsets = EARLIEST,
        max_messages: int = MAX_BATCH_MESSAGES,
        checkpoint: str | None = None,
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(topic, start, max_messages)
        )
        return from_kafka_rows(reader.load())

    def publisher(self, spark: SparkSession) -> KafkaCluster:
        return self

    def send(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish with at-least-once delivery. The Kafka sink doesn't deduplicate and sets its own timestamps.

        The client ID is a producer setting, so each client gets a separate job, and jobs run concurrently.
        """
        if "client_id" not in messages.columns:
            self._write(messages)
            return
        clients = sorted(
            client for (client,) in messages.select("client_id").distinct().collect()
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_CLIENTS) as pool:
            messages_by_client = {
                client: messages.filter(col("client_id") == client)
                for client in clients
            }
            futures = {
                client: pool.submit(self._write, messages_by_client[client], client)
                for client in clients
            }
        if failed_clients := [
            client for client, future in futures.items() if future.exception()
        ]:
            raise SendRejectedError(failed_clients) from futures[
                failed_clients[0]
            ].exception()

    def repeating(self, messages: DataFrame) -> Callable[[], None]:
        return partial(self.send, messages)

    def _write(self, messages: DataFrame, client_id: str | None = None) -> None:
        to_kafka_rows(messages).write.format("kafka").options(
            **self.writer_options(client_id)
        ).save()

    def reader_options(
        self, topic: str | None, start: StartingOffsets, max_messages: int
    ) -> dict[str, str]:
        validate_starting_offsets(start)
        return {
            "kafka.bootstrap.servers": self.brokers,
            **({"subscribePattern": ".*"} if topic is None else {"subscribe": topic}),
            "startingOffsets": (
                start if isinstance(start, str) else self._offsets_json(topic, start)
            ),
            "maxOffsetsPerTrigger": str(max_messages),
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
            **self.options,
        }

    def writer_options(self, client_id: str | None = None) -> dict[str, str]:
        client_options = {"kafka.client.id": client_id} if client_id else {}
        return {
            "kafka.bootstrap.servers": self.brokers,
            **PRODUCER_SETTINGS,
            **self.options,
            **client_options,
        }

    def _offsets_json(self, topic: str | None, offsets: DataFrame) -> str:
        if topic is None or self.partitions < 1:
            raise ValueError(
                "starting at given offsets needs one topic and its number of partitions"
            )
        topic_offsets = offsets.filter(
            (col("topic") == topic)
            & col("msg_partition").between(0, self.partitions - 1)
        )
        next_offsets = dict(
            topic_offsets.select("msg_partition", "next_offset").collect()
        )
        return json.dumps(
            {
                topic: {
                    partition: next_offsets.get(partition, _EARLIEST_OFFSET)
                    for partition in range(self.partitions)
                }
            }
        )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message envelope schema, with timestamps in UTC."""
    return df.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        to_utc_ntz("timestamp").alias("msg_timestamp"),
        col("timestampType").alias("timestamp_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    if "cycles" in messages.columns:
        messages = repeat_rows(messages, "cycles", "cycle")
    key_cols = [col("msg_key").alias("key")] if "msg_key" in messages.columns else []
    return messages.select("topic", *key_cols, col("msg_value").alias("value"))
