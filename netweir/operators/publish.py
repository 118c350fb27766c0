"""Publish load test traffic to topics. Records are encoded once and the payloads are reused in every cycle."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from netweir.functions.draws import DEFAULT_SEED
from netweir.operators.address_plan import AddressPool
from netweir.operators.generate import (
    FINITE,
    generate_batches,
    filter_runs_by_kind,
    get_noop_runs,
)
from netweir.operators.payload import encode_records, first_null_field, value_hex
from netweir.plans.expand import repeat_rows
from netweir.plans.stored import MaterializedFrame
from netweir.schema import MESSAGE_KEY
from netweir.sources.datasets import load
from netweir.sources.message_log import MessageLog
from netweir.sources.topics import Publisher, SendRejectedError
from netweir.workspace import Workspace

log = logging.getLogger(__name__)

# Columns that identify the producer. A message log stores them alongside the envelope, as a broker logs its clients.
SENDER_COLUMNS = "run_id BIGINT, client_id STRING"


def build_encoded_batches(
    runs: DataFrame, blocks: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate, encode and materialize producer batches, keeping end times and byte counts for accounting."""
    keep = [
        "run_id",
        "client_id",
        "record_no",
        "topic",
        "cycles",
        "timestamp_end",
        "bytes",
    ]
    return MaterializedFrame(
        encode_records(generate_batches(runs, AddressPool(blocks), seed), keep)
    ).rows


def deliver(
    messages: DataFrame,
    publisher: Publisher,
    max_attempts: int = 4,
    backoff_seconds: float = 0.2,
) -> None:
    """Send messages, retrying only those from rejected clients with exponential backoff.

    Raises `SendRejectedError` with the affected client IDs if the final attempt is also rejected.
    """
    for attempt in range(max_attempts - 1):
        try:
            publisher.send(messages)
            return
        except SendRejectedError as error:
            log.warning("%s, and will be sent again", error)
            messages = messages.filter(col("client_id").isin(error.clients))
            time.sleep(backoff_seconds * 2**attempt)
    publisher.send(messages)


def publish_load(
    runs: DataFrame, blocks: DataFrame, publisher: Publisher, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish unkeyed messages for the finite load requests, and return the batches sent in each cycle."""
    batches = build_encoded_batches(filter_runs_by_kind(runs, FINITE), blocks, seed)
    deliver(
        batches.select("topic", "msg_value", "cycles", "run_id", "client_id"), publisher
    )
    return batches


def delivered_per_producer(batches: DataFrame, message_log: MessageLog) -> DataFrame:
    """Compare expected and delivered message counts for each producer in `batches`."""
    key_cols = ["run_id", "client_id", "topic"]
    value_counts = (
        message_log.read(batches.sparkSession, extra_columns=SENDER_COLUMNS)
        .groupBy(*key_cols, "msg_value")
        .count()
    )
    delivered = value_counts.groupBy(*key_cols).agg(
        F.sum("count").alias("messages_delivered"),
        count("*").alias("distinct_values"),
        F.sum(col("count") * length("msg_value")).alias("value_bytes"),
    )
    expected = batches.groupBy(*key_cols).agg(F.sum("cycles").alias("messages_due"))
    return expected.join(delivered, key_cols, "left").fillna(0)


def replay_records(
    records: DataFrame, publisher: Publisher, topic: str, cycles: int = 1
) -> int:
    """Publish stored records `cycles` times, and return the number of rows skipped due to null fields."""
    if cycles < 1:
        raise ValueError(
            f"a replay needs at least one cycle, not {cycles}; a soak test sends without end"
        )
    is_complete = first_null_field().isNull()
    encoded = encode_records(records.filter(is_complete))
    publisher.send(encoded.withColumns({"topic": lit(topic), "cycles": lit(cycles)}))
    return records.filter(~is_complete).count()


def publish_flow_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every finite load request and return the messages sent. No-op requests are written to a report."""
    workspace = Workspace(spark, "publish_flow_load")
    runs = load(spark, data_dir, "producer_runs")
    workspace.report("silent_runs", get_noop_runs(runs))
    publisher = MessageLog(workspace.path("topics")).publisher(spark)
    batches = publish_load(runs, load(spark, data_dir, "address_blocks"), publisher)
    sent = repeat_rows(batches, "cycles", "cycle").withColumn(
        "cycle_no", (col("cycle") + 1).cast("int")
    )
    return sent.select(
        "run_id",
        "client_id",
        "cycle_no",
        "record_no",
        "topic",
        value_hex().alias("value_hex"),
    )


def replay_table_to_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = "flows_replay",
    partitions: int = 9,
    cycles: int = 3,
) -> DataFrame:
    """Load a new topic with real traffic by replaying the flow table, and read the topic back."""
    workspace = Workspace(spark, "replay_table_to_topic")
    message_log = MessageLog(workspace.path("topics"), partitions)
    skipped_count = replay_records(
        load(spark, data_dir, "flow_records"),
        message_log.publisher(spark),
        topic,
        cycles,
    )
    workspace.report_figures("not_sent", {"rows_with_a_null_field": skipped_count})
    return message_log.read(spark, topic).select(
        *MESSAGE_KEY,
        value_hex("msg_key").alias("key_hex"),
        value_hex().alias("value_hex"),
    )
