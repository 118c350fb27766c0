"""Streaming traffic totals per minute and protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.numbers import floor_to, total
from netweir.functions.times import MINUTE, from_micros, with_valid_time
from netweir.operators.payload import decode_messages
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import VersionedTable
from netweir.streaming.runner import StreamRun, upsert_stream
from netweir.workspace import Workspace

_SCHEMA = "minute_start TIMESTAMP_NTZ, ip_proto STRING, record_count BIGINT, total_packets BIGINT, total_bytes BIGINT"


def totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _SCHEMA, key=["minute_start", "ip_proto"])


def start_minute_totals(
    messages: DataFrame, totals: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Aggregate records by end minute and protocol, regardless of how late they arrive.

    There is no watermark: one exporter with a fast clock would advance it and cause the other
    exporters' records to be dropped. The state is one small row per minute and protocol.
    """
    records = decode_messages(
        messages, fields=["ip_proto", "timestamp_end", "packets", "bytes"]
    )
    minute_totals = (
        with_valid_time(records, "timestamp_end", "end_us")
        .groupBy(
            from_micros(floor_to("end_us", MINUTE)).alias("minute_start"), "ip_proto"
        )
        .agg(
            count("*").alias("record_count"),
            total("packets").alias("total_packets"),
            total("bytes").alias("total_bytes"),
        )
    )
    return upsert_stream(minute_totals, totals, run)


def stream_minute_traffic(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Return the flow topic's record, packet and byte totals per minute and protocol."""
    workspace = Workspace(spark, "stream_minute_traffic")
    totals = totals_table(spark, workspace.path("totals"))
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_minute_totals(messages, totals, workspace.catch_up()).awaitTermination()
    return totals.read()
