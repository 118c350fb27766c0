"""Flood alerts for destinations contacted by many distinct sources within a sliding window."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.numbers import floor_to, total
from netweir.functions.times import MINUTE, from_micros, with_valid_time
from netweir.operators.payload import decode_messages
from netweir.plans.pruning import build_key_time_filter, bloom_filter_by_keys
from netweir.plans.stored import cached
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import VersionedTable
from netweir.streaming.runner import StreamRun, for_each_batch
from netweir.workspace import Workspace

WINDOW = 5 * MINUTE
MIN_FLOOD_SOURCES = 20

_CONTACTS_SCHEMA = (
    "ip_dst STRING, minute BIGINT, ip_src STRING, records BIGINT, packets BIGINT"
)
_ALERTS_SCHEMA = "ip_dst STRING, window_start TIMESTAMP_NTZ, sources BIGINT, record_count BIGINT, total_packets BIGINT"


def alert_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _ALERTS_SCHEMA, key=["ip_dst", "window_start"])


def _filter_flood_candidates(contacts: DataFrame, min_sources: int) -> DataFrame:
    """Prune contacts that can't contribute to an alert, before each is exploded into five sliding windows.

    A sliding window overlaps at most two adjacent tumbling windows of the same length, so one of
    those must contain at least half of its sources.
    """
    period = floor_to("minute", WINDOW)
    counts = contacts.groupBy("ip_dst", period.alias("period")).count()
    nearby_periods = explode(
        array(*[col("period") + shift for shift in (-WINDOW, 0, WINDOW)])
    ).alias("minute")
    candidate_keys = counts.filter(col("count") >= math.ceil(min_sources / 2)).select(
        "ip_dst", nearby_periods
    )
    return bloom_filter_by_keys(contacts, candidate_keys, ["ip_dst", period])


def _compute_alert_changes(contacts: DataFrame, min_sources: int) -> DataFrame:
    """Return the windows that have at least `min_sources` distinct sources and a contact flagged `is_new`."""
    window_start = explode(
        array(*[col("minute") - shift for shift in range(0, WINDOW, MINUTE)])
    )
    windows = (
        _filter_flood_candidates(contacts, min_sources)
        .withColumn("start_us", window_start)
        .groupBy("ip_dst", from_micros("start_us").alias("window_start"))
        .agg(
            count_distinct("ip_src").alias("sources"),
            F.sum("records").alias("record_count"),
            F.sum("packets").alias("total_packets"),
            bool_or("is_new").alias("changed"),
        )
    )
    return windows.filter(col("changed") & (col("sources") >= min_sources))


def start_flood_alerts(
    messages: DataFrame,
    alerts: VersionedTable,
    run: StreamRun,
    min_sources: int = MIN_FLOOD_SOURCES,
) -> StreamingQuery:
    """Upsert an alert for each five-minute window (one-minute slide) with at least `min_sources` sources.

    Contacts per destination, minute and source are stored with the checkpoint, so the distinct source count
    stays exact with late or duplicate records. Each batch recomputes only the windows it affects.
    """
    history = VersionedTable(
        messages.sparkSession,
        run.state_folder("contacts"),
        _CONTACTS_SCHEMA,
        cluster_by="minute",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if history.has_batch(batch_id):
            return
        contacts = batch_df.groupBy(
            "ip_dst", floor_to("end_us", MINUTE).alias("minute"), "ip_src"
        ).agg(
            count("*").alias("records"),
            total("packets").alias("packets"),
            lit(True).alias("is_new"),
        )
        with cached(contacts):
            previous_contacts = history.read(
                build_key_time_filter(contacts, ["ip_dst"], WINDOW, "minute")
            )
            alerts.apply(
                _compute_alert_changes(
                    contacts.unionByName(previous_contacts, True), min_sources
                ),
                batch_id,
            )
            history.apply(contacts, batch_id)

    records = decode_messages(
        messages, fields=["ip_src", "ip_dst", "timestamp_end", "packets"]
    )
    timestamped = with_valid_time(records, "timestamp_end", "end_us").drop(
        "timestamp_end"
    )
    return for_each_batch(timestamped, process_batch, run, [alerts.folder])


def stream_flood_alerts(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Stream the flow topic and return the windows in which at least 20 sources contacted one destination."""
    workspace = Workspace(spark, "stream_flood_alerts")
    alerts = alert_table(spark, workspace.path("alerts"))
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_flood_alerts(messages, alerts, workspace.catch_up()).awaitTermination()
    return alerts.read()
