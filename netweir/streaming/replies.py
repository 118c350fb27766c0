"""Match request flows with their replies, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.numbers import floor_to
from netweir.functions.times import SECOND, with_valid_time
from netweir.operators.payload import decode_messages
from netweir.plans.pruning import build_key_time_filter
from netweir.plans.running import chunk_by_number
from netweir.plans.stored import cached
from netweir.schema import POSITION_COLUMNS
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import VersionedTable
from netweir.streaming.runner import StreamRun, for_each_batch
from netweir.workspace import Workspace

REPLY_TIMEOUT = 30 * SECOND

_CONNECTION_KEY = ["ip_proto", "client", "client_port", "server", "server_port"]
_CONNECTION_EVENTS_SCHEMA = """
    msg_partition INT, msg_offset BIGINT, ip_proto STRING, client STRING, client_port BIGINT, server STRING,
    server_port BIGINT, at BIGINT, is_request BOOLEAN"""
_REQUESTS_SCHEMA = """
    msg_partition INT, msg_offset BIGINT, ip_src STRING, ip_dst STRING, port_dst BIGINT, replies BIGINT,
    first_reply_us BIGINT"""


def request_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _REQUESTS_SCHEMA, key=POSITION_COLUMNS)


def _to_connection_events(messages: DataFrame) -> DataFrame:
    """Key flows by connection. The server has the lower port; flows to it are requests, flows from it replies."""
    fields = ["ip_src", "ip_dst", "port_src", "port_dst", "ip_proto", "timestamp_start"]
    records = decode_messages(messages, POSITION_COLUMNS, fields).filter(
        col("port_src") != col("port_dst")
    )
    return with_valid_time(records, "timestamp_start", "at").selectExpr(
        *POSITION_COLUMNS,
        "ip_proto",
        "IF(port_dst < port_src, ip_src, ip_dst) AS client",
        "greatest(port_src, port_dst) AS client_port",
        "IF(port_dst < port_src, ip_dst, ip_src) AS server",
        "least(port_src, port_dst) AS server_port",
        "at",
        "port_dst < port_src AS is_request",
    )


def _compute_request_changes(events: DataFrame, timeout: int) -> DataFrame:
    """Return the requests that are new or have a new reply (`is_new`), with their total reply counts.

    Avoids joining requests to replies. Events are aggregated per timestamp, and running counts per
    connection, in time buckets of one timeout, give the number of replies within the timeout of each
    request. The grouping key includes the offset chunk, which also bounds the rows per task in the final join.
    """
    events = events.withColumn("chunk", chunk_by_number("msg_offset"))
    event_key = [*_CONNECTION_KEY, "at", "is_request", "msg_partition", "chunk"]
    event_counts = events.groupBy(*event_key).agg(
        count("*").alias("copies"), bool_or("is_new").alias("is_new")
    )

    bucket = floor_to("at", timeout)
    buckets = when(col("is_request"), array(bucket)).otherwise(
        array(bucket, bucket - timeout)
    )
    desc_window = Window.partitionBy(*_CONNECTION_KEY, "slot").orderBy(desc("at"))
    at_or_after_event = desc_window.rangeBetween(Window.unboundedPreceding, 0)
    after_timeout = desc_window.rangeBetween(Window.unboundedPreceding, -timeout - 1)

    def when_reply(value: Column) -> Column:
        return when(~col("is_request"), value)

    def time_to_next_reply(event_time: Column) -> Column:
        return F.min(when_reply(event_time)).over(at_or_after_event) - col("at")

    reply_count = F.sum(when_reply(col("copies")))
    reply_stats = event_counts.withColumn("slot", explode(buckets)).withColumns(
        {
            "replies": zeroifnull(reply_count.over(at_or_after_event))
            - zeroifnull(reply_count.over(after_timeout)),
            "wait": time_to_next_reply(col("at")),
            "wait_for_new": time_to_next_reply(when(col("is_new"), col("at"))),
        }
    )
    changed_requests = reply_stats.filter(
        col("is_request") & (col("is_new") | (col("wait_for_new") <= timeout))
    )
    return events.join(changed_requests.hint("merge"), event_key).select(
        *POSITION_COLUMNS,
        col("client").alias("ip_src"),
        col("server").alias("ip_dst"),
        col("server_port").alias("port_dst"),
        "replies",
        when(col("replies") > 0, col("wait")).alias("first_reply_us"),
    )


def start_reply_matching(
    messages: DataFrame,
    requests: VersionedTable,
    run: StreamRun,
    timeout: int = REPLY_TIMEOUT,
) -> StreamingQuery:
    """Maintain one row per request with the count of replies starting within `timeout` and the first reply's latency.

    Each request is written immediately, even if unanswered, and updated when a reply arrives.
    """
    history = VersionedTable(
        messages.sparkSession,
        run.state_folder("turns"),
        _CONNECTION_EVENTS_SCHEMA,
        cluster_by="at",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if history.has_batch(batch_id):
            return
        with cached(batch):
            prior_events = history.read(
                build_key_time_filter(batch, _CONNECTION_KEY, timeout, "at")
            )
            events = batch.withColumn("is_new", lit(True)).unionByName(
                prior_events, allowMissingColumns=True
            )
            requests.apply(_compute_request_changes(events, timeout), batch_id)
            history.apply(batch, batch_id)

    return for_each_batch(
        _to_connection_events(messages), process_batch, run, [requests.folder]
    )


def stream_reply_match(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Match each request in the flow topic with its replies within 30 seconds, keeping unanswered requests."""
    workspace = Workspace(spark, "stream_reply_match")
    requests = request_table(spark, workspace.path("requests"))
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_reply_matching(messages, requests, workspace.catch_up()).awaitTermination()
    return requests.read()
