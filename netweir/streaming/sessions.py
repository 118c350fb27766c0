"""Streaming sessionization that handles arbitrarily late records.

Spark's `session_window` either drops late records or rewrites all sessions after every batch.
Here the session table is the state: each batch reads the sessions near its records in time and merges with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.numbers import floor_to, total
from netweir.functions.times import MINUTE, from_micros, to_micros, with_valid_time
from netweir.operators.payload import decode_messages
from netweir.plans.pruning import build_key_time_filter
from netweir.plans.stored import cached
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from netweir.streaming.runner import StreamRun, for_each_batch
from netweir.workspace import Workspace

HOST_SESSION_GAP = 5 * MINUTE
EXPORTER_SESSION_GAP = 15 * MINUTE

_SESSIONS_SCHEMA = "address STRING, start_us BIGINT, end_us BIGINT, record_count BIGINT, total_bytes BIGINT"
_SESSION_GAPS_SCHEMA = "peer_ip_src STRING, last_heard TIMESTAMP_NTZ, heard_again TIMESTAMP_NTZ, silent_us BIGINT"


def session_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the session table. Times are stored as microseconds to enable Parquet data skipping."""
    return VersionedTable(
        spark,
        folder,
        _SESSIONS_SCHEMA,
        key=["address", "start_us"],
        cluster_by="end_us",
    )


def silence_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _SESSION_GAPS_SCHEMA)


def extend_sessions(
    events: DataFrame, sessions: VersionedTable, max_gap: int, batch_id: int
) -> None:
    """Merge a batch of events (`address`, `at`, `bytes`) into sessions split by gaps longer than `max_gap`."""
    if sessions.has_batch(batch_id):
        return
    # Events in one `max_gap` bucket always share a session, so even a hot key has at most one partial
    # session per bucket. The merge window then scales with the batch's time span, not its row count.
    partials = events.groupBy("address", floor_to("at", max_gap).alias("slot")).agg(
        F.min("at").alias("start_us"),
        F.max("at").alias("end_us"),
        count("*").alias("record_count"),
        total("bytes").alias("total_bytes"),
    )
    with cached(partials):
        stored = sessions.read(
            build_key_time_filter(
                partials, ["address"], 2 * max_gap, "start_us", "end_us"
            )
        )
        sessions.apply(
            _merge_partial_sessions(
                partials.unionByName(stored, allowMissingColumns=True), max_gap
            ),
            batch_id,
        )


def _merge_partial_sessions(partials: DataFrame, max_gap: int) -> DataFrame:
    """Return new and updated sessions, plus tombstones for the stored sessions merged into them."""
    is_stored = col("slot").isNull()
    window = Window.partitionBy("address").orderBy("start_us", "slot")
    merge_cutoff = (
        F.max("end_us").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    session_start = when(
        merge_cutoff.isNull() | (col("start_us") > merge_cutoff), col("start_us")
    )
    sessionized = partials.withColumn("opening", session_start).withColumn(
        "opening", F.max("opening").over(window)
    )

    merged = sessionized.groupBy("address", col("opening").alias("start_us")).agg(
        F.max("end_us").alias("end_us"),
        F.sum("record_count").alias("record_count"),
        F.sum("total_bytes").alias("total_bytes"),
        bool_and(is_stored).alias("unchanged"),
    )
    tombstones = sessionized.filter(
        is_stored & (col("start_us") != col("opening"))
    ).withColumn(TOMBSTONE_COLUMN, lit(True))
    return (
        merged.filter("NOT unchanged")
        .withColumn(TOMBSTONE_COLUMN, lit(False))
        .unionByName(tombstones, True)
    )


def start_host_sessions(
    messages: DataFrame,
    sessions: VersionedTable,
    run: StreamRun,
    max_gap: int = HOST_SESSION_GAP,
) -> StreamingQuery:
    """Maintain sessions for each source host, using flow end time as the event time."""
    records = decode_messages(messages, fields=["ip_src", "timestamp_end", "bytes"])
    events = with_valid_time(records, "timestamp_end", "at").select(
        col("ip_src").alias("address"), "at", "bytes"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        extend_sessions(batch, sessions, max_gap, batch_id)

    return for_each_batch(events, process_batch, run, [sessions.folder])


def format_host_sessions(sessions: VersionedTable) -> DataFrame:
    """Return the stored sessions with start and end times converted to timestamps."""
    return sessions.read().select(
        col("address").alias("ip_src"),
        from_micros("start_us").alias("session_start"),
        from_micros("end_us").alias("session_end"),
        "record_count",
        "total_bytes",
    )


def find_session_gaps(sessions: DataFrame, max_gap: int) -> DataFrame:
    """Return each exporter's session gaps longer than `max_gap`, measuring open gaps to the latest event overall."""
    latest_event_time = sessions.agg(F.max("end_us")).scalar()
    gaps = sessions.withColumn(
        "next_us",
        lead("start_us").over(Window.partitionBy("address").orderBy("start_us")),
    )
    return gaps.select(
        col("address").alias("peer_ip_src"),
        from_micros("end_us").alias("last_heard"),
        from_micros("next_us").alias("heard_again"),
        (coalesce("next_us", latest_event_time) - col("end_us")).alias("silent_us"),
    ).filter(col("silent_us") > max_gap)


def start_silence_watch(
    messages: DataFrame,
    silences: VersionedTable,
    run: StreamRun,
    max_gap: int = EXPORTER_SESSION_GAP,
) -> StreamingQuery:
    """Maintain a table of periods in which an exporter was inactive for longer than `max_gap`."""
    activity = session_table(messages.sparkSession, run.state_folder("activity"))
    records = decode_messages(
        messages.filter(col("msg_value").isNotNull()),
        ["msg_timestamp"],
        ["peer_ip_src"],
    )
    events = records.select(
        col("peer_ip_src").alias("address"),
        to_micros("msg_timestamp").alias("at"),
        lit(0).alias("bytes"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        extend_sessions(batch, activity, max_gap, batch_id)
        # Open gaps grow with every batch, so overwrite the whole table.
        silences.replace(find_session_gaps(activity.read(), max_gap), batch_id)

    return for_each_batch(events, process_batch, run, [silences.folder])


def stream_host_sessions(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Sessionize the flow topic by host, starting a new session after a gap of more than five minutes."""
    workspace = Workspace(spark, "stream_host_sessions")
    sessions = session_table(spark, workspace.path("sessions"))
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_host_sessions(messages, sessions, workspace.catch_up()).awaitTermination()
    return format_host_sessions(sessions)


def stream_exporter_silence(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Report when exporters in the flow topic stopped sending for more than 15 minutes, and when they resumed."""
    workspace = Workspace(spark, "stream_exporter_silence")
    silences = silence_table(spark, workspace.path("silences"))
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_silence_watch(messages, silences, workspace.catch_up()).awaitTermination()
    return silences.read()
