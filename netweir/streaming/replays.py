"""Deduplicate messages that a producer resends within a short time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.numbers import floor_to
from netweir.functions.times import MINUTE, from_micros, to_micros
from netweir.operators.payload import decode_messages
from netweir.plans.pruning import build_key_time_filter
from netweir.plans.stored import cached
from netweir.schema import FLOW_SCHEMA, POSITION_COLUMNS
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from netweir.streaming.runner import StreamRun, for_each_batch
from netweir.workspace import Workspace

REPLAY_WINDOW = 10 * MINUTE

_OCCURRENCES_SCHEMA = "msg_partition INT, msg_offset BIGINT, digest BINARY, at BIGINT"
_ORIGINALS_SCHEMA = "msg_partition INT, msg_offset BIGINT, msg_timestamp TIMESTAMP_NTZ"


def originals_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark,
        folder,
        f"{_ORIGINALS_SCHEMA}, {FLOW_SCHEMA.toDDL()}",
        key=POSITION_COLUMNS,
    )


def _compute_original_changes(occurrences: DataFrame, window: int) -> DataFrame:
    """Return inserts for new originals and tombstones for those superseded by a late-arriving earlier occurrence.

    Only new occurrences have a non-null `msg_value`. Time is split into buckets of length `window`.
    Within a bucket only a value's first occurrence can be an original, and whether it is depends only
    on the last occurrence in the previous bucket. Both are plain aggregates, so a value with millions
    of duplicates is partially aggregated in each task before the shuffle.
    """
    own_bucket = floor_to("at", window)
    in_own_bucket = col("at") >= col("slot")
    occurrence = struct("at", *POSITION_COLUMNS, "msg_value")
    buckets = (
        occurrences.withColumn("slot", explode(array(own_bucket, own_bucket + window)))
        .withColumn("msg_value", when(in_own_bucket, col("msg_value")))
        .groupBy("digest", "slot")
        .agg(
            F.min(when(in_own_bucket, occurrence)).alias("first"),
            F.min(when(in_own_bucket & col("msg_value").isNull(), occurrence)).alias(
                "first_old"
            ),
            F.max(when(~in_own_bucket, col("at"))).alias("previous_at"),
        )
    )
    is_new = col("first.msg_value").isNotNull()
    is_replay = coalesce(col("first.at") - col("previous_at") <= window, lit(False))
    insert = when(
        is_new & ~is_replay, col("first").withField(TOMBSTONE_COLUMN, lit(False))
    )
    tombstone = when(
        is_new | is_replay, col("first_old").withField(TOMBSTONE_COLUMN, lit(True))
    )
    changes = buckets.select(inline(array(insert, tombstone))).filter(
        col("at").isNotNull()
    )
    messages = changes.withColumn("msg_timestamp", from_micros("at"))
    return decode_messages(
        messages, [*POSITION_COLUMNS, "msg_timestamp", TOMBSTONE_COLUMN]
    )


def start_replay_filter(
    messages: DataFrame,
    originals: VersionedTable,
    run: StreamRun,
    window: int = REPLAY_WINDOW,
) -> StreamingQuery:
    """Store each message unless the previous occurrence of its value, kept or dropped, is at most `window` older.

    Each message's digest and timestamp are stored with the checkpoint. A batch reads only the state
    near its own timestamps, and the result is independent of arrival order.
    """
    history = VersionedTable(
        messages.sparkSession,
        run.state_folder("sightings"),
        _OCCURRENCES_SCHEMA,
        cluster_by="at",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if history.has_batch(batch_id):
            return
        with cached(batch_df):
            previous = history.read(
                build_key_time_filter(batch_df, ["digest"], 2 * window, "at")
            )
            originals.apply(
                _compute_original_changes(
                    batch_df.unionByName(previous, allowMissingColumns=True), window
                ),
                batch_id,
            )
            history.apply(batch_df, batch_id)

    digest = unhex(sha2("msg_value", 256)).alias("digest")
    non_null = messages.filter(col("msg_value").isNotNull())
    occurrences = non_null.select(
        *POSITION_COLUMNS, digest, to_micros("msg_timestamp").alias("at"), "msg_value"
    )
    return for_each_batch(occurrences, process_batch, run, [originals.folder])


def stream_drop_replays(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Return the flow topic without null values or duplicates sent within ten minutes of the previous occurrence."""
    workspace = Workspace(spark, "stream_drop_replays")
    originals = originals_table(spark, workspace.path("flows"))
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_replay_filter(messages, originals, workspace.catch_up()).awaitTermination()
    return originals.read()
