"""Backfill messages that ingestion skipped and redrive those it failed to decode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    greatest,
    least,
    lit,
    substr,
    substring,
    when,
)

from netweir.functions.numbers import floor_to
from netweir.monitoring.consumers import committed
from netweir.operators.payload import decode_messages, try_decode_messages
from netweir.plans.pruning import bloom_filter_by_keys
from netweir.plans.running import (
    group_max,
    max_before,
    chunk_by_number,
    with_running_aggregates,
)
from netweir.plans.stored import Lookup, ScratchScope
from netweir.schema import (
    FLOW_FIELDS,
    MESSAGE_FIELDS,
    MESSAGE_KEY,
    PARTITION_KEY,
    CONSUMER_KEY,
)
from netweir.sources.datasets import load
from netweir.sources.tables import Table
from netweir.workspace import Workspace

# Schema registry header: a zero magic byte and a four-byte schema ID before the Avro datum.
_FRAME_HEADER_BYTES = 5

_OFFSETS_PER_BUCKET = 256


def find_skipped_messages(messages: DataFrame, offset_history: DataFrame) -> DataFrame:
    """Return messages in the gaps between a stream's committed offset ranges, with their `stream_name`.

    Offsets are bucketed so that each message is compared only with the gaps in its own bucket.
    """
    join_keys = [*PARTITION_KEY, "cell"]
    bucketed = messages.withColumn("cell", floor_to("msg_offset", _OFFSETS_PER_BUCKET))
    gaps = Lookup(
        _find_gaps_by_bucket(
            bucketed.select(*join_keys).distinct(), committed(offset_history)
        )
    )
    candidates = (
        bucketed
        if gaps.is_small
        else bloom_filter_by_keys(bucketed, gaps.rows, join_keys)
    )
    in_gap = col("msg_offset").between(col("first_unread"), col("last_unread"))
    return (
        gaps.join(candidates, join_keys)
        .filter(in_gap)
        .select("stream_name", *MESSAGE_FIELDS)
    )


def _find_gaps_by_bucket(buckets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the gaps between each stream's offset ranges, split at the ends of the non-empty `buckets`.

    An offset reset can leave a gap of billions of offsets, so gaps are not exploded into buckets.
    Instead, an empty range at the end of each non-empty bucket splits any gap that crosses it.
    """
    consumer_buckets = buckets.join(
        ranges.select(*CONSUMER_KEY).distinct(), list(PARTITION_KEY)
    )
    boundaries = ranges.select(*CONSUMER_KEY, "start_offset", "end_offset").unionByName(
        consumer_buckets.select(
            *CONSUMER_KEY, (col("cell") + _OFFSETS_PER_BUCKET).alias("start_offset")
        ),
        allowMissingColumns=True,
    )
    running_offsets = with_running_aggregates(
        boundaries,
        CONSUMER_KEY,
        ["start_offset"],
        chunk_by_number("start_offset"),
        first_unread=max_before(greatest("start_offset", "end_offset")),
        earlier_end=max_before("end_offset"),
        highest_end=group_max("end_offset"),
    )
    last_unread = least("start_offset", "highest_end") - 1
    gaps = running_offsets.filter(
        col("earlier_end").isNotNull() & (col("first_unread") <= last_unread)
    )
    bucket = floor_to(last_unread, _OFFSETS_PER_BUCKET)
    return gaps.select(
        *CONSUMER_KEY,
        "first_unread",
        last_unread.alias("last_unread"),
        bucket.alias("cell"),
    )


def backfill(messages: DataFrame, offset_history: DataFrame, table: Table) -> None:
    """Decode skipped messages and append those not already in `table`."""
    key_cols = ["stream_name", *MESSAGE_KEY]
    table.append_missing(
        decode_messages(find_skipped_messages(messages, offset_history), key_cols),
        key_cols,
    )


def recover_framed_messages(messages: DataFrame) -> DataFrame:
    """Return malformed messages with their `reason`, decoding those that are valid without a schema registry header."""
    validated = try_decode_messages(
        messages, MESSAGE_FIELDS, fields=[]
    ).withColumnRenamed("damage", "reason")
    malformed = validated.filter(col("reason").isNotNull())
    has_magic_byte = substring("msg_value", 1, 1) == lit(b"\0")
    datum = when(has_magic_byte, substr("msg_value", lit(_FRAME_HEADER_BYTES + 1)))
    is_recovered = has_magic_byte & col("damage").isNull()
    schema_id = conv(
        F.hex(substring("msg_value", 2, _FRAME_HEADER_BYTES - 1)), 16, 10
    ).cast("long")
    return try_decode_messages(
        malformed.withColumn("datum", datum), malformed.columns, value="datum"
    ).select(
        *malformed.columns,
        is_recovered.alias("recovered"),
        when(is_recovered, schema_id).alias("schema_id"),
        *FLOW_FIELDS,
    )


def redrive(messages: DataFrame, flows: Table, quarantine: Table) -> None:
    """Append recovered records to `flows` and the remaining malformed messages, unchanged, to `quarantine`."""
    with ScratchScope() as scratch:
        malformed = scratch.store(recover_framed_messages(messages))
        flows.append_missing(
            malformed.filter("recovered").select(
                *MESSAGE_KEY, "schema_id", *FLOW_FIELDS
            ),
            MESSAGE_KEY,
        )
        quarantine.append_missing(
            malformed.filter("NOT recovered").select(*MESSAGE_FIELDS, "reason"),
            MESSAGE_KEY,
        )


def backfill_skipped_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the messages that each consumer skipped when its offsets were reset."""
    table = Workspace(spark, "backfill_skipped_offsets").table("recovered")
    backfill(
        load(spark, data_dir, "topic_messages"),
        load(spark, data_dir, "stream_offsets"),
        table,
    )
    return table.read(spark)


def redrive_framed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover edge messages that failed only because of a schema registry header, and return all malformed ones."""
    workspace = Workspace(spark, "redrive_framed_messages")
    flows = workspace.table("flows")
    quarantine = workspace.table("quarantine")
    redrive(load(spark, data_dir, "edge_messages"), flows, quarantine)
    combined = flows.read(spark).unionByName(
        quarantine.read(spark), allowMissingColumns=True
    )
    return combined.select(
        *MESSAGE_KEY,
        col("schema_id").isNotNull().alias("recovered"),
        "schema_id",
        *FLOW_FIELDS,
    )
