"""Ingestion for untrusted producers: corrupt messages are quarantined instead of failing the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from netweir.operators.payload import try_decode_messages, value_hex
from netweir.plans.stored import cached
from netweir.schema import FLOW_FIELDS, MESSAGE_FIELDS, MESSAGE_KEY
from netweir.sources.message_log import stream_edge_topics
from netweir.sources.tables import Table
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.streaming.runner import StreamRun, batch_label, for_each_batch
from netweir.workspace import Workspace


def _select_valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("damage").isNull()).select(
        *MESSAGE_KEY, "status", *FLOW_FIELDS
    )


def select_corrupt_envelopes(decoded: DataFrame) -> DataFrame:
    """Return the full envelope and failure `reason` of each message that failed to decode."""
    return decoded.filter(col("damage").isNotNull()).select(
        *MESSAGE_FIELDS, col("damage").alias("reason")
    )


def start_quarantining_ingest(
    messages: DataFrame, flows: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Append decoded records to `flows`, and corrupt messages (full envelope and reason) to `quarantine`."""
    spark = messages.sparkSession
    decoded = try_decode_messages(messages, MESSAGE_FIELDS).withColumns(
        {
            "status": when(col("msg_value").isNull(), "null_value").otherwise("loaded"),
            "msg_value": when(col("damage").isNotNull(), col("msg_value")),
        }
    )
    flows.ensure(spark, _select_valid_records(decoded).schema)
    quarantine.ensure(spark, select_corrupt_envelopes(decoded).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            flows.append_once(_select_valid_records(batch_df), batch_label(batch_id))
            quarantine.append_once(
                select_corrupt_envelopes(batch_df), batch_label(batch_id)
            )

    return for_each_batch(
        decoded, process_batch, run, [flows.location(spark), quarantine.location(spark)]
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Ingest all edge topics and return every message with its ingestion status."""
    workspace = Workspace(spark, "ingest_with_quarantine")
    flows = workspace.table("flows")
    quarantine = workspace.table("quarantine")
    messages = stream_edge_topics(spark, data_dir, max_messages)
    start_quarantining_ingest(
        messages, flows, quarantine, workspace.catch_up()
    ).awaitTermination()
    quarantined = quarantine.read(spark).select(
        *MESSAGE_KEY, lit("quarantined").alias("status"), value_hex().alias("value_hex")
    )
    return flows.read(spark).unionByName(quarantined, allowMissingColumns=True)
