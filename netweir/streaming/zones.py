"""Enrich flows with their address block and zone during ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netweir.operators.address_plan import BlockIndex
from netweir.operators.payload import decode_messages
from netweir.schema import FLOW_FIELDS, POSITION_COLUMNS
from netweir.sources.datasets import load
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.tables import Table
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.streaming.runner import StreamRun, append_stream
from netweir.workspace import Workspace

TAG_COLUMNS = ("src_block_id", "src_zone", "dst_block_id", "dst_zone")


def start_zone_tagging(
    messages: DataFrame, blocks: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Append each record with its source and destination block and zone. `blocks` is read once, at startup."""
    tagged = BlockIndex(blocks).tag_ends(decode_messages(messages, POSITION_COLUMNS))
    return append_stream(
        tagged.select(*POSITION_COLUMNS, *FLOW_FIELDS, *TAG_COLUMNS), table, run
    )


def stream_zone_enrich(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Ingest the flow topic with zone tags and return each message's addresses and tags."""
    workspace = Workspace(spark, "stream_zone_enrich")
    table = workspace.table("tagged_flows")
    blocks = load(spark, data_dir, "address_blocks")
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_zone_tagging(messages, blocks, table, workspace.catch_up()).awaitTermination()
    return table.read(spark).select(*POSITION_COLUMNS, "ip_src", "ip_dst", *TAG_COLUMNS)
