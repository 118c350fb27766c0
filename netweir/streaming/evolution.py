"""Schema evolution: add fields while old and new producers share topics, without rewriting historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from netweir.functions.times import with_time_partitions
from netweir.operators.payload import try_decode_messages
from netweir.plans.stored import cached
from netweir.schema import FLOW_SCHEMA, MESSAGE_FIELDS
from netweir.sources.datasets import load
from netweir.sources.message_log import stream_edge_topics
from netweir.sources.tables import Table
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.streaming.quarantine import select_corrupt_envelopes
from netweir.streaming.runner import StreamRun, batch_label, for_each_batch
from netweir.workspace import Workspace

INTERFACE_FIELDS = StructType().add("interface_name", "string").add("vlan_id", "long")


def start_schema_evolution_ingest(
    messages: DataFrame,
    flows_table: Table,
    quarantine_table: Table,
    run: StreamRun,
    new_fields: StructType = INTERFACE_FIELDS,
) -> StreamingQuery:
    """Add any missing `new_fields` to `flows_table`, then append messages with or without those fields.

    The new fields are null unless all of them can be decoded. Corrupt messages go to `quarantine_table`.
    """
    spark = messages.sparkSession
    schema = StructType([*FLOW_SCHEMA, *new_fields])
    decoded_df = try_decode_messages(messages, MESSAGE_FIELDS, optional=new_fields)
    decoded_df = decoded_df.withColumn(
        "msg_value", when(col("damage").isNotNull(), col("msg_value"))
    )
    flows_table.ensure(spark, schema)
    flows_table.widen(spark, schema)
    quarantine_table.ensure(spark, select_corrupt_envelopes(decoded_df).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df = batch_df.filter(col("damage").isNull()).select(schema.names)
            flows_table.append_once(
                with_time_partitions(valid_df, flows_table.partition_by),
                batch_label(batch_id),
            )
            quarantine_table.append_once(
                select_corrupt_envelopes(batch_df), batch_label(batch_id)
            )

    return for_each_batch(
        decoded_df,
        write_batch,
        run,
        [flows_table.location(spark), quarantine_table.location(spark)],
    )


def evolve_flow_schema(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Add interface and VLAN columns to the flow table, then ingest the edge topics, where newer producers send them."""
    workspace = Workspace(spark, "evolve_flow_schema")
    flows_table = workspace.table("flows")
    flows_table.append(load(spark, data_dir, "flow_records"))
    messages = stream_edge_topics(spark, data_dir, max_messages)
    start_schema_evolution_ingest(
        messages, flows_table, workspace.table("quarantine"), workspace.catch_up()
    ).awaitTermination()
    return flows_table.read(spark)
