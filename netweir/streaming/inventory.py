"""Maintain an inventory of source hosts with streaming upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.numbers import total
from netweir.functions.times import parse_time
from netweir.operators.payload import decode_messages
from netweir.plans.pruning import bloom_filter_by_keys
from netweir.plans.stored import cached
from netweir.sources.datasets import load
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import VersionedTable
from netweir.streaming.runner import StreamRun, for_each_batch
from netweir.workspace import Workspace

_SCHEMA = """
    ip_src STRING, record_count BIGINT, total_bytes BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ,
    last_exporter STRING, change_kind STRING"""


def inventory_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, folder, _SCHEMA, key=["ip_src"])


def _merge_host_entries(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one entry per host. The merge is order-independent, so late records can't overwrite newer values."""
    latest = F.max(
        when(col("last_seen").isNotNull(), struct("last_seen", "last_exporter"))
    )
    return entries.groupBy("ip_src").agg(
        total("record_count").alias("record_count"),
        total("total_bytes").alias("total_bytes"),
        F.min("first_seen").alias("first_seen"),
        latest["last_seen"].alias("last_seen"),
        latest["last_exporter"].alias("last_exporter"),
        *extra_aggs,
    )


def summarise_hosts(records: DataFrame) -> DataFrame:
    """Aggregate flow records into one inventory entry per source host."""
    timestamped = records.filter(col("ip_src").isNotNull()).withColumn(
        "seen", parse_time("timestamp_end")
    )
    return _merge_host_entries(
        timestamped.selectExpr(
            "ip_src",
            "1 AS record_count",
            "bytes AS total_bytes",
            "seen AS first_seen",
            "seen AS last_seen",
            "peer_ip_src AS last_exporter",
        )
    )


def seed_inventory(records: DataFrame, inventory: VersionedTable) -> None:
    """Seed a new inventory from previously ingested records, before the stream's first batch."""
    if inventory.is_new():
        inventory.replace(
            summarise_hosts(records).withColumn("change_kind", lit("kept")), batch_id=-1
        )


def start_inventory_upserts(
    messages: DataFrame, inventory: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each batch's source hosts. `change_kind` is relative to the seeded inventory."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if inventory.has_batch(batch_id):
            return
        with cached(summarise_hosts(batch_df)) as batch_hosts:
            existing_hosts = inventory.read(
                lambda df: bloom_filter_by_keys(df, batch_hosts, ["ip_src"])
            )
            was_seeded = bool_or(col("change_kind") != "inserted")
            merged = _merge_host_entries(
                batch_hosts.unionByName(existing_hosts, allowMissingColumns=True),
                when(was_seeded, "updated").otherwise("inserted").alias("change_kind"),
                bool_or(col("change_kind").isNull()).alias("in_batch"),
            )
            inventory.apply(merged.filter("in_batch"), batch_id)

    records = decode_messages(
        messages, fields=["peer_ip_src", "ip_src", "timestamp_end", "bytes"]
    )
    return for_each_batch(records, process_batch, run, [inventory.folder])


def upsert_host_inventory(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Seed the host inventory from the flow table, upsert from the flow topic and return the result."""
    workspace = Workspace(spark, "upsert_host_inventory")
    inventory = inventory_table(spark, workspace.path("hosts"))
    seed_inventory(load(spark, data_dir, "flow_records"), inventory)
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_inventory_upserts(
        messages, inventory, workspace.catch_up()
    ).awaitTermination()
    return inventory.read()
