"""Insert-only merge of a topic into a table that already contains some of its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.times import flow_day
from netweir.operators.payload import decode_messages
from netweir.plans.pruning import build_day_predicate, bloom_filter_by_keys
from netweir.plans.stored import cached
from netweir.schema import FLOW_FIELDS
from netweir.sources.datasets import load
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.tables import Table
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.streaming.runner import StreamRun, for_each_batch
from netweir.workspace import Workspace


def find_new_records(batch_df: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate the batch and drop records matching an existing row on all fields. Both inputs need `flow_day`.

    Partitions for other days are pruned, and existing rows are Bloom-filtered before the shuffle.
    """
    key_cols = [*FLOW_FIELDS, "flow_day"]
    candidates = bloom_filter_by_keys(
        existing.filter(build_day_predicate(batch_df)).select(key_cols),
        batch_df,
        FLOW_FIELDS,
    )
    combined = batch_df.select(*key_cols, lit(False).alias("is_stored")).union(
        candidates.select(*key_cols, lit(True))
    )
    return (
        combined.groupBy(key_cols)
        .agg(bool_or("is_stored").alias("known"))
        .filter("NOT known")
        .drop("known")
    )


def start_merge(messages: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Insert records missing from `table`, flagged as `inserted`. The table must be partitioned by `flow_day`.

    Matching by content makes this idempotent: retrying a batch or replaying the topic on a new checkpoint adds no rows.
    """
    if table.partition_by != ("flow_day",):
        raise ValueError(
            f"every batch would read all of {table.identifier}, as it isn't partitioned by flow_day"
        )
    records = decode_messages(messages).withColumn("flow_day", flow_day())
    table.ensure(
        messages.sparkSession, records.withColumn("inserted", lit(True)).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.append(
                find_new_records(
                    batch_df, table.read(batch_df.sparkSession)
                ).withColumn("inserted", lit(True))
            )

    return for_each_batch(records, process_batch, run, sinks=[])


def merge_new_flows(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Merge the flow topic into the flow table and return the result."""
    workspace = Workspace(spark, "merge_new_flows")
    table = workspace.table("flows", partition_by=("flow_day",))
    table.append(
        load(spark, data_dir, "flow_records").withColumns(
            {"inserted": lit(False), "flow_day": flow_day()}
        )
    )
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_merge(messages, table, workspace.catch_up()).awaitTermination()
    return table.read(spark).drop("flow_day")
