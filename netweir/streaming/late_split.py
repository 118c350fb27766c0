"""Route late and undated records to side tables, keeping the main table roughly in event-time order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.times import MINUTE, parse_time, add_micros
from netweir.operators.payload import decode_messages
from netweir.plans.running import max_before, chunk_by_number, with_running_aggregates
from netweir.plans.stored import cached
from netweir.schema import POSITION_COLUMNS
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.tables import Table, append_routed
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import VersionedTable
from netweir.streaming.runner import StreamRun, batch_label, for_each_batch
from netweir.workspace import Workspace

ROUTES = ("on_time", "late", "undated")
ALLOWED_LATENESS = 10 * MINUTE


def with_routes(
    records: DataFrame, watermarks: DataFrame, lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Add `high_mark`, the maximum `ended_at` at lower offsets of the partition, and the resulting `route`.

    `watermarks` holds each partition's maximum `ended_at` from previous batches. Its null offsets sort first.
    """
    watermarked = with_running_aggregates(
        records.unionByName(watermarks, allowMissingColumns=True),
        ["msg_partition"],
        ["msg_offset"],
        chunk_by_number("msg_offset"),
        high_mark=max_before("ended_at"),
    )
    route = (
        when(col("ended_at").isNull(), "undated")
        .when(col("ended_at") < add_micros("high_mark", -lateness), "late")
        .otherwise("on_time")
    )
    return watermarked.filter(col("msg_offset").isNotNull()).withColumn("route", route)


def start_late_split(
    messages: DataFrame,
    tables: Mapping[str, Table],
    run: StreamRun,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each record to the table for its route. Each partition must arrive in offset order."""
    spark = messages.sparkSession
    records = decode_messages(messages, POSITION_COLUMNS).withColumn(
        "ended_at", parse_time("timestamp_end")
    )
    watermarks = VersionedTable(
        spark,
        run.state_folder("high_marks"),
        "msg_partition INT, ended_at TIMESTAMP_NTZ",
    )
    schema = records.withColumn("high_mark", col("ended_at")).schema
    for route in ROUTES:
        tables[route].ensure(spark, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Watermarks are committed last, so a retried batch uses the same watermarks as its first attempt.
        if watermarks.has_batch(batch_id):
            return
        with cached(batch_df):
            previous_watermarks = watermarks.read()
            append_routed(
                with_routes(batch_df, previous_watermarks, lateness),
                "route",
                tables,
                batch_label(batch_id),
            )
            event_times = batch_df.select(previous_watermarks.columns).unionByName(
                previous_watermarks
            )
            watermarks.replace(
                event_times.groupBy("msg_partition").agg(
                    F.max("ended_at").alias("ended_at")
                ),
                batch_id,
            )

    return for_each_batch(
        records,
        process_batch,
        run,
        [table.location(spark) for table in tables.values()],
    )


def stream_late_split(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Split the flow topic by lateness and return each message's route."""
    workspace = Workspace(spark, "stream_late_split")
    tables = {route: workspace.table(route) for route in ROUTES}
    messages = stream_flow_topic(spark, data_dir, max_messages, in_order=True)
    start_late_split(messages, tables, workspace.catch_up()).awaitTermination()
    route_dfs = [
        table.read(spark).withColumn("route", lit(route))
        for route, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, route_dfs).select(
        *POSITION_COLUMNS, "ended_at", "high_mark", "route"
    )
