"""Find the most frequent sources (heavy hitters) in a stream using a fixed-size summary.

Uses a Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable Summaries" (2012).
With k counters and N records, it never overestimates a count and underestimates by at most N / (k + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from netweir.operators.payload import decode_messages
from netweir.sources.message_log import stream_flow_topic
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import VersionedTable
from netweir.streaming.runner import StreamRun, for_each_batch
from netweir.workspace import Workspace

# A source is a heavy hitter if it sends at least one in this many records.
HEAVY_HITTER_ONE_IN = 1000


def summary_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of per-source counters. The row with a null `ip_src` holds the total record count."""
    return VersionedTable(spark, folder, "ip_src STRING, records BIGINT")


def merge_summary(batch_df: DataFrame, summary: DataFrame, counters: int) -> DataFrame:
    """Merge a batch into the summary, keep the top `counters` sources and subtract the largest evicted count."""
    increments = batch_df.select(
        explode(array("ip_src", lit(None))).alias("ip_src"), lit(1).alias("records")
    )
    counts = (
        increments.unionByName(summary)
        .groupBy("ip_src")
        .agg(F.sum("records").alias("records"))
    )
    top_counts = counts.orderBy(desc("records"), "ip_src").limit(counters + 2)
    ranking = top_counts.agg(
        sort_array(collect_list(struct("records", "ip_src")), asc=False).alias(
            "ranking"
        )
    )
    adjusted_count = when(col("ip_src").isNull(), col("records")).otherwise(
        col("records") - col("cut")
    )
    return (
        ranking.select(
            inline("ranking"),
            zeroifnull(get("ranking", counters + 1)["records"]).alias("cut"),
        )
        .select("ip_src", adjusted_count.alias("records"))
        .filter(col("records") > 0)
    )


def start_heavy_hitters(
    messages: DataFrame,
    summary: VersionedTable,
    run: StreamRun,
    one_in: int = HEAVY_HITTER_ONE_IN,
) -> StreamingQuery:
    """Maintain a summary whose error is at most a quarter of the heavy-hitter threshold."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not summary.has_batch(batch_id):
            summary.replace(
                merge_summary(batch_df, summary.read(), counters=4 * one_in), batch_id
            )

    sources = decode_messages(
        messages.filter(col("msg_value").isNotNull()), fields=["ip_src"]
    )
    return for_each_batch(sources, process_batch, run, [summary.folder])


def find_heavy_hitters(
    summary: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return all heavy hitters. False positives are possible, but never below half the threshold."""
    total_records = (
        summary.filter(col("ip_src").isNull()).agg(F.max("records")).scalar()
    )
    estimates = summary.filter(col("ip_src").isNotNull()).select(
        "ip_src",
        col("records").alias("estimated_records"),
        total_records.alias("total_records"),
    )
    return estimates.filter(
        col("estimated_records") * (2 * one_in) >= col("total_records")
    )


def stream_heavy_hitters(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Return the sources that account for roughly 0.1% or more of the flow topic's records."""
    workspace = Workspace(spark, "stream_heavy_hitters")
    summary = summary_table(spark, workspace.path("summary"))
    messages = stream_flow_topic(spark, data_dir, max_messages)
    start_heavy_hitters(messages, summary, workspace.catch_up()).awaitTermination()
    return find_heavy_hitters(summary.read())
