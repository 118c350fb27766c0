"""Capture messages, consumer offsets and table file metadata from a live pipeline into a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract,
    split,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.times import MILLISECOND, from_micros, to_utc_ntz
from netweir.maintenance.file_sets import FileSet, decode_path
from netweir.schema import PARTITION_KEY
from netweir.sources.message_log import MessageLog
from netweir.sources.storage import Storage
from netweir.sources.tables import Table
from netweir.streaming.runner import StreamRun, append_to_folder


def start_archive(
    messages: DataFrame, archive: MessageLog, run: StreamRun
) -> StreamingQuery:
    """Start a stream that archives raw messages with their original partition and offset, as in `topic_messages`."""
    return append_to_folder(messages, archive.path, archive.write_options, run)


def read_checkpoint_history(
    spark: SparkSession, checkpoint: str, stream_name: str
) -> DataFrame:
    """Parse a Kafka stream's checkpoint into `stream_offsets` rows.

    A checkpoint records only end offsets. Each batch starts at the previous batch's end offset, or at the
    source's initial offset for the first batch. A partition that was added later starts at 0.
    If Spark has purged the previous batch, the start offset is unknown and the batch gets an empty range.
    """

    def read_log_entries(log_path: str) -> DataFrame:
        files = spark.read.text(f"{checkpoint}/{log_path}", wholetext=True)
        return files.select(
            col("_metadata.file_name").try_cast("long").alias("batch_id"),
            to_utc_ntz("_metadata.file_modification_time").alias("written_at"),
            split("value", "\n").alias("lines"),
        )

    # An offset log entry has one line each for the version, the batch metadata and the source offsets.
    planned_ms = get_json_object(get("lines", 1), "$.batchTimestampMs").cast("long")
    planned_at = from_micros(planned_ms * MILLISECOND).alias("planned_at")
    batches = read_log_entries("offsets").select(
        "batch_id", planned_at, get("lines", 2).alias("offsets")
    )
    if Storage(spark).exists(f"{checkpoint}/sources/0/0"):
        batches = batches.union(
            read_log_entries("sources/0/0").select(lit(-1), lit(None), get("lines", 1))
        )
    topics = explode(from_json("offsets", "MAP<STRING, MAP<STRING, BIGINT>>")).alias(
        "topic", "partitions"
    )
    end_offsets = (
        batches.select("batch_id", "planned_at", topics)
        .select("*", explode("partitions").alias("number", "end_offset"))
        .withColumn("msg_partition", col("number").cast("int"))
    )
    start_offsets = end_offsets.selectExpr(
        "batch_id + 1 AS batch_id", *PARTITION_KEY, "end_offset AS start_offset"
    )
    commits = read_log_entries("commits").selectExpr(
        "batch_id", "written_at AS committed_at"
    )
    return (
        end_offsets.filter("batch_id >= 0")
        .join(start_offsets, ["batch_id", *PARTITION_KEY], "left")
        .join(
            batches.selectExpr("batch_id + 1 AS batch_id", "0L AS if_added"),
            "batch_id",
            "left",
        )
        .withColumn("start_offset", coalesce("start_offset", "if_added", "end_offset"))
        .join(commits, "batch_id", "left")
        .withColumn("stream_name", lit(stream_name))
        .select(
            "stream_name",
            "batch_id",
            *PARTITION_KEY,
            "start_offset",
            "end_offset",
            "planned_at",
            "committed_at",
        )
    )


def list_table_files(spark: SparkSession, table: Table) -> DataFrame:
    """Return `data_files` rows for a plain file-based table, including files with no records."""
    row_counts = (
        table.read(spark)
        .groupBy("_metadata.file_path")
        .count()
        .withColumn("path", decode_path(col("file_path")))
    )
    return (
        FileSet.committed(spark, table)
        .files.join(row_counts, "path", "left")
        .select(
            col("path").alias("file_path"),
            lit(f"{table.database}.{table.name}").alias("table_name"),
            regexp_extract("partition", "flow_day=([^/]*)", 1)
            .try_cast("date")
            .alias("flow_day"),
            lit(table.file_format).alias("file_format"),
            col("length").alias("size_bytes"),
            zeroifnull("count").alias("record_count"),
            to_utc_ntz("modificationTime").alias("written_at"),
        )
    )
