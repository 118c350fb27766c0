"""The main ingestion job: read a topic as a stream, decode its messages and append them to a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.times import with_time_partitions
from netweir.monitoring.consumers import get_committed_offsets
from netweir.operators.payload import decode_messages
from netweir.schema import FLOW_FIELDS, POSITION_COLUMNS
from netweir.session import scoped_settings, get_unset_defaults
from netweir.sources.datasets import FLOW_TOPIC, load
from netweir.sources.message_log import bounded_batches, open_topic_archive
from netweir.sources.tables import Table
from netweir.sources.topics import (
    EARLIEST,
    LATEST,
    MAX_BATCH_MESSAGES,
    StartingOffsets,
    TopicStore,
)
from netweir.streaming.runner import StreamRun, append_batches, append_stream
from netweir.workspace import Workspace

# Flow messages are small, so the row limit bounds an Arrow batch. A lower byte limit forces a size check on every row.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1}


@dataclass(frozen=True)
class Ingest:
    """Ingest a topic into a table, one unmodified row per message, in a single stage without a shuffle.

    Duplicates and late records are kept. A null value is written as a row of nulls. A corrupt value
    fails the stream, and no rows from its batch become visible.

    start: starting offsets, used only if the checkpoint is new.
    max_messages: maximum number of messages per batch; the rest are deferred to later batches.
    keep: envelope columns to store with each record.
    tags: constant columns to store with each record, such as the name of a deployment.
    batch_column: name of a column for the ID of the batch that wrote the row.
    take_over: another consumer's committed offsets, which take precedence over `start`. A partition
        without a committed offset is read from its earliest offset.
    decode: `decode_messages`, or `decode_with_avro_module` on a cluster that has that module.
    """

    source: TopicStore
    topic: str
    table: Table
    run: StreamRun
    start: StartingOffsets = LATEST
    max_messages: int = MAX_BATCH_MESSAGES
    keep: Sequence[str] = ()
    tags: Mapping[str, object] = field(default_factory=dict)
    batch_column: str | None = None
    take_over: DataFrame | None = None
    decode: Callable[[DataFrame, Sequence[str]], DataFrame] = decode_messages

    def launch(self, spark: SparkSession) -> StreamingQuery:
        """Create the database and the table if they don't exist, and start the stream."""
        starting_offsets = self.start if self.take_over is None else self.take_over
        messages = self.source.stream(
            spark, self.topic, starting_offsets, self.max_messages, self.run.checkpoint
        )
        with scoped_settings(spark, get_unset_defaults(spark, _ARROW_BATCH_SETTINGS)):
            if self.source.limit_is_exact:
                return append_stream(
                    self._rows(messages), self.table, self.run, self.batch_column
                )
            split_batch = partial(bounded_batches, max_messages=self.max_messages)
            return append_batches(
                messages,
                self.table,
                self.run,
                self.batch_column,
                self._rows,
                split_batch,
            )

    def _rows(self, messages: DataFrame) -> DataFrame:
        records = self.decode(messages, self.keep).withColumns(
            {name: lit(tag) for name, tag in self.tags.items()}
        )
        return with_time_partitions(records, self.table.partition_by)

    def run_to_end(self, spark: SparkSession) -> DataFrame:
        """Run until the stream has caught up or is stopped, and return the table."""
        self.launch(spark).awaitTermination()
        return self.table.read(spark)


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    run: StreamRun,
    max_messages: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Ingest the entire archived flow topic in `data_dir` and return the table."""
    backlog = open_topic_archive(data_dir).as_backlog(spark, FLOW_TOPIC, max_messages)
    return Ingest(backlog, FLOW_TOPIC, table, run, EARLIEST, max_messages).run_to_end(
        spark
    )


def ingest_flow_topic(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Ingest the flow topic from its earliest offsets into a new zstd-compressed Parquet table."""
    workspace = Workspace(spark, "ingest_flow_topic")
    return ingest_archive(
        spark, data_dir, workspace.table("flows"), workspace.catch_up(), max_messages
    )


def ingest_into_existing_table(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Seed a table with previously ingested flows, then append the flow topic to it."""
    workspace = Workspace(spark, "ingest_into_existing_table")
    table = workspace.table("flows")
    table.append(load(spark, data_dir, "flow_records"))
    return ingest_archive(spark, data_dir, table, workspace.catch_up(), max_messages)


def ingest_from_saved_offsets(
    spark: SparkSession,
    data_dir: str,
    stream_name: str = "lake",
    max_messages: int = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Resume ingestion from a crashed consumer's last committed offsets."""
    workspace = Workspace(spark, "ingest_from_saved_offsets")
    offsets = get_committed_offsets(
        load(spark, data_dir, "stream_offsets").filter(
            col("stream_name") == stream_name
        )
    )
    backlog = open_topic_archive(data_dir).as_backlog(spark, FLOW_TOPIC, max_messages)
    ingest = Ingest(
        backlog,
        FLOW_TOPIC,
        workspace.table("flows"),
        workspace.catch_up(),
        keep=POSITION_COLUMNS,
    )
    return replace(ingest, max_messages=max_messages, take_over=offsets).run_to_end(
        spark
    )


def ingest_rate_limited(
    spark: SparkSession, data_dir: str, least_batches: int = 5
) -> DataFrame:
    """Ingest the topic's backlog in at least `least_batches` batches, tagging each row with its batch ID."""
    workspace = Workspace(spark, "ingest_rate_limited")
    archive = open_topic_archive(data_dir)
    target_batch_size = -(-archive.read(spark, FLOW_TOPIC).count() // least_batches)
    max_messages = min(max(target_batch_size, 1), MAX_BATCH_MESSAGES)
    ingest = Ingest(
        archive.as_backlog(spark, FLOW_TOPIC, max_messages, in_order=True),
        FLOW_TOPIC,
        workspace.table("flows"),
        workspace.catch_up(),
        start=EARLIEST,
        max_messages=max_messages,
        keep=POSITION_COLUMNS,
        batch_column="batch_no",
    )
    return ingest.run_to_end(spark).select(*POSITION_COLUMNS, "batch_no", *FLOW_FIELDS)


def fanout_partitioned_ingest(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Ingest into hourly partitions, using fanout writes in each task to avoid sorting every batch."""
    workspace = Workspace(spark, "fanout_partitioned_ingest")
    table = workspace.table("flows", partition_by=("flow_day", "flow_hour"))
    return ingest_archive(spark, data_dir, table, workspace.catch_up(), max_messages)
