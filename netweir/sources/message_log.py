"""Topics stored as Parquet files of message envelopes, for topic archives and load tests without brokers.

Spark's file source reads the oldest files first, and limits a trigger by files or bytes. The limit
for a target number of messages per batch is derived from the statistics of the log's existing files.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct

from netweir.functions.numbers import trunc_div
from netweir.plans.running import chunk_by_number, sum_before, with_running_aggregates
from netweir.plans.stored import Lookup, create_scratch_folder
from netweir.schema import MESSAGE_FIELDS, MESSAGE_KEY, MESSAGE_SCHEMA, PARTITION_KEY
from netweir.sources.datasets import FLOW_TOPIC, dataset_path
from netweir.sources.log_publisher import (
    FILE_OPTIONS,
    PUBLICATIONS_FOLDER,
    LogPublisher,
    get_end_offsets,
    commit_staged_files,
    topic_folder,
    topic_folder_column,
)
from netweir.sources.storage import Storage, stage_once
from netweir.sources.tables import is_stream_sink
from netweir.sources.topics import (
    EARLIEST,
    LATEST,
    MAX_BATCH_MESSAGES,
    StartingOffsets,
    validate_starting_offsets,
)

_MESSAGES_PER_FILE = 500_000
# Typical on-disk size of a flow message, used when a log has no messages to measure yet.
_TYPICAL_BYTES_PER_MESSAGE = 48


class _FileStats(NamedTuple):
    """Statistics of a topic's data files. `densest` is the minimum bytes per message across the files."""

    count: int
    messages: int
    longest: int
    size: int
    smallest: int
    densest: float

    def sure_limit(self, max_messages: int) -> tuple[str, int]:
        """Return the reader option giving the largest batches within `max_messages`. No file may exceed that limit."""
        max_files = max_messages // max(self.longest, 1)
        max_bytes = int(max_messages * self.densest)
        use_byte_limit = max_bytes * self.count > (max_files + 1) * self.size
        return (
            ("maxBytesPerTrigger", max_bytes)
            if use_byte_limit
            else ("maxFilesPerTrigger", max_files)
        )

    def likely_limit(self, max_messages: int) -> tuple[str, int]:
        """Estimate the reader option for future files, assuming similar bytes per message even if their sizes vary."""
        if not self.count:
            return "maxBytesPerTrigger", max_messages * _TYPICAL_BYTES_PER_MESSAGE
        file_aligned_messages = (
            max_messages - max_messages % self.longest or max_messages
        )
        return (
            "maxBytesPerTrigger",
            int(file_aligned_messages * self.densest) + self.smallest // 2,
        )


class _FileSource(NamedTuple):
    """A file or folder to stream, the reader option that limits its share of a batch, and the files to exclude."""

    path: str
    limit: tuple[str, int] | None = None
    skipped: tuple[str, ...] = ()


@dataclass(frozen=True)
class MessageLog:
    """A Parquet file or folder that holds the messages of any number of topics, and may still grow.

    Published messages are stored in one folder per topic, so a topic's readers list only that folder.

    partitions: the number of partitions per topic that published messages are distributed across.
    file_messages: the maximum number of messages per file written to the log.
    """

    path: str
    partitions: int = 9
    file_messages: int = _MESSAGES_PER_FILE
    limit_is_exact: ClassVar[bool] = False

    def __post_init__(self):
        if self.partitions < 1 or self.file_messages < 1:
            raise ValueError(
                "a log needs at least one partition and room for one message per file"
            )

    @property
    def write_options(self) -> dict[str, str]:
        return {**FILE_OPTIONS, "maxRecordsPerFile": str(self.file_messages)}

    def read(
        self, spark: SparkSession, topic: str | None = None, extra_columns: str = ""
    ) -> DataFrame:
        """Read the envelopes of one topic or all topics, plus any columns declared in the `extra_columns` DDL."""
        schema = (
            f"{MESSAGE_SCHEMA.toDDL()}, {extra_columns}"
            if extra_columns
            else MESSAGE_SCHEMA
        )
        reader = spark.read.schema(schema).option(
            "recursiveFileLookup", self._is_by_topic(spark)
        )
        return _filter_by_topic(reader.parquet(self._holding(spark, topic)), topic)

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = None,
        starting_offsets: StartingOffsets = EARLIEST,
        max_messages: int = MAX_BATCH_MESSAGES,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Stream whole files, about `max_messages` messages per trigger. Use `bounded_batches` for a strict limit."""
        validate_starting_offsets(starting_offsets)
        messages = self._open(spark, topic, max_messages)
        if isinstance(starting_offsets, str) and starting_offsets == EARLIEST:
            return messages

        offset_lookup = Lookup(
            self._first_positions(spark, topic, starting_offsets, checkpoint)
        )
        is_unread = col("next_offset").isNull() | (
            col("msg_offset") >= col("next_offset")
        )
        return (
            offset_lookup.join(messages, PARTITION_KEY, "left")
            .filter(is_unread)
            .select(*MESSAGE_FIELDS)
        )

    def publisher(self, spark: SparkSession) -> LogPublisher:
        return LogPublisher(spark, self.path, self.partitions, self.file_messages)

    def as_backlog(
        self,
        spark: SparkSession,
        topic: str | None = None,
        max_messages: int = MAX_BATCH_MESSAGES,
        in_order: bool = False,
    ) -> StaticMessageLog:
        """Return a static log that streams at most `max_messages` per trigger. This log must no longer grow.

        Files are streamed in place, and only oversized ones are split into smaller copies. If there
        are several batches that must be `in_order` and the files are out of order, a sorted copy is made.
        """

        def build_backlog(*sources: _FileSource) -> StaticMessageLog:
            return StaticMessageLog(
                self.path, self.partitions, self.file_messages, max_messages, sources
            )

        path = self._holding(spark, topic)
        messages = self.read(spark, topic)
        if messages.count() <= max_messages:
            return build_backlog(_FileSource(path))
        message_counts_df = _count_messages_per_file(messages)
        file_stats = _compute_file_stats(message_counts_df)
        if file_stats.longest <= max_messages and (
            not in_order or _is_in_order(messages)
        ):
            return build_backlog(_FileSource(path, file_stats.sure_limit(max_messages)))
        if in_order:
            return build_backlog(
                _copy_to_batch_files(
                    sort_by_offset(messages, file_stats.messages), max_messages
                )
            )

        # The small files and the split copies of the large files each get half of a batch.
        is_small = col("count") <= max_messages // 2
        small_file_stats = _compute_file_stats(message_counts_df.filter(is_small))
        if not small_file_stats.count:
            return build_backlog(_copy_to_batch_files(messages, max_messages))
        large_files = tuple(
            file_path
            for (file_path,) in message_counts_df.filter(~is_small)
            .select("file_path")
            .collect()
        )
        split_source = _copy_to_batch_files(
            messages.filter(col("_metadata.file_path").isin(*large_files)),
            max_messages - max_messages // 2,
        )
        return build_backlog(
            _FileSource(
                path, small_file_stats.sure_limit(max_messages // 2), large_files
            ),
            split_source,
        )

    def split_by_topic(self, spark: SparkSession) -> dict[str, MessageLog]:
        """Return a log for each topic. If topics share files, write a copy partitioned by topic in one pass."""
        messages, path_prefix = self.read(spark), f"{self.path}/"
        if not self._is_by_topic(spark):
            scratch_folder = create_scratch_folder(spark)
            writer = messages.withColumn("folder", topic_folder_column()).write.options(
                **self.write_options
            )
            writer.partitionBy("folder").parquet(scratch_folder.path)
            scratch_folder.remove_at_exit()
            path_prefix = f"{scratch_folder.path}/folder="
        topics = sorted(
            topic for (topic,) in messages.select("topic").distinct().collect()
        )
        return {
            topic: MessageLog(path_prefix + topic_folder(topic)) for topic in topics
        }

    def fill(self, envelopes: DataFrame) -> list[str]:
        """Write complete envelopes to a new log, preserving their order for streaming, and return the file paths."""
        staging_folder = f"{self.path}/_staged"
        envelopes.write.options(**self.write_options).parquet(staging_folder)
        return commit_staged_files(
            Storage(envelopes.sparkSession), staging_folder, self.path
        )

    def _is_by_topic(self, spark: SparkSession) -> bool:
        storage = Storage(spark)
        return not storage.is_file(self.path) and storage.exists(
            f"{self.path}/{PUBLICATIONS_FOLDER}"
        )

    def _holding(self, spark: SparkSession, topic: str | None) -> str:
        """Return the most specific path that contains all messages of a topic."""
        topic_path = (
            topic is not None
            and self._is_by_topic(spark)
            and f"{self.path}/{topic_folder(topic)}"
        )
        return (
            topic_path
            if topic_path and Storage(spark).exists(topic_path)
            else self.path
        )

    def _open(
        self, spark: SparkSession, topic: str | None, max_messages: int
    ) -> DataFrame:
        storage, path = Storage(spark), self.path
        # A consumer may start before the first write, when the log's writer and layout are still unknown.
        storage.make_folder(path)
        is_layout_unknown = not any(storage.data_files(path)) and not is_stream_sink(
            spark, path
        )
        if topic is not None and self._is_by_topic(spark):
            storage.make_folder(path := f"{path}/{topic_folder(topic)}")
        elif topic is not None and is_layout_unknown:
            path = f"{path}/{{{topic_folder(topic)},*.parquet}}"
        limit = _compute_file_stats(
            _count_messages_per_file(self.read(spark, topic))
        ).likely_limit(max_messages)
        return _filter_by_topic(
            _stream_files(
                spark,
                _FileSource(path, limit),
                is_layout_unknown or self._is_by_topic(spark),
            ),
            topic,
        )

    def _first_positions(
        self,
        spark: SparkSession,
        topic: str | None,
        starting_offsets: StartingOffsets,
        checkpoint: str | None,
    ) -> DataFrame:
        """Return the stream's starting offsets. They are saved on the first run, so a restart can't change them."""
        if checkpoint is None:
            raise ValueError(
                "a stream that skips messages needs a checkpoint to remember where it began"
            )

        def write_offsets(path: str) -> None:
            is_latest = isinstance(starting_offsets, str) and starting_offsets == LATEST
            offsets_df = (
                get_end_offsets(self.read(spark, topic))
                if is_latest
                else _filter_by_topic(starting_offsets, topic)
            )
            offsets_df.select(*PARTITION_KEY, "next_offset").write.parquet(path)

        return spark.read.parquet(
            stage_once(spark, f"{checkpoint}/start_offsets", write_offsets)
        )


@dataclass(frozen=True)
class StaticMessageLog(MessageLog):
    """A log that no longer grows, and can therefore guarantee at most `max_messages` per trigger."""

    max_messages: int = MAX_BATCH_MESSAGES
    sources: tuple[_FileSource, ...] = ()
    limit_is_exact: ClassVar[bool] = True

    def _open(
        self, spark: SparkSession, topic: str | None, max_messages: int
    ) -> DataFrame:
        if max_messages < self.max_messages:
            raise ValueError(
                f"this backlog comes in batches of {self.max_messages}, over the limit of {max_messages}"
            )
        streams = [
            _stream_files(spark, source, self._is_by_topic(spark))
            for source in self.sources
        ]
        return _filter_by_topic(reduce(DataFrame.union, streams), topic)


@contextmanager
def bounded_batches(
    messages: DataFrame, max_messages: int
) -> Iterator[Iterable[DataFrame]]:
    """Split a micro-batch into batches of at most `max_messages` in offset order. It is copied only if oversized."""
    if (message_count := messages.count()) <= max_messages:
        yield [messages]
        return
    chunk_key = struct(*PARTITION_KEY, chunk_by_number("msg_offset"))
    numbered_df = with_running_aggregates(
        messages, [], MESSAGE_KEY, chunk_key, place=sum_before(lit(1))
    )
    reader = messages.sparkSession.read.schema(MESSAGE_SCHEMA)
    with create_scratch_folder(messages.sparkSession) as folder:
        numbered_df.withColumn(
            "place", trunc_div("place", max_messages)
        ).write.partitionBy("place").parquet(folder)
        yield (
            reader.parquet(f"{folder}/place={index}")
            for index in range(math.ceil(message_count / max_messages))
        )


def sort_by_offset(messages: DataFrame, estimated_count: int) -> DataFrame:
    """Sort by partition and offset, using `estimated_count` to give each task about one default-sized file."""
    num_tasks = max(1, math.ceil(estimated_count / _MESSAGES_PER_FILE))
    return messages.repartitionByRange(num_tasks, *MESSAGE_KEY).sortWithinPartitions(
        *MESSAGE_KEY
    )


def open_topic_archive(data_dir: str, dataset: str = "topic_messages") -> MessageLog:
    """Return the log of archived topics in `data_dir`."""
    return MessageLog(dataset_path(data_dir, dataset))


def stream_flow_topic(
    spark: SparkSession,
    data_dir: str,
    max_messages: int = MAX_BATCH_MESSAGES,
    in_order: bool = False,
) -> DataFrame:
    """Stream the archived flow topic in `data_dir` from the earliest offsets."""
    backlog = open_topic_archive(data_dir).as_backlog(
        spark, FLOW_TOPIC, max_messages, in_order
    )
    return backlog.stream(spark, FLOW_TOPIC, max_messages=max_messages)


def stream_edge_topics(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_BATCH_MESSAGES
) -> DataFrame:
    """Read all archived edge topics in `data_dir` as one stream, from the earliest offsets."""
    backlog = open_topic_archive(data_dir, "edge_messages").as_backlog(
        spark, max_messages=max_messages
    )
    return backlog.stream(spark, max_messages=max_messages)


def _stream_files(
    spark: SparkSession, source: _FileSource, recursive: bool
) -> DataFrame:
    # By default, the file source ignores files that are over a week older than the newest one.
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
        maxFileAge="36500d", recursiveFileLookup=recursive
    )
    if source.limit:
        reader = reader.option(*source.limit)
    # The file source requires a folder or a glob, so match a single file with a glob.
    path = (
        f"{source.path[:-1]}[{source.path[-1]}]"
        if Storage(spark).is_file(source.path)
        else source.path
    )
    messages = reader.parquet(path)
    return (
        messages.filter(~col("_metadata.file_path").isin(*source.skipped))
        if source.skipped
        else messages
    )


def _count_messages_per_file(messages: DataFrame) -> DataFrame:
    return messages.groupBy("_metadata.file_path", "_metadata.file_size").count()


def _compute_file_stats(message_counts_df: DataFrame) -> _FileStats:
    agg_exprs = [
        "count(*)",
        "sum(count)",
        "max(count)",
        "sum(file_size)",
        "min(file_size)",
        "min(file_size / count)",
    ]
    return _FileStats(
        *[value or 0 for value in message_counts_df.selectExpr(*agg_exprs).first()]
    )


def _is_in_order(messages: DataFrame) -> bool:
    """Check whether each partition's offsets increase across files in modification time order."""
    offset_ranges_df = messages.groupBy(
        *PARTITION_KEY, "_metadata.file_path", "_metadata.file_modification_time"
    ).agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
    window = Window.partitionBy(*PARTITION_KEY).orderBy("first")
    modified_at = col("file_modification_time")
    is_out_of_order = (lag("last").over(window) > col("first")) | (
        lag(modified_at).over(window) >= modified_at
    )
    return (
        offset_ranges_df.withColumn("astray", is_out_of_order)
        .filter("astray")
        .isEmpty()
    )


def _copy_to_batch_files(messages: DataFrame, max_messages: int) -> _FileSource:
    folder = create_scratch_folder(messages.sparkSession)
    files_per_batch = math.ceil(max_messages / _MESSAGES_PER_FILE)
    MessageLog(folder.path, file_messages=max_messages // files_per_batch).fill(
        messages
    )
    folder.remove_at_exit()
    return _FileSource(folder.path, ("maxFilesPerTrigger", files_per_batch))


def _filter_by_topic(df: DataFrame, topic: str | None) -> DataFrame:
    return df if topic is None else df.filter(col("topic") == topic)
