"""Append to a message log with contiguous offsets, writing each message once.

A batch is numbered before it is replicated, and split into segments that each fill one file. A message's
position in its topic is then `segment start + cycle * segment size + index in segment`, which determines
its partition and offset. The batch is materialized and shuffled once, however many times it is sent.
"""

from __future__ import annotations

import hashlib
import math
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    substring,
    zeroifnull,
)

from netweir.functions.numbers import trunc_div
from netweir.functions.times import from_micros
from netweir.plans.stored import Lookup, ScratchScope
from netweir.schema import MESSAGE_FIELDS, MESSAGE_SCHEMA, PARTITION_KEY
from netweir.session import scoped_settings
from netweir.sources.storage import Storage, stage_once
from netweir.sources.tables import fanout_settings, is_stream_sink

PUBLICATIONS_FOLDER = "_publications"
# Small row groups let many tasks read one file. Message values don't benefit from dictionary encoding or statistics.
FILE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": str(4 << 20),
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled#msg_value": "false",
    "parquet.enable.dictionary#msg_value": "false",
    "parquet.enable.dictionary#msg_offset": "false",
}
# A published file holds all partitions of one topic, so statistics wouldn't enable any data skipping.
_PUBLISH_FILE_OPTIONS = {
    **FILE_OPTIONS,
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
}
_MAX_OPEN_FILES = 32
_TIMESTAMP_TYPE_CREATE_TIME = 0
# `monotonically_increasing_id` gives each task a range of this size.
_ROW_IDS_PER_TASK = 1 << 33


def topic_folder(topic: str) -> str:
    """Return a topic's folder name, hashed so that it is valid for any topic name."""
    return f"topic-{hashlib.sha256(topic.encode()).hexdigest()[:24]}"


def topic_folder_column() -> Column:
    """Return a column expression that computes `topic_folder` for each row's topic."""
    return concat(lit("topic-"), substring(sha2("topic", 256), 1, 24))


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return the offset after the last message of each partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def commit_staged_files(
    storage: Storage, staging_folder: str, target_folder: str
) -> list[str]:
    """Move one write's files to `target_folder`. Their names differ only in partition, task and file numbers."""
    files = sorted(
        storage.data_files(staging_folder),
        key=lambda file: list(map(int, re.findall(r"\d+", file.name))),
    )
    return storage.move_in_order(
        (f"{staging_folder}/{file.name}" for file in files), target_folder
    )


class LogPublisher:
    """Appends to the message log at `path`. A log supports only one publisher at a time.

    Messages are assigned round-robin to their topic's partitions, in DataFrame order, and each
    partition continues from its end offset. Extra columns are stored alongside the envelope fields.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int, file_messages: int
    ):
        self._spark, self._storage = spark, Storage(spark)
        self._path = path
        self._partitions = partitions
        self._file_messages = file_messages
        if not self._storage.exists(f"{path}/{PUBLICATIONS_FOLDER}"):
            if is_stream_sink(spark, path) or any(self._storage.data_files(path)):
                raise ValueError(
                    f"{path} is an archive, whose readers wouldn't see what is published to it"
                )
            self._storage.make_folder(f"{path}/{PUBLICATIONS_FOLDER}")
        self._ends: Lookup | None = None
        self._files_after_ends: list[str] = []

    def send(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish messages. `label` is an idempotency key: each label is published at most once."""
        with ScratchScope() as scratch:
            self._publish(lambda: self._numbered(messages, scratch), label)

    def repeating(self, messages: DataFrame) -> Callable[[], None]:
        numbered_df = self._numbered(messages, ScratchScope())
        return lambda: self._publish(lambda: numbered_df)

    def _publish(
        self, get_numbered_df: Callable[[], DataFrame], label: str | None = None
    ) -> None:
        publication_folder = (
            f"{self._path}/{PUBLICATIONS_FOLDER}/{label or uuid.uuid4().hex}"
        )
        staging_folder = stage_once(
            self._spark,
            publication_folder,
            lambda path: self._write(get_numbered_df(), path),
        )
        for folder in self._storage.glob(f"{staging_folder}/folder=*"):
            target_folder = f"{self._path}/{folder.rpartition('=')[2]}"
            self._files_after_ends += commit_staged_files(
                self._storage, folder, target_folder
            )

    def _numbered(self, messages: DataFrame, scratch: ScratchScope) -> DataFrame:
        """Return a row per message and cycle, with `folder`, `file` and its per-topic index in the batch (`_place`)."""
        columns = [name for name in messages.columns if name != "cycles"]
        file_rows = self._file_messages
        cycles = col("cycles") if "cycles" in messages.columns else lit(1)
        row_id = monotonically_increasing_id()
        indexed_df = messages.withColumns(
            {"cycles": cycles.cast("long"), "_row": row_id}
        ).filter("cycles > 0")
        sorted_df = scratch.store(
            indexed_df.sortWithinPartitions("topic", "cycles", "_row").withColumn(
                "_row", row_id
            )
        )
        sorted_df = sorted_df.selectExpr(
            "*",
            f"_row - _row % {_ROW_IDS_PER_TASK} % greatest({file_rows} DIV cycles, 1) AS _segment",
        )

        def sum_preceding(expr: str) -> Column:
            return F.sum(F.expr(expr)).over(
                Window.partitionBy("topic").orderBy("_first")
            ) - F.expr(expr)

        # A row spans several files only if its cycle count exceeds the per-file row limit.
        segment_key = ["topic", "cycles", "_segment"]
        num_files_sql = f"(cycles + {file_rows - 1}) DIV {file_rows}"
        segment_sizes_df = sorted_df.groupBy(*segment_key).agg(
            count("*").alias("_size"), F.min("_row").alias("_first")
        )
        segment_columns = {
            "_start": sum_preceding("_size * cycles"),
            "file": sum_preceding(num_files_sql),
            "folder": topic_folder_column(),
        }
        segments = scratch.lookup(segment_sizes_df.withColumns(segment_columns))
        stats_df = segments.rows.selectExpr(
            "max(cycles)", "sum(_size * cycles)", "count(*)"
        )
        joined_df, (max_cycles, message_count, segment_count) = (
            segments.join(sorted_df, segment_key),
            stats_df.first(),
        )
        if (max_cycles or 1) == 1:
            return joined_df.selectExpr(
                *columns, "folder", "file", "_start + _row - _first AS _place"
            )

        num_tasks = max(
            math.ceil(message_count / file_rows),
            min(segment_count, self._spark.sparkContext.defaultParallelism),
        )
        return (
            joined_df.selectExpr(
                "*", f"explode(sequence(0L, {num_files_sql} - 1)) AS _lap"
            )
            .withColumn("file", col("file") + col("_lap"))
            .repartitionById(
                num_tasks,
                pmod(F.hash("topic") + col("file"), lit(num_tasks)).cast("int"),
            )
            .selectExpr(
                "*",
                f"explode(sequence(_lap * {file_rows}, least(cycles, (_lap + 1) * {file_rows}) - 1)) AS _cycle",
            )
            .selectExpr(
                *columns,
                "folder",
                "file",
                "_start + _cycle * _size + _row - _first AS _place",
            )
        )

    def _write(self, numbered_df: DataFrame, path: str) -> None:
        defaults = {
            "msg_timestamp": from_micros(lit(time.time_ns() // 1000)),
            "timestamp_type": lit(_TIMESTAMP_TYPE_CREATE_TIME),
            "msg_key": lit(None).cast("binary"),
        }
        extra_columns = [
            name
            for name in numbered_df.columns
            if name not in (*MESSAGE_FIELDS, "_place")
        ]
        filled_df = numbered_df.withColumns(
            {name: defaults[name] for name in defaults.keys() - numbered_df.columns}
        )
        writer = (
            self._addressed(filled_df)
            .select(*MESSAGE_FIELDS, *extra_columns)
            .write.options(**_PUBLISH_FILE_OPTIONS)
        )
        with scoped_settings(
            numbered_df.sparkSession, fanout_settings(_MAX_OPEN_FILES)
        ):
            writer.partitionBy("folder", "file").parquet(path)

    def _addressed(self, numbered_df: DataFrame) -> DataFrame:
        """Assign partitions and offsets. The round-robin starts at the partition that keeps the topic balanced."""
        position = col("_place")
        partitions = self._partitions
        if (end_offsets := self._current_ends()) is None:
            return numbered_df.withColumns(
                {
                    "msg_partition": (position % partitions).cast("int"),
                    "msg_offset": trunc_div(position, partitions),
                }
            )
        start_partitions_df = end_offsets.rows.groupBy("topic").agg(
            F.sum(col("next_offset") % partitions).alias("_turn")
        )
        joined_df = numbered_df.join(
            end_offsets.hinted(start_partitions_df), "topic", "left"
        )
        assigned_df = joined_df.withColumn(
            "msg_partition", ((position + zeroifnull("_turn")) % partitions).cast("int")
        )
        offset = zeroifnull("next_offset") + trunc_div(position, partitions)
        return end_offsets.join(assigned_df, PARTITION_KEY, "left").withColumn(
            "msg_offset", offset
        )

    def _current_ends(self) -> Lookup | None:
        """Return each partition's next offset, or None for an empty log. Only the first call scans every file."""
        reader = self._spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self._ends is None:
            if any(self._storage.data_files(self._path)):
                self._ends = Lookup(get_end_offsets(reader.parquet(self._path)))
        elif self._files_after_ends:
            previous_offsets = self._ends
            combined_df = previous_offsets.rows.unionByName(
                get_end_offsets(reader.parquet(*self._files_after_ends))
            )
            self._ends = Lookup(
                combined_df.groupBy(*PARTITION_KEY).agg(
                    F.max("next_offset").alias("next_offset")
                )
            )
            previous_offsets.discard()
        self._files_after_ends = []
        return self._ends
