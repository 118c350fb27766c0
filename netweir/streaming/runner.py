"""Start streaming queries with exactly-once writes across restarts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from netweir.session import with_cloned_session, scoped_settings, get_unset_defaults
from netweir.sources.storage import Storage
from netweir.sources.tables import Table, is_stream_sink
from netweir.sources.versioned import VersionedTable

_STREAM_ID_MARKER = "_stream_id"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Late records are never dropped, so state is kept on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint file manager spawns several processes per file.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


class CheckpointMismatchError(RuntimeError):
    """Raised when a checkpoint does not match its sink, which would skip or duplicate rows."""


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a stream that either stops once caught up or runs until stopped."""

    checkpoint: str
    until_caught_up: bool = False
    interval_seconds: float = 60

    @property
    def trigger(self) -> dict[str, object]:
        if self.until_caught_up:
            return {"availableNow": True}
        return {"processingTime": f"{int(self.interval_seconds * 1000)} milliseconds"}

    def state_folder(self, name: str) -> str:
        """Return the path of a state table stored under the checkpoint."""
        return f"{self.checkpoint}/tables/{name}"


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def append_stream(
    df: DataFrame, table: Table, run: StreamRun, batch_column: str | None = None
) -> StreamingQuery:
    """Append a stream to a table, creating the table if it does not exist.

    Uses Spark's built-in sink where possible. That sink would hide the existing rows of a file-based
    table, does not repartition by or register table partitions, and does not expose the batch ID for
    `batch_column`. Those cases fall back to `append_batches`.
    """
    spark = df.sparkSession
    if (
        batch_column
        or not table.is_iceberg
        and (table.maintained or table.distribution == "hash")
    ):
        return append_batches(df, table, run, batch_column)
    sink_folders = _ensure_sink(table, df)
    if any(_has_plain_files(spark, path) for path in sink_folders):
        return append_batches(df, table, run)

    if table.stream_settings:
        # On every batch, the file sink reads these settings from the session that started it.
        df = with_cloned_session(df, table.stream_settings)
    with _stream_writer(df, run, sink_folders) as writer:
        writer = writer.format(table.provider).options(**table.stream_options)
        return writer.partitionBy(*table.partition_by).toTable(table.identifier)


def append_batches(
    source: DataFrame,
    table: Table,
    run: StreamRun,
    batch_column: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    split_batch: Callable[
        [DataFrame], AbstractContextManager[Iterable[DataFrame]]
    ] = lambda df: nullcontext([df]),
) -> StreamingQuery:
    """Apply `transform` to each batch of a stream and append the result idempotently under its batch label.

    `split_batch` may split one micro-batch into several batches and must produce the same ones on a retry.
    They are numbered and committed sequentially.
    """
    storage = Storage(source.sparkSession)
    marker_folder = f"{run.checkpoint}/surplus_batches"

    def prepare_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return transform(batch).withColumns(
            {batch_column: lit(batch_id).cast("long")} if batch_column else {}
        )

    def process_batch(micro_batch: DataFrame, trigger_id: int) -> None:
        # A `<trigger_id>-<extra>` marker records how many extra batches splitting has produced up to that trigger.
        markers = [
            map(int, path.rpartition("/")[2].split("-"))
            for path in storage.glob(f"{marker_folder}/*-*")
        ]
        first_id = batch_id = trigger_id + max(
            (extra for marker_id, extra in markers if marker_id < trigger_id), default=0
        )
        with split_batch(micro_batch) as batches:
            for batch_id, batch in enumerate(batches, first_id):
                table.append_once(prepare_batch(batch, batch_id), batch_label(batch_id))
        if batch_id > first_id:
            storage.make_folder(f"{marker_folder}/{trigger_id}-{batch_id - trigger_id}")

    _ensure_sink(table, prepare_batch(source, 0))
    return for_each_batch(
        source, process_batch, run, [table.location(source.sparkSession)]
    )


def _ensure_sink(table: Table, df: DataFrame) -> list[str]:
    """Create the table or validate its schema. Return its location in a list, or an empty list for Iceberg."""
    spark = df.sparkSession
    table.ensure(spark, df.schema)
    if dict((target_df := spark.table(table.identifier)).dtypes) != dict(df.dtypes):
        raise ValueError(
            f"{table.identifier} has columns {target_df.dtypes}, not {df.dtypes}"
        )
    return [] if table.is_iceberg else [table.location(spark)]


def append_to_folder(
    df: DataFrame, folder: str, options: Mapping[str, str], run: StreamRun
) -> StreamingQuery:
    """Append a stream to a Parquet folder that is not registered in a catalog."""
    if _has_plain_files(df.sparkSession, folder):
        raise ValueError(
            f"{folder} has files already, which a stream's own would hide from readers"
        )
    with _stream_writer(df, run, [folder]) as writer:
        return writer.format("parquet").options(**options).start(folder)


def upsert_stream(
    changes: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the groups that each batch changes."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch is already committed, but it must still be evaluated to update Spark's state store.
            batch.write.format("noop").mode("append").save()
        else:
            table.apply(batch, batch_id)

    return for_each_batch(changes, upsert, run, [table.folder], output_mode="update")


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    run: StreamRun,
    sinks: Sequence[str],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each batch. `sinks` are the folders where it deduplicates writes by batch ID."""
    with _stream_writer(df, run, sinks) as writer:
        return writer.outputMode(output_mode).foreachBatch(process_batch).start()


@contextmanager
def _stream_writer(
    df: DataFrame, run: StreamRun, sinks: Sequence[str]
) -> Iterator[DataStreamWriter]:
    spark = df.sparkSession
    _bind_sinks_to_checkpoint(spark, run.checkpoint, sinks)
    is_mounted = Storage(spark).qualify(run.checkpoint).startswith("file:")
    with scoped_settings(
        spark,
        get_unset_defaults(
            spark,
            _ROCKSDB_STATE_SETTINGS
            | (_MOUNTED_CHECKPOINT_SETTINGS if is_mounted else {}),
        ),
    ):
        yield df.writeStream.option("checkpointLocation", run.checkpoint).trigger(
            **run.trigger
        )


def _bind_sinks_to_checkpoint(
    spark: SparkSession, checkpoint: str, sinks: Sequence[str]
) -> None:
    """Write a shared stream ID to a checkpoint and its sinks on first start, and validate it on restarts.

    A new checkpoint restarts batch IDs at 0, so a sink that has already committed those IDs would
    silently skip the batches.
    """
    storage = Storage(spark)
    stream_id = storage.read_text(f"{checkpoint}/{_STREAM_ID_MARKER}")
    has_progress = bool(storage.glob(f"{checkpoint}/offsets/[0-9]*"))
    owner_ids = {
        sink: storage.read_text(f"{sink}/{_STREAM_ID_MARKER}") for sink in sinks
    }
    for sink, owner_id in owner_ids.items():
        if owner_id is None and has_progress:
            raise CheckpointMismatchError(
                f"the batches recorded in {checkpoint} were not written to {sink}"
            )
        if owner_id != stream_id if owner_id else is_stream_sink(spark, sink):
            raise CheckpointMismatchError(
                f"{sink} is written by a stream with another checkpoint than {checkpoint}"
            )

    if stream_id is None:
        stream_id = uuid.uuid4().hex
        storage.write_text(f"{checkpoint}/{_STREAM_ID_MARKER}", stream_id)
    for sink, owner_id in owner_ids.items():
        if owner_id is None:
            storage.write_text(f"{sink}/{_STREAM_ID_MARKER}", stream_id)


def _has_plain_files(spark: SparkSession, folder: str) -> bool:
    return not is_stream_sink(spark, folder) and bool(
        Storage(spark).glob(f"{folder}/[^_.]*")
    )
