"""Compact small files into larger ones, in bounded batches of partitions. The source is never modified."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Mapping
from dataclasses import replace
from itertools import accumulate, batched

from pyspark.sql import DataFrame, SparkSession

from netweir.maintenance.file_sets import FileSet, FileSizeStats
from netweir.session import scoped_settings
from netweir.sources.storage import ManagedFolder, Storage
from netweir.sources.tables import Table, fanout_settings, salt_column

TARGET_FILE_BYTES = 128 << 20
PARTITIONS_PER_BATCH = 32

_MAX_PASSES = 3
_TRIAL_FRACTION = 1 / 4


class RowCountMismatchError(RuntimeError):
    """The row count of the rewritten files does not match the source."""


class TargetFileSizeError(RuntimeError):
    """The rewrite could not produce files close to the target size."""


def rewrite_partitions(
    source: FileSet,
    sizes: Mapping[str, FileSizeStats],
    folder: str,
    target_bytes: int,
    row_counts: Mapping[str, int] | None = None,
) -> None:
    """Rewrite the partitions in `sizes` to a new folder as zstd Parquet files of about `target_bytes`.

    Each partition is published atomically once its row count and file sizes have been validated.
    A partition that compresses very differently from the estimate is retried, and an error is raised if
    every attempt misses the target. Pass precomputed `row_counts` to avoid counting the source again.
    """
    spark = source.rows.sparkSession
    parent = posixpath.dirname(folder)
    for partitions in batched(sizes, PARTITIONS_PER_BATCH):
        source_counts = (
            source.row_counts(partitions)
            if row_counts is None
            else {name: row_counts[name] for name in partitions}
        )
        pending_sizes = {name: sizes[name].bytes for name in partitions}
        compression_ratio = 1.0
        if max(pending_sizes.values()) > target_bytes and (
            total_rows := sum(source_counts.values())
        ):
            compression_ratio = _trial(
                source.only(partitions),
                sum(pending_sizes.values()) / total_rows,
                parent,
                target_bytes,
            )
        for attempt in range(_MAX_PASSES):
            with ManagedFolder(spark, parent, "_attempt") as staging_dir:
                written = _write(
                    source.only(pending_sizes),
                    pending_sizes,
                    target_bytes * compression_ratio,
                    f"{staging_dir}/rows",
                    attempt,
                )
                if (
                    mismatches := written.row_counts(pending_sizes).items()
                    - source_counts.items()
                ):
                    raise RowCountMismatchError(
                        f"{source.layout.identifier} has {source_counts}, but its rewrite {dict(mismatches)}"
                    )
                actual_sizes, compression_ratio = written.sizes(), 1.0
                pending_sizes = {
                    name: size.bytes
                    for name, size in actual_sizes.items()
                    if not size.suits(target_bytes)
                }
                for name in actual_sizes.keys() - pending_sizes.keys():
                    Storage(spark).move(
                        f"{staging_dir}/rows/{name}", f"{folder}/{name}".rstrip("/")
                    )
            if not pending_sizes:
                break
        else:
            raise TargetFileSizeError(
                f"{source.layout.identifier} gives {actual_sizes}, not files of {target_bytes} bytes"
            )


def _trial(
    source: FileSet, bytes_per_row: float, parent: str, target_bytes: int
) -> float:
    """Estimate the source-to-output size ratio by writing a sample, since small files compress poorly."""
    sample_size = math.ceil(_TRIAL_FRACTION * target_bytes / bytes_per_row)
    with ManagedFolder(source.rows.sparkSession, parent, "_trial") as folder:
        written = _write_parquet(
            source, source.rows.coalesce(1).limit(sample_size), f"{folder}/rows"
        )
        return (
            sample_size
            * bytes_per_row
            / sum(size.bytes for size in written.sizes().values())
        )


def _write(
    source: FileSet,
    sizes: Mapping[str, int],
    bytes_per_file: float,
    folder: str,
    attempt: int,
) -> FileSet:
    """Write one file per `bytes_per_file` of each partition's size, using one task per file."""
    if not source.layout.partition_by and not attempt:
        # Spark's scan bin-packs files into tasks of a given size, which avoids a shuffle.
        scan_conf = {
            "maxPartitionBytes": math.ceil(bytes_per_file),
            "openCostInBytes": 0,
            "minPartitionNum": 1,
        }
        with scoped_settings(
            source.rows.sparkSession,
            {f"spark.sql.files.{key}": value for key, value in scan_conf.items()},
        ):
            return _write_parquet(source, source.rows, folder)
    file_counts = {
        name: max(1, round(size / bytes_per_file)) for name, size in sizes.items()
    }
    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    task_id = source.per_partition(dict(zip(file_counts, task_offsets))) + salt_column(
        source.rows, source.per_partition(file_counts)
    )
    return _write_parquet(
        source, source.rows.repartitionById(num_tasks, task_id), folder
    )


def _write_parquet(source: FileSet, rows: DataFrame, folder: str) -> FileSet:
    layout = replace(source.layout, file_format="parquet")
    # Without fanout, Spark would buffer a whole file's rows uncompressed just to sort them by a constant partition key.
    with scoped_settings(rows.sparkSession, fanout_settings()):
        layout.write_files(rows, folder)
    return FileSet.within(rows.sparkSession, layout, rows.schema, {"": folder})


def compact_table(
    spark: SparkSession,
    source: Table,
    target: Table,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Copy `source` into the new Parquet table `target`, in files of about `target_bytes`."""
    if target.file_format != "parquet" or target.partition_by != source.partition_by:
        raise ValueError(
            "the target of a compaction is a Parquet table that is partitioned like its source"
        )
    storage = Storage(spark)
    file_set = FileSet.committed(spark, source)
    folder = target.ensure_database(spark)
    if folder is None or spark.catalog.tableExists(target.identifier):
        target.ensure(spark, file_set.rows.schema)
        folder = target.location(spark)
    if any(storage.data_files(folder)):
        raise ValueError(f"{target.identifier} has rows already")
    if sizes := file_set.sizes():
        with ManagedFolder(
            spark, posixpath.dirname(folder), "_compaction"
        ) as staging_dir:
            rewrite_partitions(file_set, sizes, f"{staging_dir}/rows", target_bytes)
            (storage.move_data_files if storage.exists(folder) else storage.move)(
                f"{staging_dir}/rows", folder
            )
    target.ensure(spark, file_set.rows.schema)
    target.add_partitions(spark, filter(None, sizes), folder)
