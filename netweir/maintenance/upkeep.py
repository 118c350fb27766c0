"""Retention, compaction and cleanup for a file-based table while a stream keeps writing to it.

Each partition is rewritten to a new folder, then its catalog location is swapped in a single statement, so
catalog readers always see each row exactly once. The stream and the maintenance job hold the table lock
only for their catalog updates, and files that arrive during a rewrite are copied to the new location.

The stream must register its partitions (`Table.maintained`), and both must use the same catalog.
"""

from __future__ import annotations

import logging
import posixpath
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import batched
from typing import NamedTuple

from pyspark.sql import SparkSession

from netweir.maintenance.compaction import (
    PARTITIONS_PER_BATCH,
    TARGET_FILE_BYTES,
    rewrite_partitions,
)
from netweir.maintenance.file_sets import FileSet, FileSizeStats
from netweir.sources.storage import Outputs, Storage, exclusive
from netweir.sources.tables import (
    VERSIONS_FOLDER,
    Table,
    is_stream_sink,
    literal,
    partition_clause,
    parse_partition_values,
)
from netweir.workspace import Workspace

log = logging.getLogger(__name__)

# The directory of a table's numbered row changes, and the suffix marking all earlier changes as merged into its files.
CHANGES_DIR = "_changes"
MERGED_SUFFIX = "-folded"


def list_pending_changes(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the folders of row changes not yet merged into the table at `root`, keyed by label."""
    outputs = Outputs(spark, f"{root}/{CHANGES_DIR}").complete()
    last_merged = max(
        (
            int(label.removesuffix(MERGED_SUFFIX))
            for label in outputs
            if label.endswith(MERGED_SUFFIX)
        ),
        default=0,
    )
    return {
        label: folder
        for label, folder in outputs.items()
        if label.isdigit() and int(label) > last_merged
    }


class PartitionReport(NamedTuple):
    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


@dataclass
class Upkeep:
    """Runs retention, compaction and cleanup on a partitioned, external Parquet table.

    grace_seconds: how long replaced and expired files are retained for in-flight readers.
    workspace: the current run's workspace, if it created the table. Only its files are ever deleted. Other
        folders stay in `retired` for the storage owner to remove.
    """

    table: Table
    target_bytes: int = TARGET_FILE_BYTES
    grace_seconds: float = 3600
    workspace: Workspace | None = None
    retired: dict[str, float] = field(default_factory=dict)

    def run(
        self,
        spark: SparkSession,
        keep_days: int | None = None,
        as_of: date | None = None,
        force: bool = False,
    ) -> dict[str, PartitionReport]:
        """Drop partitions dated more than `keep_days` before `as_of`, and compact the rest as needed.

        `force` compacts all remaining partitions. Undated rows never expire. A row count mismatch or a missed
        target file size raises an error and leaves the affected partitions unchanged.
        """
        if keep_days is not None and (
            keep_days < 0 or "flow_day" not in self.table.partition_by
        ):
            raise ValueError(
                "retention needs a period that isn't negative, and a table partitioned by flow_day"
            )
        if list_pending_changes(spark, root := self._root(spark)):
            raise ValueError(
                f"{self.table.identifier} has row changes, which must be folded in first"
            )
        cutoff_day = (
            ""
            if keep_days is None
            else str((as_of or date.today()) - timedelta(days=keep_days))
        )
        reports = {}
        for partitions in batched(self.table.partitions(spark), PARTITIONS_PER_BATCH):
            with exclusive(spark, root):
                files = self.snapshot(spark, partitions)
            sizes = files.sizes()
            row_counts = files.row_counts(sizes)
            before = _get_row_and_file_counts(row_counts, sizes)
            expired = [
                name
                for name in partitions
                if (parse_partition_values(name).get("flow_day") or cutoff_day)
                < cutoff_day
            ]
            self._expire(spark, expired)
            after = {
                name: stats for name, stats in before.items() if name not in expired
            }
            if to_compact := {
                name: sizes[name]
                for name in after
                if force or not sizes[name].suits(self.target_bytes)
            }:
                # The rewrite was validated against these counts, so only files that arrived during it can add rows.
                files, appended_partitions = self.replace(files, to_compact, row_counts)
                after |= _get_row_and_file_counts(
                    row_counts | files.row_counts(appended_partitions), files.sizes()
                )
            reports |= {
                name: PartitionReport(
                    *before.get(name, (0, 0)), *after.get(name, (0, 0))
                )
                for name in partitions
            }
        self.clean_up()
        return reports

    def replace(
        self,
        source: FileSet,
        sizes: Mapping[str, FileSizeStats],
        row_counts: Mapping[str, int] | None = None,
    ) -> tuple[FileSet, set[str]]:
        """Rewrite the partitions in `sizes` from the rows of `source`, and swap in the new files.

        `row_counts` holds the row count per partition, if known. Returns the new files and the names of
        the partitions that were appended to during the rewrite.
        """
        spark = source.rows.sparkSession
        root, storage = self._root(spark), Storage(spark)
        version_folder = f"{root}/{VERSIONS_FOLDER}/{uuid.uuid4().hex}"
        rewrite_partitions(source, sizes, version_folder, self.target_bytes, row_counts)
        folders = {name: f"{version_folder}/{name}" for name in sizes}
        appended_partitions = set()
        with exclusive(spark, root):
            late_files = self.snapshot(spark, sizes).files.join(
                source.files, "path", "left_anti"
            )
            for name, path in late_files.select("partition", "path").collect():
                storage.copy(path, f"{folders[name]}/{posixpath.basename(path)}")
                appended_partitions.add(name)
            for name, new_location in folders.items():
                old_location = self.table.partition_folder(spark, name)
                storage.make_folder(new_location)
                spark.sql(
                    f"ALTER TABLE {self.table.identifier} {partition_clause(name)} SET LOCATION {literal(new_location)}"
                )
                self.retired[old_location] = time.time()
            return (
                FileSet.within(spark, self.table, source.rows.schema, folders),
                appended_partitions,
            )

    def clean_up(self) -> None:
        """Delete retired folders in this run's workspace whose grace period has elapsed."""
        for folder, retired_at in list(self.retired.items()):
            if (
                self.workspace
                and self.workspace.holds(folder)
                and time.time() - retired_at >= self.grace_seconds
            ):
                self.workspace.remove(folder)
                del self.retired[folder]

    def _expire(self, spark: SparkSession, partitions: list[str]) -> None:
        if not partitions:
            return
        with exclusive(spark, root := self._root(spark)):
            Storage(spark).make_folder(f"{root}/{VERSIONS_FOLDER}")
            folders = [self.table.partition_folder(spark, name) for name in partitions]
            spark.sql(
                f"ALTER TABLE {self.table.identifier} DROP {', '.join(map(partition_clause, partitions))}"
            )
        self.retired |= dict.fromkeys(folders, time.time())
        log.info("%s expired in %s", ", ".join(partitions), self.table.identifier)

    def snapshot(
        self, spark: SparkSession, partitions: Iterable[str], metadata: bool = False
    ) -> FileSet:
        """Return the current files of the given partitions."""
        folders = {
            name: self.table.partition_folder(spark, name) for name in partitions
        }
        return FileSet.within(
            spark,
            self.table,
            spark.table(self.table.identifier).schema,
            folders,
            metadata,
        )

    def _root(self, spark: SparkSession) -> str:
        table = self.table
        if table.is_iceberg or table.file_format != "parquet" or not table.partition_by:
            raise ValueError(
                f"{table.identifier} is not a partitioned table of Parquet files"
            )
        if spark.catalog.getTable(table.identifier).tableType == "MANAGED":
            raise ValueError(
                f"the catalog would delete files of {table.identifier} under its readers"
            )
        if is_stream_sink(spark, folder := table.location(spark)):
            raise ValueError(
                f"{table.identifier} takes its files from a stream's log; ingest it as a maintained table"
            )
        return folder


def _get_row_and_file_counts(
    row_counts: Mapping[str, int], sizes: Mapping[str, FileSizeStats]
) -> dict[str, tuple[int, int]]:
    return {name: (row_counts[name], stats.files) for name, stats in sizes.items()}
