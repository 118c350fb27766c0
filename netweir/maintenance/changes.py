"""Merge-on-read updates and deletes for file-based tables. Data files are only rewritten during compaction.

A change identifies rows by file path and row index, so duplicate rows remain distinct. Changes are applied
at read time. Once a partition has been rewritten its old files are no longer read, so the changes
that reference them stop applying atomically.

A read filters out the changed base rows and unions in the latest version of each updated row. Base rows
are joined only to bitmaps with one bit per row, so they aren't shuffled as long as the bitmaps can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    regexp_replace,
    struct,
    when,
)

from netweir.functions.times import flow_day
from netweir.maintenance.file_sets import (
    FileSet,
    partition_columns,
    extract_partition_name,
    decode_path,
)
from netweir.maintenance.upkeep import (
    CHANGES_DIR,
    MERGED_SUFFIX,
    Upkeep,
    list_pending_changes,
)
from netweir.models.labels import get_latest_verdicts
from netweir.plans.stored import Lookup, ScratchScope, MaterializedFrame
from netweir.schema import FLOW_FIELDS
from netweir.sources.datasets import load
from netweir.sources.storage import Outputs, Storage, exclusive
from netweir.workspace import Workspace

_ROW_POSITION_COLUMNS = ["_file", "_row"]
# Number of 64-bit words per bitmap block. The file path is stored once per block.
_BLOCK_WORDS = 128
_BLOCK = f"_row DIV {64 * _BLOCK_WORDS}"
_WORD = f"INT(_row DIV 64 % {_BLOCK_WORDS})"
_BIT = "INT(_row % 64)"


class _PendingChanges:
    """The changes stored in `folders`. Bitmaps and updates are computed once and are valid for any file set."""

    def __init__(self, spark: SparkSession, folders: list[str], scratch: ScratchScope):
        self.folders = folders
        self._rows = spark.read.parquet(*folders)
        self._scratch = scratch

    @cached_property
    def marks(self) -> Lookup:
        return self._scratch.lookup(_build_change_bitmaps(self._rows))

    @cached_property
    def updates(self) -> DataFrame:
        return self._scratch.store(_get_latest_updates(self._rows))


class MergeOnReadTable:
    """The table managed by `maintainer`, with its pending changes. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, maintainer: Upkeep):
        self._spark = spark
        self._upkeep = maintainer
        self._table = maintainer.table
        self._root = self._table.location(spark)
        self._changes = Outputs(spark, f"{self._root}/{CHANGES_DIR}")
        self._columns = [
            name
            for name in self._table.read(spark).columns
            if name not in self._table.partition_by
        ]
        self._last_read: _PendingChanges | None = None

    def read(self) -> DataFrame:
        """Read the table's current files with all committed changes applied."""
        # Data materialized by a read lives until the application ends, so all merges reuse it until the next change.
        scratch = ScratchScope()
        self._last_read = self._committed(scratch)
        return self._merged(scratch).drop(*_ROW_POSITION_COLUMNS)

    def update(self, update_fn: Callable[[DataFrame], DataFrame]) -> int:
        """Commit the rows that `update_fn` selects and modifies. Partition columns cannot be updated."""
        return self._commit(
            lambda df: update_fn(df).select(
                *_ROW_POSITION_COLUMNS, struct(*self._columns).alias("_new")
            )
        )

    def delete(self, filter_fn: Callable[[DataFrame], DataFrame]) -> int:
        """Commit deletes for the rows that `filter_fn` selects."""
        tombstone = when(lit(False), struct(*self._columns))
        return self._commit(
            lambda df: filter_fn(df).select(
                *_ROW_POSITION_COLUMNS, tombstone.alias("_new")
            )
        )

    def pending_partitions(self) -> list[str]:
        """Return the partitions whose current files have pending changes."""
        with ScratchScope() as scratch:
            if (changes := self._committed(scratch)) is None:
                return []
            path = decode_path(col("_path"))
            changed_df = changes.marks.rows.select(
                extract_partition_name(path, self._table),
                regexp_replace(path, "/[^/]*$", ""),
            )
            folders = changed_df.distinct().collect()
        storage = Storage(self._spark)
        existing_partitions = set(self._table.partitions(self._spark))
        return sorted(
            name
            for name, folder in folders
            if name in existing_partitions
            and storage.qualify(folder)
            == storage.qualify(self._table.partition_folder(self._spark, name))
        )

    def compact(self) -> None:
        """Rewrite only the partitions that have pending changes."""
        if partitions := self.pending_partitions():
            # The maintainer carries over files that a stream writes after this block, so they must not also be rewritten.
            with exclusive(self._spark, self._root):
                footer_counts_df = self._upkeep.snapshot(self._spark, partitions).totals
                file_set = replace(
                    self._upkeep.snapshot(self._spark, partitions, metadata=True),
                    totals=footer_counts_df,
                )
            with ScratchScope() as scratch:
                merged = _apply_changes(file_set, self._committed(scratch), scratch)
                self._upkeep.replace(
                    replace(merged, rows=merged.rows.drop(*_ROW_POSITION_COLUMNS)),
                    file_set.sizes(),
                )
        applied_changes = list_pending_changes(self._spark, self._root)
        self._changes.write_once(
            f"{self._next_number()}{MERGED_SUFFIX}", Storage(self._spark).make_folder
        )
        for label in applied_changes:
            self._changes.discard(label)
        self._upkeep.clean_up()

    def _commit(self, change_fn: Callable[[DataFrame], DataFrame]) -> int:
        sequence_number = self._next_number()
        with ScratchScope() as scratch:
            changes_df = change_fn(self._merged(scratch)).withColumn(
                "_change", lit(sequence_number)
            )
            folder = self._changes.write_once(
                str(sequence_number),
                changes_df.write.option("compression", "zstd").parquet,
            )
        layout = replace(self._table, file_format="parquet", partition_by=())
        return FileSet.within(
            self._spark, layout, changes_df.schema, {"": folder}
        ).row_counts([""])[""]

    def _next_number(self) -> int:
        return (
            max(
                (
                    int(label.removesuffix(MERGED_SUFFIX))
                    for label in self._changes.complete()
                ),
                default=0,
            )
            + 1
        )

    def _committed(self, scratch: ScratchScope) -> _PendingChanges | None:
        folders = list(list_pending_changes(self._spark, self._root).values())
        if self._last_read and self._last_read.folders == folders:
            return self._last_read
        return _PendingChanges(self._spark, folders, scratch) if folders else None

    def _merged(self, scratch: ScratchScope) -> DataFrame:
        # List the changes first so that none of them references a file newer than the file listing.
        changes = self._committed(scratch)
        return _apply_changes(
            FileSet.committed(self._spark, self._table, metadata=True), changes, scratch
        ).rows


def _apply_changes(
    file_set: FileSet, changes: _PendingChanges | None, scratch: ScratchScope
) -> FileSet:
    """Add row position columns to `file_set` and apply `changes` to its rows and partition row counts."""
    base_df = file_set.rows.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    ).drop("_metadata")
    if changes is None:
        return replace(file_set, rows=base_df)
    # Restrict updates to the same files as the base rows, or an intervening compaction would duplicate them.
    url = col("_metadata.file_path")
    partition_keys = file_set.layout.partition_by
    partition_values = partition_columns(
        decode_path(url), file_set.layout, base_df.schema
    )
    file_lookup = scratch.lookup(
        file_set.files.select(url.alias("_file"), *partition_values)
    )
    updated_df = file_lookup.join(changes.updates, "_file").select(base_df.columns)

    bitmaps_df = file_lookup.join(
        changes.marks.rows.withColumnRenamed("_path", "_file"), "_file"
    )
    counts_df = file_set.totals.union(
        bitmaps_df.select(*partition_keys, -col("_named"))
    ).union(updated_df.select(*partition_keys, lit(1)))
    totals_df = counts_df.groupBy(*partition_keys).agg(F.sum("count").alias("count"))
    return replace(
        file_set,
        rows=_filter_unchanged_rows(base_df, changes.marks).union(updated_df),
        totals=totals_df,
    )


def _get_latest_updates(changes_df: DataFrame) -> DataFrame:
    """Return the position and new values of each row whose latest change is an update."""
    # Few rows change twice, so sorting them for a partial aggregate before the shuffle would save nothing.
    latest_df = (
        changes_df.repartition(*_ROW_POSITION_COLUMNS)
        .groupBy(_ROW_POSITION_COLUMNS)
        .agg(F.max(struct("_change", "_new")).alias("_latest"))
    )
    return latest_df.filter("_latest._new IS NOT NULL").select(
        *_ROW_POSITION_COLUMNS, "_latest._new.*"
    )


def _build_change_bitmaps(changes_df: DataFrame) -> DataFrame:
    """Build a bitmap of changed rows for each affected file block, with the changed row count in `_named`."""
    return (
        changes_df.selectExpr(
            "_file AS _path",
            f"{_BLOCK} AS _block",
            f"{_WORD} AS _word",
            f"1L << {_BIT} AS _bit",
        )
        .groupBy("_path", "_block", "_word")
        .agg(bit_or("_bit").alias("_bits"))
        .groupBy("_path", "_block")
        .agg(
            map_from_entries(collect_list(struct("_word", "_bits"))).alias("_words"),
            F.sum(bit_count("_bits")).alias("_named"),
        )
        .withColumn(
            "_words",
            expr(
                "transform(sequence(0, array_max(map_keys(_words))), n -> nvl(_words[n], 0L))"
            ),
        )
    )


def _filter_unchanged_rows(base_df: DataFrame, bitmaps: Lookup) -> DataFrame:
    """Return the base rows that have not been updated or deleted."""
    is_changed = expr(
        f"_file = _path AND {_BLOCK} = _block AND getbit(get(_words, {_WORD}), {_BIT}) = 1"
    )
    return bitmaps.join(base_df, is_changed, "left_anti")


def apply_verdicts(table: MergeOnReadTable, verdicts_df: DataFrame) -> dict[str, int]:
    """Flag flows from or to malicious hosts, then delete unflagged flows from benign hosts. Return the row counts."""
    with ScratchScope() as scratch:
        host_lookup = scratch.lookup(verdicts_df.select("host", "malicious"))

        def with_verdict(df: DataFrame, ip_col: str) -> DataFrame:
            return host_lookup.join_spread(
                df, ip_col, "left", host_lookup.rows.toDF(ip_col, f"{ip_col}_malicious")
            )

        def flag_malicious_flows(df: DataFrame) -> DataFrame:
            joined_df = with_verdict(
                with_verdict(df.filter("NOT flagged"), "ip_src"), "ip_dst"
            )
            return joined_df.filter("ip_src_malicious OR ip_dst_malicious").withColumn(
                "flagged", lit(True)
            )

        def select_benign_flows(df: DataFrame) -> DataFrame:
            return with_verdict(df.filter("NOT flagged"), "ip_src").filter(
                "NOT ip_src_malicious"
            )

        return {
            "updated": table.update(flag_malicious_flows),
            "deleted": table.delete(select_benign_flows),
        }


def merge_on_read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply analyst verdicts to the stored flow table, and read it before and after compaction."""
    workspace = Workspace(spark, "merge_on_read_changes")
    base_table = workspace.table("flows", partition_by=("flow_day",))
    base_table.append(
        load(spark, data_dir, "flow_records").withColumns(
            {"flagged": lit(False), "flow_day": flow_day()}
        )
    )
    table = MergeOnReadTable(
        spark, Upkeep(base_table, grace_seconds=0, workspace=workspace)
    )
    workspace.report_figures(
        "changed_rows",
        apply_verdicts(
            table, get_latest_verdicts(load(spark, data_dir, "host_labels"))
        ),
    )

    def read_with_stage(stage: str) -> DataFrame:
        return table.read().select(
            lit(stage).alias("read_stage"), *FLOW_FIELDS, "flow_day", "flagged"
        )

    merged_df = MaterializedFrame(read_with_stage("merged")).rows
    table.compact()
    return merged_df.union(read_with_stage("compacted"))
