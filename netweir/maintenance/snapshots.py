"""Plan snapshot expiry and manifest rewrites, and audit data files, using a warehouse's commit history.

A snapshot's entries list only the files it adds or removes. The full file list per snapshot is never built,
as it would grow as O(snapshots * files). Each file's latest lifespan in a table is sufficient.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr, lit, struct, when

from netweir.functions.numbers import trunc_div
from netweir.plans.running import (
    max_before,
    sum_before,
    with_range_chunks,
    with_running_aggregates,
)
from netweir.plans.stored import Lookup, MaterializedFrame
from netweir.sources.datasets import load
from netweir.workspace import Workspace

AUDIT_TIME = datetime(2025, 3, 10)
_SNAPSHOT_ORDER = ["committed_at", "snapshot_id"]
_FILE_KEY = ["table_name", "file_path"]


def _days_before(timestamp: datetime, days: float) -> Column:
    return lit(str(timestamp - timedelta(days=days))).cast("timestamp_ntz")


def get_latest_file_lifespans(
    snapshots_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Return the latest `added_by` snapshot and the subsequent `removed_by` snapshot, if any, per table and file."""
    snapshot_lookup = Lookup(
        snapshots_df.select(
            "snapshot_id", "table_name", struct(*_SNAPSHOT_ORDER).alias("at")
        )
    )
    history_df = snapshot_lookup.join_spread(entries_df, "snapshot_id")
    latest_additions = Lookup(
        history_df.filter("added").groupBy(_FILE_KEY).agg(F.max("at").alias("since"))
    )
    removals_df = latest_additions.join_spread(
        history_df.filter("NOT added"), _FILE_KEY
    ).filter("at > since")
    grouped_by_file = latest_additions.rows.unionByName(
        removals_df.select(*_FILE_KEY, "at"), allowMissingColumns=True
    ).groupBy(_FILE_KEY)
    lifespan_bounds = F.max("since")["snapshot_id"].alias("added_by"), F.min("at")[
        "snapshot_id"
    ].alias("removed_by")
    return MaterializedFrame(grouped_by_file.agg(*lifespan_bounds)).rows


def plan_expiry(
    snapshots_df: DataFrame,
    entries_df: DataFrame,
    files_df: DataFrame,
    as_of: datetime = AUDIT_TIME,
    keep_days: float = 5,
) -> DataFrame:
    """List expired snapshots with their deletable files: those last used by them in their table and by no retained one.

    A table's current snapshot never expires. A snapshot with no deletable files gets one row with a null `file_path`.
    """
    chunked_df = with_range_chunks(
        snapshots_df.select("table_name", *_SNAPSHOT_ORDER),
        ["table_name", *_SNAPSHOT_ORDER],
    )
    with_previous_df = with_running_aggregates(
        chunked_df,
        ["table_name"],
        _SNAPSHOT_ORDER,
        "chunk",
        before=max_before(struct(*_SNAPSHOT_ORDER)),
    )
    superseded_df = with_previous_df.selectExpr(
        "snapshot_id AS removed_by", "table_name", "before.*"
    )
    expired_lookup = Lookup(
        superseded_df.filter(col("committed_at") < _days_before(as_of, keep_days))
    )

    # Retained snapshots are a table's latest, so a file is needed if and only if the last snapshot to use it is retained.
    lifespans_df = expired_lookup.join_spread(
        get_latest_file_lifespans(snapshots_df, entries_df),
        ["table_name", "removed_by"],
        "left",
    )
    deletable_df = lifespans_df.join(
        lifespans_df.filter("snapshot_id IS NULL").select("file_path"),
        "file_path",
        "left_anti",
    )
    with_sizes_df = deletable_df.join(
        files_df.select("file_path", "size_bytes"), "file_path", "left"
    )
    plan_df = MaterializedFrame(
        with_sizes_df.select(
            "table_name", "snapshot_id", "committed_at", "file_path", "size_bytes"
        )
    ).rows
    without_files_df = expired_lookup.rows.drop("removed_by").join(
        plan_df.select("snapshot_id").distinct(), "snapshot_id", "left_anti"
    )
    return plan_df.unionByName(without_files_df, allowMissingColumns=True)


def plan_manifests(
    snapshots_df: DataFrame,
    entries_df: DataFrame,
    files_df: DataFrame,
    manifest_files: int = 100,
) -> DataFrame:
    """Assign each table's live files, ordered by day, to manifests of `manifest_files` files, numbered from 0."""
    live_files_df = get_latest_file_lifespans(snapshots_df, entries_df).filter(
        "removed_by IS NULL"
    )
    sort_keys = ["flow_day", "file_path"]
    chunked_df = with_range_chunks(
        live_files_df.join(files_df.select(sort_keys), "file_path", "left"),
        ["table_name", *sort_keys],
    )
    indexed_df = with_running_aggregates(
        chunked_df, ["table_name"], sort_keys, "chunk", place=sum_before(lit(1))
    )
    return indexed_df.select(
        *_FILE_KEY,
        "flow_day",
        "added_by",
        trunc_div("place", manifest_files).alias("manifest_no"),
    )


def audit_files(
    snapshots_df: DataFrame,
    entries_df: DataFrame,
    files_df: DataFrame,
    as_of: datetime = AUDIT_TIME,
    grace_days: float = 3,
) -> DataFrame:
    """Flag never-referenced files as `orphan` (`recent` within the grace period) and unlisted live files as `missing`."""
    needed_by = F.min(when(col("removed_by").isNull(), col("table_name"))).alias(
        "needed_by"
    )
    referenced_df = (
        get_latest_file_lifespans(snapshots_df, entries_df)
        .groupBy("file_path")
        .agg(needed_by, lit(True).alias("used"))
    )
    unreferenced_finding = when(
        col("written_at") < _days_before(as_of, grace_days), "orphan"
    ).otherwise("recent")
    finding = when(col("used").isNull(), unreferenced_finding).when(
        expr("listed IS NULL AND needed_by IS NOT NULL"), "missing"
    )
    joined_df = files_df.withColumn("listed", lit(True)).join(
        referenced_df, "file_path", "full"
    )
    findings_df = joined_df.withColumns(
        {"finding": finding, "table_name": coalesce("table_name", "needed_by")}
    )
    return findings_df.filter("finding IS NOT NULL").select(
        "file_path", "finding", "table_name", "size_bytes", "written_at"
    )


def _load_snapshot_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, name)
        for name in ("table_snapshots", "snapshot_files", "data_files")
    ]


def snapshot_expiry_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    keep_days: float = 5,
) -> DataFrame:
    """List the snapshots past the retention period and the data files that can be deleted once they expire."""
    return plan_expiry(*_load_snapshot_history(spark, data_dir), as_of, keep_days)


def manifest_rewrite_plan(
    spark: SparkSession, data_dir: str, manifest_files: int = 100
) -> DataFrame:
    """Plan consolidated manifests for each table, ordered by day, and report the manifest counts before and after."""
    plan_df = MaterializedFrame(
        plan_manifests(*_load_snapshot_history(spark, data_dir), manifest_files)
    ).rows
    counts = count_distinct("added_by").alias("manifests_before"), (
        F.max("manifest_no") + 1
    ).alias("manifests_after")
    Workspace(spark, "manifest_rewrite_plan").report(
        "manifests", plan_df.groupBy("table_name").agg(*counts)
    )
    return plan_df


def orphan_file_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AUDIT_TIME,
    grace_days: float = 3,
) -> DataFrame:
    """Find orphan files left by failed commits and live files that are missing from storage."""
    return audit_files(*_load_snapshot_history(spark, data_dir), as_of, grace_days)
