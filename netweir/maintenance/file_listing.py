"""Small-file analysis and compaction planning based on a warehouse's data file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from netweir.functions.numbers import trunc_div, ceil_div, total
from netweir.maintenance.compaction import TARGET_FILE_BYTES
from netweir.plans.percentiles import percentile, rank_distinct_values
from netweir.plans.running import sum_before, with_range_chunks, with_running_aggregates
from netweir.plans.stored import Lookup
from netweir.sources.datasets import load


def _is_small(target_bytes: int) -> Column:
    """Return a predicate for rewrite candidates: files below 75% of the target size."""
    return col("size_bytes") < target_bytes * 3 // 4


def plan_rewrites(
    files_df: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Pack the small files of each partition and format, oldest first, into groups of about `target_bytes`."""
    group_keys = ["table_name", "flow_day", "file_format"]
    sort_keys = ["written_at", "file_path"]
    small_files_df = files_df.filter(
        (col("size_bytes") >= 0) & _is_small(target_bytes)
    ).select(*group_keys, *sort_keys, "size_bytes")
    packed_df = (
        with_running_aggregates(
            with_range_chunks(small_files_df, group_keys + sort_keys),
            group_keys,
            sort_keys,
            "chunk",
            before=sum_before("size_bytes"),
        )
        .withColumn("group_no", trunc_div("before", target_bytes))
        .withColumn("group", struct(*group_keys, "group_no"))
    )
    group_totals_df = packed_df.groupBy("group").agg(
        count("*").alias("group_files"), F.sum("size_bytes").alias("group_bytes")
    )
    return (
        Lookup(group_totals_df)
        .join(packed_df, "group")
        .selectExpr(
            "file_path",
            *group_keys,
            "group_no",
            "group_files",
            "group_bytes",
            "group_files > 1 AS needs_rewrite",
        )
    )


def summarise_partitions(
    files_df: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Summarise file counts and sizes per table and day, including the surplus over the target file count."""
    partition_keys = ["table_name", "flow_day"]
    ranked_sizes_df = rank_distinct_values(
        files_df, partition_keys, "size_bytes", total("record_count").alias("records")
    )
    summary_df = ranked_sizes_df.groupBy(*partition_keys).agg(
        F.sum("occurrences").alias("file_count"),
        total(when(_is_small(target_bytes), col("occurrences"))).alias("small_files"),
        F.sum(col("size_bytes") * col("occurrences")).alias("total_bytes"),
        F.sum("records").alias("known_records"),
        percentile("size_bytes", 50).alias("median_bytes"),
    )
    target_files = greatest(ceil_div("total_bytes", target_bytes), lit(1))
    surplus_files = greatest(col("file_count") - target_files, lit(0))
    return summary_df.withColumns(
        {"target_files": target_files, "surplus_files": surplus_files}
    )


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the warehouse's small files to rewrite groups."""
    return plan_rewrites(load(spark, data_dir, "data_files"))


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report small-file statistics per table and day, for tuning triggers and scheduling compaction."""
    return summarise_partitions(load(spark, data_dir, "data_files"))
