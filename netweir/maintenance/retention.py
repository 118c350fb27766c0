"""Enforce a retention period on tables partitioned by day."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from netweir.functions.times import flow_day
from netweir.sources.datasets import load
from netweir.sources.tables import Table, is_stream_sink
from netweir.workspace import Workspace

log = logging.getLogger(__name__)


def drop_expired_days(
    spark: SparkSession,
    table: Table,
    as_of: date,
    keep_days: int,
    workspace: Workspace | None = None,
) -> dict[date, int]:
    """Drop partitions dated more than `keep_days` before `as_of` and return the removed row count per day.

    Rows with a null `flow_day` are retained and no files are rewritten. The drop is a single catalog statement.
    Files of external and Iceberg tables are left for the storage owner to clean up. Dropping a managed table's
    partition also deletes its files, so a managed table is only accepted if it is in this run's `workspace`.
    """
    if keep_days < 0:
        raise ValueError(f"a retention period can't be {keep_days} days")
    if "flow_day" not in table.partition_by:
        raise ValueError(f"{table.identifier} is not partitioned by flow_day")
    if not table.is_iceberg:
        folder = table.location(spark)
        if is_stream_sink(spark, folder):
            raise ValueError(
                f"{table.identifier} takes its files from a stream's log; ingest it as a maintained table"
            )
        is_managed = spark.catalog.getTable(table.identifier).tableType == "MANAGED"
        if is_managed and not (workspace and workspace.holds(folder)):
            raise ValueError(
                f"dropping days of {table.identifier} would delete files that this run didn't write"
            )

    cutoff_date = as_of - timedelta(days=keep_days)
    expired_df = table.read(spark).filter(col("flow_day") < lit(cutoff_date))
    removed_counts = dict(sorted(expired_df.groupBy("flow_day").count().collect()))
    if removed_counts:
        spark.sql(build_drop_statement(table, list(removed_counts)))
    for day, row_count in removed_counts.items():
        log.info("removed %d rows of %s from %s", row_count, day, table.identifier)
    return removed_counts


def build_drop_statement(table: Table, days: list[date]) -> str:
    if table.is_iceberg:
        return f"DELETE FROM {table.identifier} WHERE flow_day <= DATE '{max(days)}'"
    partitions = ", ".join(f"PARTITION (flow_day = '{day}')" for day in days)
    return f"ALTER TABLE {table.identifier} DROP IF EXISTS {partitions}"


def expire_old_days(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 3, 10),
    keep_days: int = 5,
) -> DataFrame:
    """Write the flow table partitioned by day, drop expired partitions, and report the removed row count per day."""
    workspace = Workspace(spark, "expire_old_days")
    table = workspace.table("flows", partition_by=("flow_day",), managed=True)
    table.append(
        load(spark, data_dir, "flow_records").withColumn("flow_day", flow_day())
    )
    removed_counts = drop_expired_days(spark, table, as_of, keep_days, workspace)
    workspace.report_figures(
        "removed_rows",
        {day.isoformat(): row_count for day, row_count in removed_counts.items()},
    )
    return table.read(spark)
