"""Demonstrate write distribution and file format trade-offs on the full flow table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from netweir.functions.numbers import total
from netweir.functions.times import flow_day
from netweir.sources.datasets import load
from netweir.sources.tables import DISTRIBUTIONS, Table
from netweir.workspace import Workspace


def compute_partition_totals(spark: SparkSession, table: Table) -> DataFrame:
    """Compute row, packet, byte and data file totals for each partition of a file-based table."""
    metrics = {
        "row_count": count("*"),
        "total_packets": total("packets"),
        "total_bytes": total("bytes"),
    }
    grouped_by_file = table.read(spark).groupBy(
        *table.partition_by, "_metadata.file_name"
    )
    file_totals_df = grouped_by_file.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return file_totals_df.groupBy(*table.partition_by).agg(
        *[F.sum(name).alias(name) for name in metrics], count("*").alias("file_count")
    )


def write_distribution_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flow table partitioned by day with each distribution mode, and compare file counts per partition."""
    workspace = Workspace(spark, "write_distribution_modes")
    flows_df = load(spark, data_dir, "flow_records").withColumn("flow_day", flow_day())
    reports = []
    for mode in DISTRIBUTIONS:
        table = workspace.table(
            f"flows_{mode}", partition_by=("flow_day",), distribution=mode
        )
        table.append(flows_df)
        reports.append(
            compute_partition_totals(spark, table).select(
                lit(mode).alias("write_mode"), "*"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def avro_file_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flow table as Avro container files (faster to write, slower to query) and read it back."""
    table = Workspace(spark, "avro_file_write").table("flows", file_format="avro")
    table.append(load(spark, data_dir, "flow_records"))
    return table.read(spark)
