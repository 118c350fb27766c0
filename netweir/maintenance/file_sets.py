"""Point-in-time snapshots of a table's files. The listing stays in Spark; only partition totals are collected."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    lit,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from netweir.session import scoped_settings
from netweir.sources.datasets import create_local_table
from netweir.sources.tables import (
    NULL_PARTITION,
    Table,
    is_stream_sink,
    parse_partition_values,
)

_LISTING_SCHEMA = "path STRING, length BIGINT, modificationTime TIMESTAMP"
_METADATA_SCHEMA = "_metadata STRUCT<file_path STRING, row_index BIGINT>"

# Only Spark's V2 Parquet source can push counts down to file footers, and only the V1 source exposes `_metadata`.
_V1_SOURCE_LIST_KEY = "spark.sql.sources.useV1SourceList"
_AGGREGATE_PUSHDOWN_CONF = {"spark.sql.parquet.aggregatePushdown": "true"}


class FileSizeStats(NamedTuple):
    files: int
    bytes: int
    largest: int

    def suits(self, target_bytes: int) -> bool:
        """Check that no file exceeds twice the target and files average at least half of it, allowing one extra file."""
        return (
            self.largest <= 2 * target_bytes
            and (self.files - 1) * target_bytes <= 2 * self.bytes
        )


def decode_path(url: Column) -> Column:
    """Decode a percent-encoded path reported by Spark."""
    return url_decode(F.replace(url, lit("+"), lit("%2B")))


def extract_partition_name(path: Column, layout: Table) -> Column:
    """Extract the partition name from a file path. The name is empty for an unpartitioned table."""
    depth = len(layout.partition_by)
    return array_join(F.slice(split(path, "/"), -depth - 1, depth), "/")


def partition_columns(path: Column, layout: Table, schema: StructType) -> list[Column]:
    """Parse typed partition column values from a file path."""
    segments = split(extract_partition_name(path, layout), "/")
    values = {
        name: substring_index(segments[index], "=", -1)
        for index, name in enumerate(layout.partition_by)
    }
    return [
        when(value != NULL_PARTITION, decode_path(value))
        .cast(schema[name].dataType)
        .alias(name)
        for name, value in values.items()
    ]


@dataclass(frozen=True)
class FileSet:
    """A snapshot of `files`, each with its `partition`, and the `rows` they contain. Unaffected by later commits.

    `totals` holds the partition columns and the row `count` of each partition.
    """

    layout: Table
    rows: DataFrame
    files: DataFrame
    totals: DataFrame

    @classmethod
    def committed(
        cls, spark: SparkSession, table: Table, metadata: bool = False
    ) -> FileSet:
        """Snapshot the files currently visible to readers, excluding those from uncommitted micro-batches."""
        folders = {"": table.location(spark)}
        if table.partition_by and not is_stream_sink(spark, folders[""]):
            folders = {
                name: table.partition_folder(spark, name)
                for name in table.partitions(spark)
            }
        return cls.within(
            spark, table, spark.table(table.identifier).schema, folders, metadata
        )

    @classmethod
    def within(
        cls,
        spark: SparkSession,
        layout: Table,
        schema: StructType,
        folders: Mapping[str, str],
        metadata: bool = False,
    ) -> FileSet:
        """Snapshot the files in `folders`, keyed by partition name. An empty name denotes the table root.

        If `metadata` is set, the rows and files keep Spark's `_metadata` column with the file path and row index.
        """
        folders_by_base_path = defaultdict(list)
        for name, folder in folders.items():
            folders_by_base_path[folder.removesuffix(name)].append(folder)

        def read_folders(
            reader: DataFrameReader, fields: StructType
        ) -> list[DataFrame]:
            read_schema = (
                StructType([*fields, *StructType.fromDDL(_METADATA_SCHEMA)])
                if metadata
                else fields
            )
            dfs = [
                reader.load(paths, basePath=base_path).select(read_schema.names)
                for base_path, paths in folders_by_base_path.items()
            ]
            return dfs or [create_local_table(spark, [], read_schema)]

        # List the files first so that the scan covers every listed file, even if more arrive in between.
        listing_df = reduce(
            DataFrame.union,
            read_folders(
                spark.read.format("binaryFile"), StructType.fromDDL(_LISTING_SCHEMA)
            ),
        )
        files_df = listing_df.withColumn("path", decode_path(col("path")))
        with scoped_settings(spark, {} if metadata else {_V1_SOURCE_LIST_KEY: ""}):
            scans = read_folders(
                spark.read.format(layout.provider).schema(schema), schema
            )
        rows_df = reduce(DataFrame.union, scans)
        # Count each scan separately, since a count over the union would not be pushed down to the footers.
        totals_df = reduce(
            DataFrame.union,
            [scan.groupBy(*layout.partition_by).count() for scan in scans],
        )
        return cls(
            layout,
            rows_df,
            files_df.withColumn(
                "partition", extract_partition_name(col("path"), layout)
            ),
            totals_df,
        )

    def holds(self, partition: str) -> Column:
        """Return a predicate that matches the rows in `partition`."""
        values = parse_partition_values(partition)
        dtypes = dict(self.rows.dtypes)
        predicates = [
            col(column).eqNullSafe(lit(value).cast(dtypes[column]))
            for column, value in values.items()
        ]
        return reduce(operator.and_, predicates, lit(True))

    def per_partition(self, values: Mapping[str, int | str]) -> Column:
        """Return a column that maps each row's partition to its entry in `values`."""
        return coalesce(
            *[when(self.holds(name), value) for name, value in values.items()]
        )

    def only(self, partitions: Collection[str]) -> FileSet:
        predicate = reduce(operator.or_, map(self.holds, partitions))
        files_df = self.files.filter(col("partition").isin(*partitions))
        return replace(
            self,
            rows=self.rows.filter(predicate),
            files=files_df,
            totals=self.totals.filter(predicate),
        )

    def sizes(self) -> dict[str, FileSizeStats]:
        stats_df = self.files.groupBy("partition").agg(
            count("*"), F.sum("length"), F.max("length")
        )
        return {
            name: FileSizeStats(*stats) for name, *stats in sorted(stats_df.collect())
        }

    def row_counts(self, partitions: Collection[str]) -> dict[str, int]:
        """Count the rows in each of `partitions`. For Parquet files without `metadata`, only the footers are read."""
        if not partitions:
            return {}
        counts_df = self.only(partitions).totals.select(
            self.per_partition({name: name for name in partitions}), "count"
        )
        with scoped_settings(self.rows.sparkSession, _AGGREGATE_PUSHDOWN_CONF):
            counts = dict(counts_df.collect())
        # The pushed-down count is null for an empty table.
        return {name: counts.get(name) or 0 for name in partitions}
