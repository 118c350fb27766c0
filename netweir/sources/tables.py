"""Catalog table creation, partitioning and appends."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from netweir.plans.stored import cached
from netweir.session import parallelism, scoped_settings
from netweir.sources.datasets import create_local_table
from netweir.sources.storage import Storage, exclusive, stage_once

TABLE_FORMATS = ("files", "iceberg")
DISTRIBUTIONS = ("none", "hash")

# Spark core can read and write Avro files, but only the optional Avro module registers the short name.
FILE_FORMATS = {
    "parquet": "parquet",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}

# zstd level 1 compresses flow records as well as the default, and timestamp cardinality is too high for dictionary
# encoding. The other string columns are unsorted, so min/max statistics would not help with data skipping.
_TIMESTAMP_STRING_COLUMNS = ("timestamp_start", "timestamp_end", "timestamp_arrival")
_OTHER_STRING_COLUMNS = (
    "event_type",
    "peer_ip_src",
    "ip_src",
    "ip_dst",
    "ip_proto",
    "writer_id",
)
_WRITE_OPTIONS = {
    "parquet": {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.page.size": str(128 << 10),
        "parquet.size.statistics.enabled": "false",
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in _TIMESTAMP_STRING_COLUMNS
        },
        **{
            f"parquet.column.statistics.enabled#{name}": "false"
            for name in _OTHER_STRING_COLUMNS
        },
    },
    "avro": {"compression": "snappy"},
}

# With these buffer sizes, each open Parquet writer uses about 0.5 MiB plus one compressed row group.
_LOW_MEMORY_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(32 << 10),
    "parquet.page.row.count.limit": "4000",
    "parquet.dictionary.page.size": str(32 << 10),
}
_NO_LIMIT = 2**31 - 1

# Placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Subdirectory that holds a table's partitions once maintenance has started replacing them.
VERSIONS_FOLDER = "_versions"

_APPENDS_FOLDER = "_appends"
_LABEL_PROPERTY = "netweir-label"


@dataclass(frozen=True)
class Table:
    """A table identifier and the layout to use if the table has to be created.

    warehouse: root directory for new databases. If unset, the catalog chooses the location.
    table_format: `files` for a plain directory of files, or `iceberg`.
    distribution: `hash` repartitions by the partition columns before writing, for fewer files. `none`
        writes without a shuffle, for low latency.
    rows_per_file: with `hash`, the target row count per task. Larger partitions are split across tasks.
    open_files: with `none`, a streaming task keeps one file open per partition and never sorts. Set this
        to fall back to sorting the remaining rows once this many files are open.
    maintained: streams register partitions in the catalog, where retention and compaction can replace
        them, instead of tracking files in Spark's file sink metadata log.
    managed: the catalog owns the files and deletes them when their partition is dropped.
    """

    database: str
    name: str
    catalog: str = "spark_catalog"
    warehouse: str | None = None
    table_format: str = "files"
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    distribution: str = "none"
    rows_per_file: int = 500_000
    open_files: int | None = None
    maintained: bool = False
    managed: bool = False

    def __post_init__(self):
        for value, allowed in (
            (self.table_format, TABLE_FORMATS),
            (self.file_format, FILE_FORMATS),
            (self.distribution, DISTRIBUTIONS),
        ):
            if value not in allowed:
                raise ValueError(f"{value!r} is not one of {', '.join(allowed)}")

    @property
    def identifier(self) -> str:
        return quoted(self.catalog, self.database, self.name)

    @property
    def is_iceberg(self) -> bool:
        return self.table_format == "iceberg"

    @property
    def provider(self) -> str:
        return "iceberg" if self.is_iceberg else FILE_FORMATS[self.file_format]

    @property
    def write_options(self) -> dict[str, str]:
        return {} if self.is_iceberg else _WRITE_OPTIONS[self.file_format]

    @property
    def fans_out(self) -> bool:
        """Whether streams use fanout writes to all partitions at once. Batch jobs sort within tasks instead."""
        return bool(self.partition_by) and self.distribution == "none"

    @property
    def stream_options(self) -> dict[str, str]:
        fanout_options = (
            {"fanout-enabled": "true"} if self.is_iceberg else _LOW_MEMORY_WRITE_OPTIONS
        )
        return self.write_options | (fanout_options if self.fans_out else {})

    @property
    def stream_settings(self) -> dict[str, int]:
        return (
            fanout_settings(self.open_files)
            if self.fans_out and not self.is_iceberg
            else {}
        )

    def create_statement(self, schema: StructType, location: str | None = None) -> str:
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns}) USING {self.provider}"
        ]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        if self.is_iceberg:
            properties = {
                "write.format.default": self.file_format,
                "write.parquet.compression-codec": "zstd",
                "write.distribution-mode": self.distribution,
            }
            clauses.append(f"TBLPROPERTIES ({_format_sql_options(properties)})")
        else:
            clauses.append(f"OPTIONS ({_format_sql_options(self.write_options)})")
        if location:
            clauses.append(f"LOCATION {literal(location)}")
        return " ".join(clauses)

    def ensure(self, spark: SparkSession, schema: StructType) -> None:
        """Create the database and table if they don't exist. Existing ones are left unchanged."""
        table_path = self.ensure_database(spark)
        if table_path is None:
            spark.sql(self.create_statement(schema))
            return
        if spark.catalog.tableExists(self.identifier):
            return
        storage = Storage(spark)
        # An in-memory catalog loses its table metadata between runs, but the data files remain.
        has_existing_files = storage.exists(table_path)
        if has_existing_files and storage.exists(f"{table_path}/{VERSIONS_FOLDER}"):
            raise ValueError(
                f"only the catalog in which {self.identifier} was maintained knows its present files"
            )
        storage.make_folder(table_path)
        spark.sql(self.create_statement(schema, None if self.managed else table_path))
        if has_existing_files and self.partition_by:
            spark.catalog.recoverPartitions(self.identifier)

    def ensure_database(self, spark: SparkSession) -> str | None:
        """Create the database if needed. Return the location for a new table, or None if the catalog chooses it."""
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.catalog, self.database)}"
        )
        if self.is_iceberg or not self.warehouse:
            spark.sql(statement)
            return None
        database_path = Storage(spark).qualify(f"{self.warehouse}/{self.database}.db")
        spark.sql(f"{statement} LOCATION {literal(database_path)}")
        return f"{database_path}/{self.name}"

    def widen(self, spark: SparkSession, schema: StructType) -> None:
        """Add the new trailing fields of `schema`. No files are rewritten; the new columns are null in existing rows."""
        existing_columns = [
            column
            for column in spark.table(self.identifier).dtypes
            if column[0] not in self.partition_by
        ]
        target_columns = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        if target_columns[: len(existing_columns)] != existing_columns:
            raise ValueError(
                f"a new schema can't drop, reorder or retype a column of {self.identifier}"
            )
        if new_columns_ddl := ", ".join(
            f"{quoted(name)} {dtype}"
            for name, dtype in target_columns[len(existing_columns) :]
        ):
            spark.sql(f"ALTER TABLE {self.identifier} ADD COLUMNS ({new_columns_ddl})")

    def as_stored(self, spark: SparkSession) -> Table:
        """Return a copy with the actual file format and partition columns. The table must exist.

        If it is missing from the catalog, it is re-registered from its files in the warehouse.
        """
        if (
            self.is_iceberg
            or not self.warehouse
            or spark.catalog.tableExists(self.identifier)
        ):
            columns = tuple(
                column.name
                for column in spark.catalog.listColumns(self.identifier)
                if column.isPartition
            )
            is_avro = "avro" in self._details(spark)["Provider"]
            return replace(
                self, partition_by=columns, file_format="avro" if is_avro else "parquet"
            )

        table_path = f"{self.warehouse}/{self.database}.db/{self.name}"
        file = next(Storage(spark).data_files(table_path), None)
        if file is None:
            raise ValueError(
                f"{self.identifier} is not in the catalog, and {table_path} holds no data files"
            )
        columns = tuple(parse_partition_values(file.name.rpartition("/")[0]))
        inferred_table = replace(
            self,
            partition_by=columns,
            file_format="avro" if file.name.endswith(".avro") else "parquet",
        )
        inferred_table.ensure(
            spark, spark.read.format(inferred_table.provider).load(table_path).schema
        )
        return inferred_table

    def location(self, spark: SparkSession) -> str:
        """Return the table location recorded in the catalog."""
        return self._details(spark)["Location"]

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the table, including rows added by streams and other sessions."""
        spark.catalog.refreshTable(self.identifier)
        return spark.table(self.identifier)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if it doesn't exist."""
        spark = df.sparkSession
        self.ensure(spark, df.schema)
        if self.is_iceberg:
            df.writeTo(self.identifier).append()
            return
        self._folder_for_appends(spark)
        self.distribute(df).select(
            spark.table(self.identifier).columns
        ).write.insertInto(self.identifier)

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table. Keys must be non-null."""
        spark = df.sparkSession
        self.ensure(spark, df.schema)
        self.append(df.join(self.read(spark), list(key_columns), "left_anti"))

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append a micro-batch to an existing table, using `label` as the idempotency key.

        Iceberg records the label as a snapshot property. Plain files are staged and then moved into
        the table, so a failed write is never visible and a retry only completes the remaining moves.
        """
        spark = df.sparkSession
        if self.is_iceberg:
            if spark.sql(self.snapshots_labelled(label)).isEmpty():
                options = {
                    f"snapshot-property.{_LABEL_PROPERTY}": label,
                    **self.stream_options,
                }
                df.writeTo(self.identifier).options(**options).append()
            return

        def write_batch(path: str) -> None:
            # Hash distribution counts the rows before writing them, so cache to avoid a costly second decode.
            cache_context = (
                cached(df) if self.partition_by and not self.fans_out else nullcontext()
            )
            with cache_context, scoped_settings(spark, self.stream_settings):
                self.write_files(self.distribute(df), path, self.stream_options)

        table_path = self._folder_for_appends(spark)
        self._move_in(
            spark,
            stage_once(spark, f"{table_path}/{_APPENDS_FOLDER}/{label}", write_batch),
            table_path,
        )

    def snapshots_labelled(self, label: str) -> str:
        return f"SELECT 1 FROM {self.identifier}.snapshots WHERE summary['{_LABEL_PROPERTY}'] = {literal(label)}"

    def partitions(self, spark: SparkSession) -> list[str]:
        """The partitions in the catalog, named like their folders: `flow_day=2025-03-09`."""
        return [
            name
            for (name,) in spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        ]

    def partition_folder(self, spark: SparkSession, name: str) -> str:
        details = spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier} {partition_clause(name)}"
        ).collect()
        return next(value for key, value, _ in details if key == "Location")

    def add_partitions(
        self, spark: SparkSession, names: Iterable[str], base_path: str
    ) -> None:
        """Register any new partitions in `names` under `base_path`, without listing the table's files."""
        # Spark's in-memory catalog would relocate an existing partition despite IF NOT EXISTS.
        new_names = (
            sorted(names - set(self.partitions(spark))) if (names := set(names)) else []
        )
        if clauses := [
            f"{partition_clause(name)} LOCATION {literal(f'{base_path}/{name}')}"
            for name in new_names
        ]:
            spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def write_files(
        self, df: DataFrame, path: str, options: Mapping[str, str] | None = None
    ) -> None:
        """Write `df` to a new directory using this table's format and partitioning, without a shuffle."""
        writer = df.write.format(self.provider).options(**options or self.write_options)
        writer.partitionBy(*self.partition_by).save(path)

    def distribute(self, df: DataFrame) -> DataFrame:
        if self.distribution == "none" or not self.partition_by:
            return df
        return repartition_for_write(df, self.partition_by, self.rows_per_file)

    def _move_in(self, spark: SparkSession, staging_path: str, table_path: str) -> None:
        storage = Storage(spark)
        if not self.partition_by:
            storage.move_data_files(staging_path, table_path)
            return
        partition_names = sorted(
            {file.name.rpartition("/")[0] for file in storage.data_files(staging_path)}
        )
        with exclusive(spark, table_path):
            if not storage.exists(f"{table_path}/{VERSIONS_FOLDER}"):
                self.add_partitions(spark, partition_names, table_path)
                storage.move_data_files(staging_path, table_path)
                return
            # A partition's default directory may now contain replaced or expired files.
            self.add_partitions(
                spark,
                partition_names,
                f"{table_path}/{VERSIONS_FOLDER}/{uuid.uuid4().hex}",
            )
            for name in partition_names:
                storage.move_data_files(
                    f"{staging_path}/{name}", self.partition_folder(spark, name)
                )

    def _details(self, spark: SparkSession) -> dict[str, str]:
        return {
            name: value
            for name, value, _ in spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.identifier}"
            ).collect()
        }

    def _folder_for_appends(self, spark: SparkSession) -> str:
        details = self._details(spark)
        if details["Provider"].lower() not in (
            self.file_format,
            FILE_FORMATS[self.file_format].lower(),
        ):
            raise ValueError(
                f"{self.identifier} must be a table of plain {self.file_format} files for this job"
            )
        table_path = details["Location"]
        if is_stream_sink(spark, table_path):
            raise ValueError(
                f"{self.identifier} shows only what its stream writes; other rows would be invisible"
            )
        return table_path


def append_routed(
    df: DataFrame, route_column: str, tables: Mapping[str, Table], label: str
) -> None:
    """Append each row to the table named in its `route_column`, in a single pass. Idempotent per label.

    The tables must already exist, be unpartitioned, and share a file format and file system.
    """
    if any(table.is_iceberg for table in tables.values()):
        with cached(df):
            for name, table in tables.items():
                table.append_once(
                    df.filter(col(route_column) == name).select(
                        table.read(df.sparkSession).columns
                    ),
                    label,
                )
        return
    spark = df.sparkSession
    table_paths = {
        name: table._folder_for_appends(spark) for name, table in tables.items()
    }
    first_route = next(iter(tables))
    write_batch = partial(
        replace(tables[first_route], partition_by=(route_column,)).write_files, df
    )
    with scoped_settings(spark, fanout_settings()):
        staging_path = stage_once(
            spark, f"{table_paths[first_route]}/{_APPENDS_FOLDER}/{label}", write_batch
        )
    for name, table_path in table_paths.items():
        Storage(spark).move_data_files(
            f"{staging_path}/{route_column}={name}", table_path
        )


def fanout_settings(max_open_files: int | None = None) -> dict[str, int]:
    """Return settings that let a task keep one file open per partition, sorting only beyond `max_open_files`, if set."""
    return {"spark.sql.maxConcurrentOutputFileWriters": max_open_files or _NO_LIMIT}


def is_stream_sink(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a file sink metadata log. If so, readers only see files listed in the log."""
    return Storage(spark).exists(f"{path}/_spark_metadata")


def repartition_for_write(
    df: DataFrame, columns: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Shuffle each table partition to one task, salting large ones across one dedicated task per `rows_per_task`.

    Only the large partitions are listed in the query plan, and there are fewer of them than tasks.
    """
    partition_hash = xxhash64(*columns, *map(isnull, columns))
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_rows"))
    large_counts = dict(
        counts_df.groupBy(when(col("_rows") > rows_per_task, partition_hash))
        .sum("_rows")
        .collect()
    )
    num_shared_tasks = max(
        parallelism(df.sparkSession),
        math.ceil(large_counts.pop(None, 0) / rows_per_task),
    )
    if not large_counts:
        return df.repartition(num_shared_tasks, *columns)

    bucket_counts = [
        math.ceil(count / rows_per_task) for count in large_counts.values()
    ]
    *first_task_ids, num_tasks = accumulate(bucket_counts, initial=num_shared_tasks)
    task_ranges_df = create_local_table(
        df.sparkSession,
        [*zip(large_counts, first_task_ids, bucket_counts)],
        "_partition LONG, _first INT, _shares INT",
    )
    task_id = coalesce(
        col("_first") + salt_column(df, col("_shares")),
        pmod(F.hash(*columns), lit(num_shared_tasks)),
    )
    joined_df = df.join(
        broadcast(task_ranges_df), partition_hash == col("_partition"), "left"
    )
    return joined_df.repartitionById(num_tasks, task_id).select(df.columns)


def salt_column(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt below `num_buckets`. Hashing in the source partition ID spreads duplicates and is stable on retry."""
    return pmod(F.hash(spark_partition_id(), *df.columns), num_buckets)


def parse_partition_values(name: str) -> dict[str, str | None]:
    """Parse a Hive-style partition path into column names and values."""
    segments = [segment.partition("=") for segment in name.split("/") if segment]
    return {
        unquote(column): None if value == NULL_PARTITION else unquote(value)
        for column, _, value in segments
    }


def partition_clause(name: str) -> str:
    values = parse_partition_values(name).items()
    pairs = [
        f"{quoted(column)} = {'NULL' if value is None else literal(value)}"
        for column, value in values
    ]
    return f"PARTITION ({', '.join(pairs)})"


def quoted(*parts: str) -> str:
    """Return a backtick-quoted, dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_sql_options(options: dict[str, str]) -> str:
    return ", ".join(
        f"{literal(key)} = {literal(value)}" for key, value in options.items()
    )
