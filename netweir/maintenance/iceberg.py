"""Maintain an Iceberg table that receives streaming commits every minute, using Iceberg's stored procedures."""

from __future__ import annotations

from pyspark.sql import SparkSession

from netweir.maintenance.compaction import TARGET_FILE_BYTES
from netweir.sources.tables import Table, literal, quoted


def build_rewrite_statements(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Build the CALL statements that compact small data files and then rewrite the manifests."""
    if not table.is_iceberg:
        raise ValueError(f"{table.identifier} is not an Iceberg table")
    namespace = quoted(table.catalog, "system")
    table_name = literal(quoted(table.database, table.name))
    options = f"map('target-file-size-bytes', '{target_bytes}')"
    return [
        f"CALL {namespace}.rewrite_data_files(table => {table_name}, options => {options})",
        f"CALL {namespace}.rewrite_manifests(table => {table_name})",
    ]


def compact_in_place(
    spark: SparkSession, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact without stopping the stream. Old files remain until the table's owner expires their snapshots."""
    for statement in build_rewrite_statements(table, target_bytes):
        spark.sql(statement)
