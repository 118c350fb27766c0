"""Tests for catalog tables, versioned tables and shared storage."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import count_distinct
from pyspark.sql.types import StructType

from netweir.maintenance.layout import write_distribution_modes
from netweir.sources.storage import Outputs, Storage, exclusive, shared_folder
from netweir.sources.tables import Table
from netweir.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from tests.builders import (
    make_flow,
    make_dataframe,
    local_path,
    parquet_codecs,
    list_data_files,
)
from tests.compare import as_rows, assert_matches_sql, to_multiset


def test_workspace_is_under_shared_folder_and_rejects_outside_paths(spark, workspace):
    assert workspace.root.startswith(shared_folder(spark))
    assert workspace.holds(workspace.path("table"))
    assert not workspace.holds(f"{workspace.root}/../elsewhere")
    with pytest.raises(ValueError, match="wasn't written by this run"):
        workspace.remove(f"{workspace.root}/../elsewhere")


def test_stream_settings_default_to_unbounded_fanout_writers():
    daily_table = Table("net", "flows", partition_by=("flow_day",))
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    assert daily_table.stream_settings == {config_key: 2**31 - 1}
    assert replace(daily_table, open_files=16).stream_settings == {config_key: 16}
    assert replace(daily_table, distribution="hash").stream_settings == {}


def test_schema_evolution_only_appends_columns_without_rewriting_files(
    spark, workspace
):
    table = workspace.table("pairs")
    table.append(spark.sql("SELECT 1 AS a, 2 AS b"))
    files_before = list_data_files(table.location(spark))
    for _ in range(2):
        table.widen(spark, StructType.fromDDL("a INT, b INT, c STRING"))
    assert (as_rows(table.read(spark)), list_data_files(table.location(spark))) == (
        [(1, 2, None)],
        files_before,
    )
    for incompatible_ddl in (
        "a INT, b INT",
        "b INT, a INT, c STRING",
        "a LONG, b INT, c STRING",
    ):
        with pytest.raises(ValueError, match="drop, reorder or retype"):
            table.widen(spark, StructType.fromDDL(incompatible_ddl))


def test_exclusive_lock_allows_one_thread_at_a_time(spark, workspace):
    Storage(spark).make_folder(workspace.path("_locks/1.of-a-crashed-run"))
    lock_holders = []

    def run_with_lock(worker_id: int) -> list[int]:
        with exclusive(spark, workspace.root):
            lock_holders.append(worker_id)
            time.sleep(0.05)
            return [lock_holders.pop(), *lock_holders]

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run_with_lock, range(4))) == [[0], [1], [2], [3]]


def test_ensure_is_noop_for_existing_table(spark, workspace):
    table = workspace.table("pairs")
    table.append(spark.sql("SELECT 1 AS a, 2 AS b"))
    table.ensure(spark, StructType().add("other", "string"))
    table.append(spark.sql("SELECT 4 AS b, 3 AS a"))
    assert sorted(as_rows(spark.table(table.identifier))) == [(1, 2), (3, 4)]
    assert parquet_codecs(table.location(spark)) == {"ZSTD"}


def test_avro_table_writes_container_files(spark, workspace):
    table = workspace.table("flows", file_format="avro")
    table.append(make_dataframe(spark, "flow_records", [make_flow()]))
    contents = [path.read_bytes() for path in list_data_files(table.location(spark))]
    assert contents and all(
        content.startswith(b"Obj\x01") and b"peer_ip_src" in content
        for content in contents
    )


def test_table_dropped_from_catalog_is_recovered_with_its_layout(spark, workspace):
    table = workspace.table("flows", file_format="avro", partition_by=("flow_day",))
    table.append(
        spark.sql("SELECT 1 AS a, explode(array(DATE '2025-03-09', NULL)) AS flow_day")
    )
    assert workspace.table("flows").as_stored(spark) == table
    spark.sql(f"DROP TABLE {table.identifier}")
    assert workspace.table("flows").as_stored(spark) == table
    assert to_multiset(table.read(spark)) == {(1, date(2025, 3, 9)): 1, (1, None): 1}
    with pytest.raises(ValueError, match="no data files"):
        workspace.table("absent").as_stored(spark)


def test_append_once_registers_partitions_and_is_idempotent_per_label(spark, workspace):
    table = workspace.table("notes", partition_by=("kind",))
    df = spark.createDataFrame(
        [(1, "a/b = 'c' 100%"), (2, None)], "id INT, kind STRING"
    )
    table.ensure(spark, df.schema)
    for label in ("first", "first", "second"):
        table.append_once(df, label)
    assert to_multiset(table.read(spark)) == dict.fromkeys(as_rows(df), 2)


def test_append_once_commits_all_rows_across_many_files(spark, workspace):
    table = workspace.table("numbers")
    df = spark.range(0, 40, 1, 40)
    table.ensure(spark, df.schema)
    table.append_once(df, "only")
    assert to_multiset(table.read(spark)) == to_multiset(df)


def test_rejects_unsupported_file_format():
    with pytest.raises(ValueError, match="orc"):
        Table("net", "flows", file_format="orc")


def test_iceberg_layout_is_set_through_table_properties():
    table = Table(
        "net", "flows", "lake", table_format="iceberg", partition_by=("flow_day",)
    )
    assert table.create_statement(StructType().add("flow_day", "date")) == (
        "CREATE TABLE IF NOT EXISTS `lake`.`net`.`flows` (`flow_day` date) USING iceberg PARTITIONED BY (`flow_day`) "
        "TBLPROPERTIES ('write.format.default' = 'parquet', 'write.parquet.compression-codec' = 'zstd', "
        "'write.distribution-mode' = 'none')"
    )
    assert (table.stream_options, table.write_options) == (
        {"fanout-enabled": "true"},
        {},
    )
    assert table.snapshots_labelled("batch-7") == (
        "SELECT 1 FROM `lake`.`net`.`flows`.snapshots WHERE summary['netweir-label'] = 'batch-7'"
    )


def test_hash_distribution_coalesces_small_partition_and_splits_skewed_partition(
    spark, workspace, as_at_scale
):
    table = workspace.table(
        "rows", partition_by=("part",), distribution="hash", rows_per_file=1000
    )
    table.append(
        spark.range(0, 9000, 1, 4).selectExpr(
            "id", "IF(id % 20 = 0, 'cold', 'hot') AS part"
        )
    )
    file_counts = dict(
        as_rows(
            table.read(spark).groupBy("part").agg(count_distinct("_metadata.file_name"))
        )
    )
    assert file_counts == {"cold": 1, "hot": 9}
    assert table.read(spark).distinct().count() == table.read(spark).count() == 9000


def test_distribution_modes_produce_same_daily_totals(spark, odd_dir):
    report_df = write_distribution_modes(spark, odd_dir)
    assert_matches_sql(
        report_df.drop("file_count"),
        odd_dir,
        """SELECT write_mode, flow_day, count(*) AS row_count, coalesce(sum(packets), 0)::BIGINT AS total_packets,
               coalesce(sum(bytes), 0)::BIGINT AS total_bytes
           FROM typed_flows, (VALUES ('hash'), ('none')) modes(write_mode) GROUP BY ALL""",
    )
    assert set(
        as_rows(report_df.filter("write_mode = 'hash'").select("file_count"))
    ) == {(1,)}


def test_failed_output_is_not_marked_complete_and_is_rewritten_on_retry(
    spark, workspace
):
    outputs = Outputs(spark, workspace.path("outputs"))
    storage = Storage(spark)

    def fail_mid_write(path: str) -> None:
        storage.write_text(f"{path}/half", "")
        raise OSError("disk full")

    with pytest.raises(OSError):
        outputs.write_once("batch", fail_mid_write)
    assert outputs.complete() == {}
    output_dir = outputs.write_once(
        "batch", lambda path: storage.write_text(f"{path}/whole", "")
    )
    assert [file.name for file in storage.data_files(output_dir)] == ["whole"]
    assert outputs.write_once("batch", fail_mid_write) == output_dir

    Outputs(spark, workspace.path("outputs")).discard("batch")
    assert local_path(output_dir).exists()


def test_versioned_table_applies_upserts_and_deletes_across_compactions(
    spark, workspace
):
    table = VersionedTable(
        spark,
        workspace.path("table"),
        "name INT, value INT",
        key=["name"],
        fold_after=2,
    )
    expected = {}
    for batch_id in range(6):
        changes = [
            (batch_id % 4, batch_id, False),
            ((batch_id + 2) % 4, batch_id, batch_id % 2 == 0),
        ]
        table.apply(
            spark.createDataFrame(
                changes, f"name INT, value INT, {TOMBSTONE_COLUMN} BOOLEAN"
            ).coalesce(1),
            batch_id,
        )
        table.apply(spark.sql("SELECT 9 AS name, 9 AS value"), batch_id)
        expected |= {
            name: None if is_deleted else value for name, value, is_deleted in changes
        }
        assert sorted(as_rows(table.read())) == sorted(
            row for row in expected.items() if row[1] is not None
        )
    layers = sorted(path.stem for path in local_path(table.folder).iterdir())
    assert layers == ["000000000001-99", "000000000005-02", "000000000006-00"]
