"""Tests for compaction, file format conversion and retention."""

from __future__ import annotations

import time
import uuid
from dataclasses import replace
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from netweir.maintenance import compaction
from netweir.maintenance.changes import MergeOnReadTable, apply_verdicts
from netweir.maintenance.compaction import (
    RowCountMismatchError,
    TargetFileSizeError,
    compact_table,
)
from netweir.maintenance.file_sets import FileSet
from netweir.maintenance.iceberg import build_rewrite_statements
from netweir.maintenance.landing import LandingTable
from netweir.maintenance.retention import drop_expired_days, build_drop_statement
from netweir.maintenance.upkeep import Upkeep
from netweir.plans.stored import BROADCAST_LIMIT_SETTING
from netweir.session import scoped_settings
from netweir.sources.tables import Table
from netweir.sources.topics import EARLIEST
from netweir.streaming.ingest import Ingest
from tests.builders import (
    noon_plus,
    make_flow,
    local_path,
    make_message,
    make_numbered_messages,
    parquet_codecs,
    list_data_files,
)
from tests.compare import as_rows, to_multiset

TODAY = date(2025, 3, 10)
ICEBERG_TABLE = Table(
    "net", "flows", "lake", table_format="iceberg", partition_by=("flow_day",)
)


def write_fragmented_table(
    spark, table: Table, rows: int = 200, num_files: int = 4
) -> Table:
    table.append(
        spark.range(0, rows, 1, num_files).selectExpr(
            "sha2(STRING(id), 256) AS text", "INT(id % 9 = 0) AS part"
        )
    )
    return table


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_compaction_preserves_rows_and_meets_target_file_size(
    spark, workspace, as_at_scale, partition_by
):
    source = write_fragmented_table(
        spark, workspace.table("source", partition_by=partition_by), 12_000, 40
    )
    target = replace(source, name="target")
    target_bytes = 128 << 10
    files_before = list_data_files(source.location(spark))
    compact_table(spark, source, target, target_bytes)
    sizes = [path.stat().st_size for path in list_data_files(target.location(spark))]
    assert max(sizes) <= 2 * target_bytes
    assert len(sizes) <= 1 + len(partition_by) + 2 * sum(sizes) / target_bytes
    assert to_multiset(target.read(spark)) == to_multiset(source.read(spark))
    assert list_data_files(source.location(spark)) == files_before
    assert parquet_codecs(target.location(spark)) == {"ZSTD"}


def test_compaction_does_not_publish_on_row_count_mismatch(
    spark, workspace, monkeypatch
):
    source = write_fragmented_table(spark, workspace.table("source"))
    target = workspace.table("target")
    write_files = Table.write_files
    monkeypatch.setattr(
        Table,
        "write_files",
        lambda table, rows, directory: write_files(table, rows.limit(5), directory),
    )
    with pytest.raises(RowCountMismatchError):
        compact_table(spark, source, target)
    assert source.read(spark).count() == 200 and not spark.catalog.tableExists(
        target.identifier
    )


def test_compaction_rejects_non_empty_target(spark, workspace):
    source = write_fragmented_table(spark, workspace.table("source"))
    with pytest.raises(ValueError, match="has rows already"):
        compact_table(spark, source, source)


def test_large_partition_meets_target_file_size_in_one_pass(
    spark, workspace, as_at_scale, monkeypatch
):
    source = write_fragmented_table(
        spark, workspace.table("source", partition_by=("part",)), 33_000, 6
    )
    target = replace(source, name="target")
    target_bytes = 32 << 10
    write = compaction._write
    write_calls = []
    monkeypatch.setattr(
        compaction, "_write", lambda *args: write_calls.append(1) or write(*args)
    )
    compact_table(spark, source, target, target_bytes)
    sizes = [
        path.stat().st_size
        for path in list_data_files(f"{target.location(spark)}/part=0")
    ]
    assert sum(sizes) > 30 * target_bytes and len(write_calls) == 1
    assert (
        max(sizes) <= 2 * target_bytes
        and len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
    )


def forbid_row_buffering(monkeypatch) -> None:
    """Make a write fail unless it opens an output file before its input is exhausted."""
    write_files = Table.write_files

    def checked_write_files(table, rows, directory):
        output_dir = local_path(directory)

        def wait_for_file(batches):
            yield from batches
            deadline = time.monotonic() + 20
            while not any(output_dir.rglob("*.parquet")):
                assert time.monotonic() < deadline, "the rows are held back for a sort"
                time.sleep(0.2)

        write_files(table, rows.mapInArrow(wait_for_file, rows.schema), directory)

    monkeypatch.setattr(Table, "write_files", checked_write_files)


def test_compaction_writes_without_buffering_rows(spark, workspace, monkeypatch):
    table = write_fragmented_table(
        spark, workspace.table("flows", partition_by=("part",)), 30_000
    )
    rows_before = to_multiset(table.read(spark))
    conf_before = spark.conf.getAll
    forbid_row_buffering(monkeypatch)
    assert [report.files_after for report in Upkeep(table).run(spark).values()] == [
        1,
        1,
    ]
    assert (
        to_multiset(table.read(spark)) == rows_before
        and spark.conf.getAll == conf_before
    )


def test_compaction_raises_on_unachievable_target_file_size(spark, workspace):
    source = workspace.table("source")
    source.append(
        spark.sql(
            "SELECT array_join(transform(sequence(1, 300), n -> sha2(STRING(n), 256)), '') AS text"
        )
    )
    with pytest.raises(TargetFileSizeError):
        compact_table(spark, source, workspace.table("target"), 4000)


def test_only_committed_files_are_compacted(spark, arrivals, workspace):
    arrivals.deliver(make_numbered_messages([1, 2]))
    landed = workspace.table("flows")
    target = workspace.table("compacted")
    Ingest(
        arrivals.log.as_backlog(spark), "flows", landed, workspace.catch_up(), EARLIEST
    ).run_to_end(spark)
    [committed] = list_data_files(landed.location(spark))
    committed.with_name("part-of-an-unfinished-batch.parquet").write_bytes(
        committed.read_bytes()
    )
    compact_table(spark, landed, target)
    assert sorted(as_rows(target.read(spark).select("bytes"))) == [(1,), (2,)]


def test_maintenance_preserves_concurrent_appends_and_ingest_continues(
    spark, arrivals, workspace, monkeypatch
):
    table = workspace.table("flows", partition_by=("flow_day",), maintained=True)
    ingest = Ingest(arrivals.log, "flows", table, workspace.catch_up(), EARLIEST)
    offsets = count()

    def ingest_days(*days: int | None) -> None:
        arrivals.deliver(
            [
                make_message(day and make_flow(noon_plus(days=day - 9)), next(offsets))
                for day in days
            ]
        )
        ingest.run_to_end(spark)

    def count_rows_by_day() -> dict:
        return dict(
            as_rows(
                spark.newSession()
                .table(table.identifier)
                .groupBy(F.day("flow_day"))
                .count()
            )
        )

    def rewrite_with_concurrent_ingest(*args) -> None:
        compaction.rewrite_partitions(*args)
        ingest_days(9, 1)
        assert count_rows_by_day() == {9: 3, None: 2, 5: 1, 1: 1}

    ingest_days(9, None, 1, 4, 5)
    ingest_days(9, None)
    untouched_files = list_data_files(f"{table.location(spark)}/flow_day=2025-03-05")
    maintainer = Upkeep(table, workspace=workspace)
    with monkeypatch.context() as patch:
        patch.setattr(
            "netweir.maintenance.upkeep.rewrite_partitions",
            rewrite_with_concurrent_ingest,
        )
        reports = maintainer.run(spark, keep_days=5, as_of=TODAY)
    assert list(reports.values()) == [
        (1, 1, 0, 0),
        (1, 1, 0, 0),
        (1, 1, 1, 1),
        (2, 2, 3, 2),
        (2, 2, 2, 1),
    ]
    assert len(retired_dirs := list(map(local_path, maintainer.retired))) == 4 and all(
        path.exists() for path in retired_dirs
    )

    ingest_days(9, None)
    maintainer.grace_seconds = 0
    assert {
        report.files_after
        for report in maintainer.run(spark, keep_days=5, as_of=TODAY).values()
    } == {0, 1}
    assert count_rows_by_day() == {9: 4, None: 3, 5: 1}
    assert (
        not any(path.exists() for path in retired_dirs) and untouched_files[0].exists()
    )


def count_rows_read(spark, action) -> int:
    """Return the number of rows read from files by the Spark jobs that `action` triggers."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_maintenance_scans_rows_only_for_rewrites(spark, workspace):
    maintainer = Upkeep(
        write_fragmented_table(
            spark, workspace.table("flows", partition_by=("part",)), 9_000
        )
    )
    reports = {}
    assert (
        9_000
        <= count_rows_read(spark, lambda: reports.update(maintainer.run(spark)))
        < 9_100
    )
    assert reports == {"part=0": (8_000, 4, 8_000, 1), "part=1": (1_000, 4, 1_000, 1)}
    assert count_rows_read(spark, lambda: maintainer.run(spark)) < 100


def test_maintenance_counts_duplicates_null_partitions_and_empty_files(
    spark, workspace
):
    table = workspace.table("flows", partition_by=("site", "flow_day"))
    rows = (
        "(1, 'a b+c', DATE'2025-03-09'), " * 2 + "(NULL, NULL, NULL), (2, '007', NULL)"
    )
    for _ in range(2):
        table.append(
            spark.sql(f"FROM VALUES {rows} AS flows(bytes, site, flow_day)").coalesce(1)
        )
    first_file = list_data_files(table.location(spark))[0]
    pq.write_table(
        pq.read_schema(first_file).empty_table(), first_file.with_name("empty.parquet")
    )
    rows_before = to_multiset(table.read(spark))
    assert list(Upkeep(table).run(spark).values()) == [
        (2, 3, 2, 1),
        (2, 2, 2, 1),
        (4, 2, 4, 1),
    ]
    assert to_multiset(table.read(spark)) == rows_before
    missing_partition = "site=none/flow_day=2025-03-09"
    assert FileSet.committed(spark, table).row_counts([missing_partition]) == {
        missing_partition: 0
    }


def test_empty_unpartitioned_table_has_zero_row_count(spark, workspace):
    table = write_fragmented_table(spark, workspace.table("flows"), rows=0)
    assert FileSet.committed(spark, table).row_counts([""]) == {"": 0}


def test_maintenance_leaves_table_unchanged_on_row_count_mismatch(
    spark, workspace, monkeypatch
):
    table = write_fragmented_table(
        spark, workspace.table("flows", partition_by=("part",))
    )
    write_files = Table.write_files
    monkeypatch.setattr(
        Table,
        "write_files",
        lambda table, rows, directory: write_files(table, rows.limit(199), directory),
    )
    with pytest.raises(RowCountMismatchError):
        Upkeep(table).run(spark)
    assert table.read(spark).count() == 200


def test_maintenance_does_not_delete_files_from_other_runs(spark, workspace):
    table = create_daily_table(spark, workspace, managed=False)
    files_before = list_data_files(table.location(spark))
    maintainer = Upkeep(table, grace_seconds=0)
    maintainer.run(spark, keep_days=5, as_of=TODAY)
    assert (
        table.read(spark).count(),
        len(maintainer.retired),
        list_data_files(table.location(spark)),
    ) == (3, 2, files_before)


def test_merge_on_read_leaves_data_files_unchanged_until_compaction(spark, workspace):
    base_table = workspace.table("flows", partition_by=("flow_day",))
    rows = (
        "('bad', 'x', 8), " * 2
        + "('good', 'bad', 8), ('good', 'x', 9), ('good', NULL, 9), (NULL, 'good', 7)"
    )
    columns = "col1 AS ip_src, col2 AS ip_dst, false AS flagged, make_date(2025, 3, col3) AS flow_day"
    base_table.append(spark.sql(f"SELECT {columns} FROM VALUES {rows}").coalesce(1))
    files_before = list_data_files(base_table.location(spark))
    table = MergeOnReadTable(
        spark, Upkeep(base_table, grace_seconds=0, workspace=workspace)
    )
    verdicts_df = spark.sql(
        "FROM VALUES ('bad', true), ('good', false) AS verdicts(host, malicious)"
    )
    assert apply_verdicts(table, verdicts_df) == {"updated": 3, "deleted": 2}
    assert apply_verdicts(table, verdicts_df) == {"updated": 0, "deleted": 0}
    expected = {
        ("bad", "x", True): 2,
        ("good", "bad", True): 1,
        (None, "good", False): 1,
    }
    assert (
        to_multiset(table.read().drop("flow_day")) == expected
        and list_data_files(base_table.location(spark)) == files_before
    )
    with pytest.raises(ValueError, match="folded in first"):
        Upkeep(base_table).run(spark)
    table.compact()
    assert [report.rows_after for report in Upkeep(base_table).run(spark).values()] == [
        1,
        3,
        0,
    ]
    assert (
        to_multiset(base_table.read(spark).drop("flow_day")) == expected
        and table.pending_partitions() == []
    )
    assert [path for path in files_before if path.exists()] == files_before[:1]


def create_numbered_table(spark, workspace, rows: int) -> Table:
    table = workspace.table("numbers", partition_by=("part",))
    table.append(
        spark.range(0, rows, 1, 1).selectExpr(
            "id", "0 AS version", "nullif(INT(id % 2), 0) AS part"
        )
    )
    return table


@pytest.mark.parametrize("broadcast_bytes", [64 << 10, 0])
def test_large_change_set_merges_without_shuffle_unless_broadcast_is_disabled(
    spark, workspace, broadcast_bytes
):
    table = MergeOnReadTable(
        spark, Upkeep(create_numbered_table(spark, workspace, 40_000))
    )
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_bytes}):
        table.update(
            lambda rows: rows.filter("id % 3 = 0 AND id < 36000").withColumn(
                "version", lit(1)
            )
        )
        table.delete(lambda rows: rows.filter("id % 5 = 0 AND id < 36000"))
        merged_df = table.read()
    remaining_ids = [n for n in range(40_000) if n % 5 or n >= 36_000]
    assert to_multiset(merged_df) == {
        (n, int(n % 3 == 0 and n < 36_000), n % 2 or None): 1 for n in remaining_ids
    }
    assert (
        "Exchange hashpartitioning" in merged_df._jdf.queryExecution().toString()
    ) == (broadcast_bytes == 0)


def test_interrupted_compaction_does_not_duplicate_updated_rows(
    spark, workspace, monkeypatch
):
    table = MergeOnReadTable(spark, Upkeep(create_numbered_table(spark, workspace, 3)))
    table.update(
        lambda rows: rows.union(rows).filter("id < 2").withColumn("version", lit(7))
    )
    table.update(
        lambda rows: rows.filter("id = 1").withColumn("version", col("version") - 1)
    )
    pre_compaction_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("netweir.sources.storage.Outputs.write_once", lambda *args: 1 / 0)
        table.compact()
    assert (
        to_multiset(pre_compaction_df)
        == to_multiset(table.read())
        == {(0, 7, None): 1, (1, 6, 1): 1, (2, 0, None): 1}
    )
    assert table.pending_partitions() == []


def test_read_and_compaction_each_scan_table_once_and_reuse_merged_changes(
    spark, workspace
):
    base_table = create_numbered_table(spark, workspace, 9_000)
    table = MergeOnReadTable(spark, Upkeep(base_table))
    assert (
        table.update(lambda rows: rows.filter("id < 20").withColumn("version", lit(1)))
        == 20
    )
    assert table.delete(lambda rows: rows.filter("id % 9 = 0")) == 1_000
    assert (
        9_000
        <= count_rows_read(spark, lambda: table.read().collect())
        < 9_200 + 2 * 1_020
    )
    assert 9_000 <= count_rows_read(spark, table.compact) < 9_200
    assert to_multiset(base_table.read(spark)) == {
        (n, int(n < 20), n % 2 or None): 1 for n in range(9_000) if n % 9
    }


def test_subsequent_read_sees_new_files_and_changes_from_another_writer(
    spark, workspace, as_at_scale
):
    base_table = create_numbered_table(spark, workspace, 3)
    table = MergeOnReadTable(spark, Upkeep(base_table))
    other_writer = MergeOnReadTable(spark, Upkeep(base_table))
    table.update(lambda rows: rows.filter("id = 0").withColumn("version", lit(1)))
    snapshot_df = table.read()
    create_numbered_table(spark, workspace, 2)
    assert to_multiset(table.read()) == {
        (0, 1, None): 1,
        (0, 0, None): 1,
        (1, 0, 1): 2,
        (2, 0, None): 1,
    }
    assert other_writer.delete(lambda rows: rows.filter("id = 1 OR version = 1")) == 3
    table.compact()
    assert to_multiset(table.read()) == {(0, 0, None): 1, (2, 0, None): 1}
    assert to_multiset(snapshot_df) == {(0, 1, None): 1, (1, 0, 1): 1, (2, 0, None): 1}


@pytest.mark.parametrize("partition_by", [(), ("site", "flow_day")])
def test_update_preserves_duplicates_and_edge_case_partition_values(
    spark, workspace, partition_by
):
    base_table = workspace.table("flows", partition_by=partition_by)
    rows = (
        "(1, 'a b+%20/c=d', DATE'2025-03-10'), " * 2
        + "(NULL, NULL, NULL), (2, '007', NULL)"
    )
    base_table.append(
        spark.sql(f"FROM VALUES {rows} AS flows(bytes, site, flow_day)").coalesce(1)
    )
    table = MergeOnReadTable(spark, Upkeep(base_table))
    assert table.update(lambda rows: rows.withColumn("bytes", col("bytes") + 1)) == 4
    assert to_multiset(table.read()) == {
        (2, "a b+%20/c=d", TODAY): 2,
        (None, None, None): 1,
        (3, "007", None): 1,
    }


def test_day_partition_is_never_read_in_mixed_formats(spark, arrivals, workspace):
    landed = workspace.table("flows", file_format="avro", partition_by=("flow_day",))
    table = LandingTable(landed, "served")
    ingest = Ingest(arrivals.log, "flows", landed, workspace.catch_up(), EARLIEST)

    def count_by_day_and_format():
        return to_multiset(table.read(spark).select(F.day("flow_day"), "file_format"))

    arrivals.deliver(
        [
            make_message(make_flow(), 0),
            make_message(make_flow(noon_plus(days=1)), 1),
            make_message(None, 2),
        ]
    )
    ingest.run_to_end(spark)
    table.rewrite_days_before(spark, TODAY)
    assert count_by_day_and_format() == {
        (9, "parquet"): 1,
        (10, "avro"): 1,
        (None, "avro"): 1,
    }
    arrivals.deliver([make_message(make_flow(), 3)])
    ingest.run_to_end(spark)
    assert count_by_day_and_format() == {
        (9, "avro"): 2,
        (10, "avro"): 1,
        (None, "avro"): 1,
    }
    table.rewrite_days_before(spark, TODAY)
    assert table.rewrite_days_before(spark, TODAY) == 0
    assert count_by_day_and_format() == {
        (9, "parquet"): 2,
        (10, "avro"): 1,
        (None, "avro"): 1,
    }


def test_landed_partition_converts_to_parquet_without_buffering_rows(
    spark, workspace, monkeypatch
):
    table = LandingTable(
        workspace.table("flows", file_format="avro", partition_by=("flow_day",)),
        "served",
    )
    table.landed.append(
        spark.range(30_000).selectExpr(
            "sha2(STRING(id), 256) AS text", "DATE'2025-03-09' AS flow_day"
        )
    )
    forbid_row_buffering(monkeypatch)
    assert table.rewrite_days_before(spark, TODAY) == 1
    assert to_multiset(table.read(spark)) == to_multiset(
        table.landed.read(spark).withColumn("file_format", lit("parquet"))
    )


def create_daily_table(spark, workspace, managed: bool) -> Table:
    table = workspace.table("days", partition_by=("flow_day",), managed=managed)
    days = "'1970-01-01', '2025-03-04', '2025-03-04', '2025-03-05', '2030-01-01', NULL"
    table.append(
        spark.sql(
            f"SELECT 1 AS flows, DATE(col) AS flow_day FROM explode(array({days}))"
        )
    )
    return table


def test_retention_drops_expired_partitions_without_rewriting_files(spark, workspace):
    table = create_daily_table(spark, workspace, managed=True)
    files_before = list_data_files(table.location(spark))
    assert drop_expired_days(spark, table, TODAY, 5, workspace) == {
        date(1970, 1, 1): 1,
        date(2025, 3, 4): 2,
    }
    assert drop_expired_days(spark, table, TODAY, 5, workspace) == {}
    assert list_data_files(table.location(spark)) == [
        path for path in files_before if path.parent.name >= "flow_day=2025-03-05"
    ]
    assert (
        spark.sql(f"SHOW PARTITIONS {table.identifier}").count()
        == table.read(spark).count()
        == 3
    )


def test_retention_does_not_delete_files_from_other_runs(spark, workspace):
    table = create_daily_table(spark, workspace, managed=True)
    with pytest.raises(ValueError, match="didn't write"):
        drop_expired_days(spark, table, TODAY, 5)
    assert table.read(spark).count() == 6


def test_retention_on_external_table_only_updates_catalog(spark, workspace):
    table = create_daily_table(spark, workspace, managed=False)
    files_before = list_data_files(table.location(spark))
    drop_expired_days(spark, table, TODAY, 5)
    assert table.read(spark).count() == 3
    assert list_data_files(table.location(spark)) == files_before


def test_builds_iceberg_maintenance_statements():
    days = [date(1970, 1, 1), date(2025, 3, 4)]
    assert (
        build_drop_statement(ICEBERG_TABLE, days)
        == "DELETE FROM `lake`.`net`.`flows` WHERE flow_day <= DATE '2025-03-04'"
    )
    assert build_rewrite_statements(ICEBERG_TABLE, 64) == [
        "CALL `lake`.`system`.rewrite_data_files("
        "table => '`net`.`flows`', options => map('target-file-size-bytes', '64'))",
        "CALL `lake`.`system`.rewrite_manifests(table => '`net`.`flows`')",
    ]
