"""Tests for capturing input tables from a live pipeline."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from netweir.cli import main
from netweir.monitoring.capture import start_archive, list_table_files
from netweir.sources.datasets import dataset_path, load
from netweir.sources.message_log import open_topic_archive
from netweir.sources.storage import Storage
from netweir.streaming.ingest import ingest_flow_topic
from tests.builders import (
    make_flow,
    delete_last_commit,
    make_message,
    list_data_files,
    values,
)
from tests.compare import as_rows, to_multiset


def test_archive_preserves_messages_and_is_readable_by_jobs(spark, arrivals, workspace):
    output = dataset_path(workspace.root, "topic_messages")
    messages = [make_message(make_flow(), 70, 3), make_message(make_flow(), 5, 1)]
    for message in messages:
        arrivals.deliver([message, make_message(None, 0, topic="other")])
        main(
            f"archive --log {arrivals.log.path} --topic flows --start earliest --until-caught-up "
            f"--checkpoint {workspace.path('checkpoint')} --output {output}".split()
        )
    assert to_multiset(load(spark, workspace.root, "topic_messages")) == {
        tuple(row.values()): 1 for row in messages
    }
    assert to_multiset(ingest_flow_topic(spark, workspace.root)) == {
        values(make_flow()): 2
    }
    with pytest.raises(ValueError, match="is an archive"):
        open_topic_archive(workspace.root).publisher(spark)
    with pytest.raises(ValueError, match="has files already"):
        start_archive(arrivals.log.stream(spark), arrivals.log, workspace.catch_up())


def test_history_reads_batch_offset_ranges_from_checkpoint(spark, workspace):
    class FakeKafkaReader(SimpleDataSourceStreamReader):
        """Stream reader that reports offsets in the Kafka connector's format."""

        def initialOffset(self):
            return {"flows": {"0": 0, "1": 0}}

        def read(self, start):
            step = min(start["flows"]["0"] + 1, 3)
            return iter([(step,)] * (step - start["flows"]["0"])), {
                "flows": {"0": step, "1": 10 * step}
            }

    class Partitions(DataSource):
        def schema(self):
            return "step INT"

        def simpleStreamReader(self, schema):
            return FakeKafkaReader()

    checkpoint = workspace.path("checkpoint")
    spark.dataSource.register(Partitions)
    stream = spark.readStream.load(format="Partitions").writeStream.start(
        format="noop", checkpointLocation=checkpoint
    )
    stream.processAllAvailable()
    stream.stop()
    delete_last_commit(checkpoint)
    # Write the initial offsets the way the Kafka connector does.
    Storage(spark).write_text(
        f"{checkpoint}/sources/0/0", '\0v1\n{"flows":{"0":0,"1":4}}'
    )

    output = dataset_path(workspace.root, "stream_offsets")
    main(f"history --checkpoint {checkpoint} --stream lake --output {output}".split())
    history_df = load(spark, workspace.root, "stream_offsets")
    assert sorted(
        as_rows(
            history_df.selectExpr(*history_df.columns[:6], "committed_at >= planned_at")
        )
    ) == [
        ("lake", 0, "flows", 0, 0, 1, True),
        ("lake", 0, "flows", 1, 4, 10, True),
        ("lake", 1, "flows", 0, 1, 2, True),
        ("lake", 1, "flows", 1, 10, 20, True),
        ("lake", 2, "flows", 0, 2, 3, None),
        ("lake", 2, "flows", 1, 20, 30, None),
    ]


def test_files_command_lists_table_data_files(spark, workspace):
    table = workspace.table("flows", partition_by=("flow_day",))
    table.append(
        spark.range(0, 5, 1, 1).selectExpr(
            "id", "IF(id < 2, DATE '2025-03-09', NULL) AS flow_day"
        )
    )
    output = dataset_path(workspace.root, "data_files")
    main(f"files --database {workspace.name} --table flows --output {output}".split())
    files_df = (
        load(spark, workspace.root, "data_files")
        .filter("written_at IS NOT NULL")
        .orderBy("file_path")
    )
    dated_size, undated_size = (
        path.stat().st_size for path in list_data_files(table.location(spark))
    )
    assert as_rows(
        files_df.select("flow_day", "file_format", "size_bytes", "record_count")
    ) == [
        (date(2025, 3, 9), "parquet", dated_size, 2),
        (None, "parquet", undated_size, 3),
    ]


def test_file_listing_includes_empty_files(spark, workspace):
    table = workspace.table("numbers")
    for row_count in (0, 3):
        table.append(spark.range(0, row_count, 1, 1))
    assert to_multiset(list_table_files(spark, table).select("record_count")) == {
        (0,): 1,
        (3,): 1,
    }
