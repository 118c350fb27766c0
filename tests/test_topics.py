"""Tests for message log publishing, topic copying and Kafka connector options."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, concat_ws, element_at, explode, lit

from netweir.operators.publish import deliver, replay_records, replay_table_to_topic
from netweir.plans.stored import ScratchScope
from netweir.schema import MESSAGE_SCHEMA
from netweir.sources.kafka import KafkaCluster, from_kafka_rows, to_kafka_rows
from netweir.sources.message_log import MessageLog
from netweir.sources.topics import EARLIEST, LATEST, SendRejectedError
from netweir.streaming.ingest import Ingest
from netweir.streaming.relay import ORIGIN_COLUMNS, repartition_topic, start_topic_copy
from tests.builders import (
    make_flow,
    delete_last_commit,
    make_dataframe,
    local_path,
    make_numbered_messages,
)
from tests.compare import (
    as_rows,
    assert_matches_sql,
    assert_non_decreasing,
    to_multiset,
    partition_sizes,
)


def create_numbered_messages_df(spark, start: int, end: int, topic_expr="'a'"):
    return spark.range(start, end, 1, 3).selectExpr(
        f"{topic_expr} AS topic", "BINARY(STRING(id)) AS msg_value"
    )


def test_publisher_balances_partitions_and_continues_offsets_across_sends(
    spark, workspace
):
    log = MessageLog(workspace.path("topics"), partitions=4, file_messages=7)
    publisher = log.publisher(spark)
    publisher.send(
        create_numbered_messages_df(spark, 0, 41, "IF(id % 3 = 0, 'a', 'b')")
    )
    publisher.send(create_numbered_messages_df(spark, 41, 42))
    log.publisher(spark).send(create_numbered_messages_df(spark, 42, 51))
    assert sorted(
        int(value) for (value,) in as_rows(log.read(spark).select("msg_value"))
    ) == list(range(51))
    assert partition_sizes(log.read(spark, "a")) == {0: 6, 1: 6, 2: 6, 3: 6}
    assert partition_sizes(log.read(spark, "b")) == {0: 7, 1: 7, 2: 7, 3: 6}
    assert max(to_multiset(log.read(spark).select("_metadata.file_path")).values()) <= 7


def test_send_is_idempotent_per_label(spark, workspace):
    log = MessageLog(workspace.path("topics"))
    for _ in range(2):
        log.publisher(spark).send(create_numbered_messages_df(spark, 0, 5), "first")
    assert log.read(spark).count() == 5


def test_published_records_are_ingested_in_offset_order_within_batch_limit(
    spark, workspace
):
    log = MessageLog(workspace.path("topics"), partitions=2, file_messages=4)
    flows_df = make_dataframe(
        spark,
        "flow_records",
        [*(make_flow(bytes=size) for size in range(10)), make_flow(bytes=None)],
    ).coalesce(2)
    assert replay_records(flows_df, log.publisher(spark), "flows", cycles=2) == 1
    metadata_columns = ["msg_partition", "msg_offset"]
    ingest = Ingest(
        log,
        "flows",
        workspace.table("flows"),
        workspace.catch_up(),
        EARLIEST,
        8,
        metadata_columns,
        batch_column="no",
    )
    ingested_df = ingest.run_to_end(spark)
    assert to_multiset(ingested_df.select("bytes")) == {
        (size,): 2 for size in range(10)
    }
    assert max(to_multiset(ingested_df.select("no")).values()) <= 8
    assert_non_decreasing(as_rows(ingested_df.select(*metadata_columns, "no")))


def test_replay_rejects_negative_cycles(spark, small_dir):
    with pytest.raises(ValueError, match="cycle"):
        replay_table_to_topic(spark, small_dir, cycles=-1)


def test_replay_sends_every_complete_row_three_times(spark, odd_dir):
    replayed_df = replay_table_to_topic(spark, odd_dir)
    assert_matches_sql(
        replayed_df.select("topic", "key_hex", "value_hex"),
        odd_dir,
        """SELECT 'flows_replay' AS topic, NULL::VARCHAR AS key_hex, value_hex
           FROM encoded_flows, range(3) WHERE missing_field IS NULL""",
    )
    sizes = partition_sizes(replayed_df)
    assert (
        sorted(sizes) == list(range(9))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


@pytest.mark.parametrize(
    "max_messages", [5_000_000, 200], ids=["one batch", "several batches"]
)
def test_repartition_topic_balances_partitions_and_preserves_order(
    spark, odd_dir, max_messages
):
    repartitioned_df = repartition_topic(spark, odd_dir, max_messages=max_messages)
    assert_matches_sql(
        repartitioned_df.drop("msg_partition", "msg_offset"),
        odd_dir,
        """SELECT msg_partition AS source_partition, msg_offset AS source_offset, msg_timestamp,
               lower(hex(msg_value)) AS value_hex
           FROM topic_messages WHERE topic = 'flows'""",
    )
    sizes = partition_sizes(repartitioned_df)
    assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) <= 1
    partition_pair = concat_ws(">", "source_partition", "msg_partition")
    assert_non_decreasing(
        as_rows(repartitioned_df.select(partition_pair, "source_offset", "msg_offset"))
    )


def test_topic_copy_resumes_after_crash(spark, arrivals, workspace):
    target_log = MessageLog(workspace.path("copy"), partitions=2)
    run_config = workspace.catch_up()

    def run_copy() -> None:
        start_topic_copy(
            arrivals.log.stream(spark), target_log, "wider", run_config
        ).awaitTermination()

    arrivals.deliver(make_numbered_messages([5, 6, 7]))
    run_copy()
    delete_last_commit(run_config.checkpoint)
    run_copy()
    arrivals.deliver(make_numbered_messages([8, 9, 10]))
    run_copy()
    copied_df = target_log.read(spark, "wider", ORIGIN_COLUMNS)
    assert partition_sizes(copied_df) == {0: 3, 1: 3}
    assert sorted(as_rows(copied_df.select("source_offset"))) == [
        (offset,) for offset in range(5, 11)
    ]


def test_repeated_messages_are_staged_once_and_written_in_offset_order(
    spark, workspace, monkeypatch
):
    original_store = ScratchScope.store
    staged_counts = []
    monkeypatch.setattr(
        ScratchScope,
        "store",
        lambda scope, df: staged_counts.append(df.count()) or original_store(scope, df),
    )
    log = MessageLog(workspace.path("topics"), partitions=3, file_messages=20)
    cycles = element_at(
        lit([45, 0, 1, *[6] * 7]), col("msg_value").cast("string").cast("int") + 1
    )
    log.publisher(spark).send(
        create_numbered_messages_df(spark, 0, 10).withColumn("cycles", cycles)
    )
    published_df = log.read(spark, "a")
    assert to_multiset(published_df.select("msg_value")) == {
        (b"0",): 45,
        (b"2",): 1,
        **{(b"%d" % n,): 6 for n in range(3, 10)},
    }
    assert staged_counts == [9] and partition_sizes(published_df) == {
        0: 30,
        1: 29,
        2: 29,
    }
    assert max(to_multiset(published_df.select("_metadata.file_path")).values()) <= 20
    assert_non_decreasing(
        as_rows(
            published_df.select(
                "msg_partition", "msg_offset", "_metadata.file_modification_time"
            )
        )
    )


def test_topic_reader_skips_files_of_other_topics(spark, workspace):
    log = MessageLog(workspace.path("topics"))
    for topic in ("flows", "other"):
        replay_records(
            make_dataframe(spark, "flow_records", [make_flow()]),
            log.publisher(spark),
            topic,
        )
    for path in log.read(spark, "other").inputFiles():
        local_path(path).write_text("spoiled on purpose")
    assert (
        Ingest(log, "flows", workspace.table("flows"), workspace.catch_up(), EARLIEST)
        .run_to_end(spark)
        .count()
        == 1
    )


def test_deliver_uses_each_client_id_and_retries_only_rejected_sends(
    spark, monkeypatch
):
    remaining_failures = {"b": 2, "c": 9}
    received = []

    def fake_write(cluster, messages, client):
        remaining_failures[client] = remaining_failures.get(client, 0) - 1
        if remaining_failures[client] >= 0:
            raise OSError("queue full")
        received.append(
            (
                cluster.writer_options(client)["kafka.client.id"],
                to_kafka_rows(messages).count(),
            )
        )

    monkeypatch.setattr(KafkaCluster, "_write", fake_write)
    client_ids = explode(lit(["a", "b", "c"]))
    with pytest.raises(SendRejectedError, match="messages of c were"):
        deliver(
            create_numbered_messages_df(spark, 0, 2).withColumns(
                {"client_id": client_ids, "cycles": lit(3)}
            ),
            KafkaCluster("k"),
            4,
            0,
        )
    assert received == [("a", 6), ("b", 6)]


def test_kafka_reader_and_writer_options():
    cluster = KafkaCluster("broker:9092", {"kafka.security.protocol": "SSL"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    reader_options = {
        "subscribe": "flows",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    partition_options = {"maxRecordsPerPartition": "250000"}
    producer_options = {
        "batch.size": "262144",
        "linger.ms": "10",
        "acks": "1",
        "compression.type": "snappy",
    }
    assert (
        cluster.reader_options("flows", LATEST, 500)
        == common_options | reader_options | partition_options
    )
    assert cluster.writer_options() == common_options | {
        f"kafka.{key}": value for key, value in producer_options.items()
    }
    assert "SSL" not in repr(cluster)


def test_kafka_partitions_without_saved_offset_start_from_earliest(spark):
    saved_offsets_df = spark.createDataFrame(
        [("flows", 1, 70), ("lab", 0, 3)], ["topic", "msg_partition", "next_offset"]
    )
    options = KafkaCluster("broker:9092", partitions=3).reader_options(
        "flows", saved_offsets_df, 500
    )
    assert json.loads(options["startingOffsets"]) == {
        "flows": {"0": -2, "1": 70, "2": -2}
    }
    with pytest.raises(ValueError, match="number of partitions"):
        KafkaCluster("broker:9092").reader_options("flows", saved_offsets_df, 500)


def test_kafka_rows_map_to_envelopes_and_back(spark):
    kafka_schema = """
        key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP, timestampType INT"""
    sent_at = datetime(2025, 3, 9, 2, 30)
    envelopes_df = from_kafka_rows(
        spark.createDataFrame(
            [(b"k", b"v", "t", 1, 2, sent_at.replace(tzinfo=UTC), 0)], kafka_schema
        )
    )
    assert envelopes_df.schema == MESSAGE_SCHEMA
    assert as_rows(envelopes_df) == [("t", 1, 2, sent_at, 0, b"k", b"v")]
    assert to_kafka_rows(envelopes_df).toArrow().to_pylist() == [
        {"topic": "t", "key": b"k", "value": b"v"}
    ]
