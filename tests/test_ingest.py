"""Tests for streaming ingestion: output rows, starting offsets, shutdown, restarts and crash recovery."""

from __future__ import annotations

import time
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from netweir.operators.payload import decode_messages, is_decode_error
from netweir.plans.stored import create_scratch_folder
from netweir.schema import POSITION_COLUMNS
from netweir.sources.topics import EARLIEST, LATEST
from netweir.streaming.fleet import ingest_stop_on_damage, table_name_for
from netweir.streaming.ingest import Ingest, ingest_flow_topic, ingest_rate_limited
from netweir.streaming.runner import CheckpointMismatchError, StreamRun
from netweir.streaming.tuning import DEFAULT_TRIALS, Trial, ingest_settings_benchmark
from tests.builders import (
    noon_plus,
    encode_datum,
    make_flow,
    delete_last_commit,
    make_dataframe,
    local_path,
    make_message,
    make_numbered_messages,
    parquet_codecs,
    write_tables,
)
from tests.compare import (
    as_rows,
    assert_matches_sql,
    assert_non_decreasing,
    to_multiset,
    query,
)

# Synthetic test payload that is not a valid encoding of any record.
CORRUPT_PAYLOAD = b"\x01not a datum"


@pytest.fixture
def ingest(arrivals, workspace) -> Ingest:
    return Ingest(
        arrivals.log, "flows", workspace.table("flows"), workspace.catch_up(), EARLIEST
    )


def sizes(df) -> list[int]:
    return sorted(size for (size,) in as_rows(df.select("bytes")))


def test_defaults(arrivals, workspace):
    ingest = Ingest(
        arrivals.log, "flows", workspace.table("flows"), StreamRun("checkpoint")
    )
    assert (ingest.start, ingest.max_messages) == (LATEST, 5_000_000)
    assert ingest.run.trigger == {"processingTime": "60000 milliseconds"}


@pytest.mark.parametrize(
    "layout, earlier",
    [
        ({}, []),
        ({}, [99]),
        ({"partition_by": ("flow_day",), "distribution": "hash"}, []),
    ],
    ids=["new table", "table with rows", "gathered partitions"],
)
def test_ingests_exactly_once_across_restarts_and_crash(
    spark, arrivals, ingest, layout, earlier
):
    ingest = replace(ingest, table=replace(ingest.table, **layout))
    for size in earlier:
        ingest.table.append(
            make_dataframe(spark, "flow_records", [make_flow(bytes=size)])
        )
    arrivals.deliver(make_numbered_messages([1, 2]))
    assert sizes(ingest.run_to_end(spark)) == [1, 2, *earlier]

    delete_last_commit(ingest.run.checkpoint)
    assert sizes(ingest.run_to_end(spark)) == [1, 2, *earlier]
    arrivals.deliver(make_numbered_messages([3]))
    assert sizes(ingest.run_to_end(spark)) == [1, 2, 3, *earlier]
    assert sizes(ingest.run_to_end(spark)) == [1, 2, 3, *earlier]
    assert parquet_codecs(ingest.table.location(spark)) == {"ZSTD"}


def test_file_sink_writes_no_duplicates_after_crash(spark, arrivals, ingest):
    arrivals.deliver(make_numbered_messages([1, 2]))
    ingest = replace(ingest, source=arrivals.log.as_backlog(spark))
    ingest.run_to_end(spark)
    delete_last_commit(ingest.run.checkpoint)
    assert sizes(ingest.run_to_end(spark)) == [1, 2]


def test_restart_after_crash_also_reads_new_messages(spark, arrivals, ingest):
    arrivals.deliver(make_numbered_messages([1]))
    ingest.run_to_end(spark)
    delete_last_commit(ingest.run.checkpoint)
    arrivals.deliver(make_numbered_messages([2]))
    assert sizes(ingest.run_to_end(spark)) == [1, 2]


def test_discards_output_of_failed_task_attempt(spark, arrivals, ingest):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def decode_and_fail_once(messages_df, keep):
        records_df = decode_messages(messages_df, keep)
        return records_df.mapInArrow(fail_first_attempt, records_df.schema)

    arrivals.deliver(make_numbered_messages(range(50)))
    assert sizes(
        replace(ingest, decode=decode_and_fail_once).run_to_end(spark)
    ) == list(range(50))


def test_processing_time_stream_runs_until_stopped(spark, arrivals, ingest):
    arrivals.deliver(make_numbered_messages([1]))
    stream = replace(
        ingest, run=StreamRun(ingest.run.checkpoint, interval_seconds=0.05)
    ).launch(spark)
    try:
        stream.processAllAvailable()
        arrivals.deliver(make_numbered_messages([2]))
        # The first call may return based on a directory listing that started before the messages arrived.
        stream.processAllAvailable()
        stream.processAllAvailable()
        assert stream.isActive
    finally:
        stream.stop()
    assert sizes(ingest.table.read(spark)) == [1, 2]


def test_rejects_mismatched_checkpoint_and_table(spark, arrivals, workspace, ingest):
    arrivals.deliver(make_numbered_messages([1]))
    ingest.run_to_end(spark)
    with pytest.raises(CheckpointMismatchError):
        replace(ingest, run=workspace.catch_up("another")).launch(spark)
    with pytest.raises(CheckpointMismatchError):
        replace(ingest, table=workspace.table("another")).launch(spark)


def test_rejects_table_with_different_schema(spark, ingest):
    ingest.table.append(spark.range(1))
    with pytest.raises(ValueError, match="has columns"):
        ingest.launch(spark)


def test_rejects_table_with_different_file_format(spark, arrivals, ingest):
    replace(ingest.table, file_format="avro").append(
        make_dataframe(spark, "flow_records", [make_flow(bytes=99)])
    )
    arrivals.deliver(make_numbered_messages([1]))
    with pytest.raises(StreamingQueryException, match="plain parquet files"):
        ingest.run_to_end(spark)
    assert sizes(ingest.table.read(spark)) == [99]


def test_latest_is_resolved_on_first_start_and_skipped_messages_are_not_decoded(
    spark, arrivals, ingest
):
    ingest = replace(ingest, start=LATEST)
    arrivals.deliver([*make_numbered_messages([1]), make_message(CORRUPT_PAYLOAD, 2)])
    assert sizes(ingest.run_to_end(spark)) == []
    arrivals.deliver(
        make_numbered_messages([3, 4]) + make_numbered_messages([0], partition=5)
    )
    assert sizes(ingest.run_to_end(spark)) == [0, 3, 4]


def test_rejects_unknown_starting_position(spark, ingest):
    with pytest.raises(ValueError, match="newest"):
        replace(ingest, start="newest").launch(spark)


def test_corrupt_message_fails_every_run_and_leaves_batch_uncommitted(
    spark, arrivals, ingest
):
    arrivals.deliver(make_numbered_messages([1]))
    ingest.run_to_end(spark)
    arrivals.deliver(make_numbered_messages([2]))
    arrivals.deliver([make_message(CORRUPT_PAYLOAD, 3)])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="flows/0/3") as exc_info:
            ingest.run_to_end(spark)
        assert is_decode_error(exc_info.value)
        assert sizes(ingest.table.read(spark)) == [1]


def test_ignores_corrupt_message_in_another_topic(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        topic_messages=[
            *make_numbered_messages([1]),
            make_message(CORRUPT_PAYLOAD, 2, topic="Flows"),
        ],
    )
    assert sizes(ingest_flow_topic(spark, data_dir)) == [1]


@pytest.mark.parametrize(
    "finished", [True, False], ids=["file sink", "labelled appends"]
)
def test_fanout_writes_all_partitions_without_sort_or_shuffle(
    spark, arrivals, workspace, ingest, finished
):
    root_dir = local_path(workspace.root)
    late_hours = range(1, 130)

    def wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 60
        while len(list(root_dir.rglob("flow_hour=*/*.parquet"))) < len(late_hours) + 2:
            assert (
                time.monotonic() < deadline
            ), "the rows are held back for a sort or a shuffle"
            time.sleep(0.2)

    def decode_and_wait_for_files(messages_df, keep):
        records_df = decode_messages(messages_df, keep)
        return records_df.mapInArrow(wait_for_files, records_df.schema)

    payloads = [
        *(make_flow(noon_plus(hours=-hours)) for hours in late_hours),
        None,
        *[encode_datum(make_flow(noon_plus(hours=1)))] * 15_000,
    ]
    arrivals.deliver(
        [make_message(value, offset) for offset, value in enumerate(payloads)]
    )
    hourly_table = replace(ingest.table, partition_by=("flow_day", "flow_hour"))
    original_conf = spark.conf.getAll
    source = arrivals.log.as_backlog(spark) if finished else arrivals.log
    result_df = replace(
        ingest, source=source, table=hourly_table, decode=decode_and_wait_for_files
    ).run_to_end(spark)
    late_counts = {
        (noon_plus(hours=-hours).date(), noon_plus(hours=-hours).hour): 1
        for hours in late_hours
    }
    assert to_multiset(result_df.select("flow_day", "flow_hour")) == {
        (date(2025, 3, 9), 13): 15_000,
        (None, None): 1,
        **late_counts,
    }
    assert spark.conf.getAll == original_conf


def test_hash_distribution_decodes_each_batch_once_and_cleans_up_scratch_files(
    spark, arrivals, ingest
):
    decoded_count = spark.sparkContext.accumulator(0)
    scratch_dir = local_path(create_scratch_folder(spark).path).parent

    def count_rows(batches):
        for batch in batches:
            decoded_count.add(batch.num_rows)
            yield batch

    def decode_and_count(messages_df, keep):
        records_df = decode_messages(messages_df, keep)
        return records_df.mapInArrow(count_rows, records_df.schema)

    arrivals.deliver(make_numbered_messages(range(30)))
    paths_before = set(scratch_dir.glob("*"))
    table = replace(
        ingest.table, partition_by=("flow_day",), distribution="hash", rows_per_file=10
    )
    assert sizes(
        replace(ingest, table=table, decode=decode_and_count).run_to_end(spark)
    ) == list(range(30))
    assert (decoded_count.value, set(scratch_dir.glob("*"))) == (30, paths_before)


def test_processes_backlog_in_order_in_bounded_batches(spark, odd_dir):
    result_df = ingest_rate_limited(spark, odd_dir)
    assert_matches_sql(
        result_df.drop("batch_no"),
        odd_dir,
        "SELECT msg_partition, msg_offset, $record FROM flow_topic",
    )
    rows = as_rows(result_df.select(*POSITION_COLUMNS, "batch_no"))
    batch_sizes = Counter(batch_no for *_, batch_no in rows)
    assert sorted(batch_sizes) == list(range(5))
    assert max(batch_sizes.values()) <= -(-len(rows) // 5)
    assert_non_decreasing(rows)


@pytest.mark.parametrize(
    "lengths, in_order, copied",
    [
        ([5, 5, 5, 5], True, 0),
        ([20], False, 20),
        ([10, 1, 1, 1], False, 0),
        ([2, 14, 2, 2], False, 14),
    ],
    ids=["even and ordered", "long", "uneven", "one long among short"],
)
def test_backlog_copies_only_oversized_files(
    spark, arrivals, ingest, lengths, in_order, copied
):
    for partition, length in enumerate(lengths):
        arrivals.deliver(make_numbered_messages(range(length), partition))
    backlog = arrivals.log.as_backlog(spark, "flows", 10, in_order)
    result_df = replace(
        ingest, source=backlog, max_messages=10, batch_column="batch_no"
    ).run_to_end(spark)
    copied_paths = [
        source.path for source in backlog.sources if source.path != arrivals.log.path
    ]
    assert sum(spark.read.parquet(path).count() for path in copied_paths) == copied
    assert sizes(result_df) == sorted(
        size for length in lengths for size in range(length)
    )
    assert 9 <= max(to_multiset(result_df.select("batch_no")).values()) <= 10


def test_combines_small_live_log_files_into_full_batches(spark, arrivals, ingest):
    for start_offset in range(100, 220, 10):
        arrivals.deliver(make_numbered_messages(range(start_offset, start_offset + 10)))
    result_df = replace(ingest, max_messages=60, batch_column="batch_no").run_to_end(
        spark
    )
    assert to_multiset(result_df.select("batch_no")) == {(0,): 60, (1,): 60}


def test_late_oversized_file_is_committed_exactly_once_in_bounded_batches(
    spark, arrivals, ingest
):
    ingest = replace(
        ingest, max_messages=20, keep=POSITION_COLUMNS, batch_column="batch_no"
    )
    arrivals.deliver(make_numbered_messages(range(5)))
    stream = replace(
        ingest, run=StreamRun(ingest.run.checkpoint, interval_seconds=0.05)
    ).launch(spark)
    try:
        stream.processAllAvailable()
        arrivals.deliver(make_numbered_messages(reversed(range(5, 50))))
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    delete_last_commit(ingest.run.checkpoint)
    arrivals.deliver(make_numbered_messages([50]))
    result_df = ingest.run_to_end(spark)
    assert to_multiset(result_df.select("batch_no")) == {
        (0,): 5,
        (1,): 20,
        (2,): 20,
        (3,): 5,
        (4,): 1,
    }
    assert sizes(result_df) == list(range(51))
    assert_non_decreasing(as_rows(result_df.select(*POSITION_COLUMNS, "batch_no")))


def test_commits_earlier_batches_before_stopping_on_corrupt_message(spark, tmp_path):
    valid_messages = [
        make_message(make_flow(), offset, topic=topic)
        for topic in ("bad", "good")
        for offset in (9, 4, 3, 2, 1, 0)
    ]
    data_dir = write_tables(
        tmp_path,
        edge_messages=[make_message(CORRUPT_PAYLOAD, 5, topic="bad"), *valid_messages],
    )
    assert sorted(as_rows(ingest_stop_on_damage(spark, data_dir, max_messages=2))) == [
        ("bad", 0, True, 5, 5, 4),
        ("good", 0, False, None, 6, 6),
    ]


def test_corrupt_message_stops_only_its_own_topic(spark, odd_dir):
    report_df = ingest_stop_on_damage(spark, odd_dir)
    assert_matches_sql(
        report_df.drop("rows_landed"),
        odd_dir,
        """SELECT topic, msg_partition, stopped, first_damaged_offset,
               count(*) FILTER (msg_offset < first_damaged_offset IS NOT false) AS sound_messages
           FROM (
               SELECT *, bool_or(damaged) OVER (PARTITION BY topic) AS stopped,
                   min(msg_offset) FILTER (damaged) OVER (PARTITION BY topic, msg_partition) AS first_damaged_offset
               FROM decoded_edge
           )
           GROUP BY ALL""",
    )
    rows = report_df.collect()
    assert {row.stopped for row in rows} == {True, False}
    assert all(
        row.rows_landed == (0 if row.stopped else row.sound_messages) for row in rows
    )


def test_similar_topics_get_different_tables():
    assert len({table_name_for(topic) for topic in ["a.b", "a_b", "A_B", "é", ""]}) == 5


@pytest.mark.parametrize("total", [100, 15_000_000, 10**12])
def test_benchmark_varies_batch_limit_at_any_input_size(total):
    limits = [
        trial.file_messages(total) * trial.partitions
        for trial in (Trial(), Trial(least_batches=3))
    ]
    assert 5_000_000 >= limits[0] >= 2.9 * limits[1]


def test_every_benchmark_trial_ingests_entire_topic(spark, odd_dir):
    [(message_count,)] = query(
        odd_dir, "SELECT count(*) FROM topic_messages WHERE topic = 'flows'"
    )
    trials = ingest_settings_benchmark(spark, odd_dir).collect()
    assert len(trials) == len(DEFAULT_TRIALS)
    for trial in trials:
        assert trial.records == message_count <= trial.batches * trial.batch_limit
        assert trial.batches >= trial.least_batches and trial.records_per_second > 0
