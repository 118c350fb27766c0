"""Tests that compare pipeline sizing estimates with actual ingest runs and codec output."""

from __future__ import annotations

from itertools import batched
from random import Random

import pyarrow as pa
import pytest

from netweir.monitoring.sizing import (
    CODECS,
    bytes_per_field,
    compression_per_codec,
    estimate_files_per_interval,
)
from netweir.session import scoped_settings
from netweir.sources.topics import EARLIEST
from netweir.streaming.ingest import Ingest
from tests.builders import (
    noon_plus,
    encode_datum,
    make_flow,
    make_dataframe,
    make_message,
    list_data_files,
)
from tests.compare import as_rows


def test_field_sizes_increase_at_varint_boundaries(spark):
    flows = [
        make_flow(bytes=63, writer_id="é" * 32),
        make_flow(bytes=64, writer_id=""),
        None,
    ]
    sizes_df = bytes_per_field(
        make_dataframe(
            spark,
            "topic_messages",
            [make_message(value, n) for n, value in enumerate(flows)],
        )
    )
    sizes_by_field = {
        field: sizes
        for field, *sizes in as_rows(
            sizes_df.select("field", "wire_bytes", "largest_bytes")
        )
    }
    assert (sizes_by_field["bytes"], sizes_by_field["writer_id"]) == ([3, 2], [67, 66])


def test_compressed_sizes_approximate_codec_output_on_whole_batches(spark):
    rng = Random(1)
    values_by_topic = {
        "flows": [
            encode_datum(
                make_flow(noon_plus(seconds=rng.random()), bytes=rng.getrandbits(30))
            )
            for _ in range(4000)
        ],
        "noise/1": [rng.randbytes(160) for _ in range(4000)],
    }
    messages = [
        make_message(value, n, topic=topic)
        for topic, values in values_by_topic.items()
        for n, value in enumerate(values)
    ]
    rows = compression_per_codec(
        make_dataframe(spark, "topic_messages", messages).coalesce(1)
    ).collect()
    assert {row[:2] for row in rows} == {
        (topic, codec) for topic in values_by_topic for codec in CODECS
    }
    for row in rows:
        payloads = [
            b"".join(values) for values in batched(values_by_topic[row.topic], 1600)
        ]
        assert (row.batches, row.value_bytes) == (3, sum(map(len, payloads)))
        compressed_bytes = sum(
            len(pa.compress(payload, row.codec)) for payload in payloads
        )
        assert row.wire_bytes == pytest.approx(compressed_bytes, rel=0.15)


def test_estimated_batch_and_file_counts_match_actual_ingest(
    spark, arrivals, workspace
):
    messages = [
        make_message(
            make_flow(noon_plus(hours=-4 * (n % 5))), n, at=noon_plus(seconds=n / 2)
        )
        for n in range(100, 160)
    ]
    for task_messages in batched(messages, 10):
        arrivals.deliver(task_messages)
    [estimate] = estimate_files_per_interval(
        arrivals.log.read(spark), [300], max_messages=50, task_messages=10
    ).collect()
    backlog = arrivals.log.as_backlog(spark, "flows", 50)
    for layout, partition_columns in {
        "unpartitioned": (),
        "daily": ("flow_day",),
        "hourly": ("flow_day", "flow_hour"),
    }.items():
        table = workspace.table(layout, partition_by=partition_columns)
        with scoped_settings(spark, {"spark.sql.files.openCostInBytes": 1 << 40}):
            query = Ingest(
                backlog, "flows", table, workspace.catch_up(layout), EARLIEST, 50
            ).launch(spark)
            query.awaitTermination()
        assert estimate.batches == query.lastProgress.batchId + 1 == 2
        assert estimate[f"{layout}_files"] == len(
            list_data_files(table.location(spark))
        )


def test_last_backlog_batch_includes_newly_arrived_messages(spark):
    messages = [
        make_message(make_flow(), n, at=noon_plus(minutes=minute))
        for n, minute in enumerate([0] * 6 + [1] * 4 + [9])
    ]
    estimate_df = estimate_files_per_interval(
        make_dataframe(spark, "topic_messages", messages),
        [60],
        max_messages=5,
        task_messages=2,
    )
    assert as_rows(estimate_df.select("batches", "unpartitioned_files")) == [(3, 7)]
