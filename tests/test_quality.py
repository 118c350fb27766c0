"""Tests for validation, repair and sampling behavior that the returned results don't expose."""

from __future__ import annotations

from collections import Counter

import pytest

from netweir.operators.quality import split_by_validity
from netweir.operators.repair import backfill, redrive
from netweir.operators.sampling import sample_flows_by_size, threshold_sample
from netweir.sources.datasets import load
from tests.builders import (
    NOON,
    encode_datum,
    make_flow,
    make_dataframe,
    make_message,
    make_numbered_messages,
    values,
)
from tests.compare import as_rows, to_multiset, is_plausible_count


def test_split_by_validity_leaves_records_unchanged(spark, workspace):
    clean_table = workspace.table("clean")
    rejected_table = workspace.table("rejected")
    invalid_flow = make_flow(ip_src="::1", ip_dst=None, packets=0)
    split_by_validity(
        make_dataframe(spark, "flow_records", [make_flow(), invalid_flow, make_flow()]),
        clean_table,
        rejected_table,
    )
    assert as_rows(clean_table.read(spark)) == [values(make_flow())] * 2
    assert as_rows(rejected_table.read(spark)) == [
        (*values(invalid_flow), "null_field,address,range")
    ]


def test_backfill_handles_large_offset_gap_and_is_idempotent(spark, workspace):
    gap_end = 2**50
    messages_df = make_dataframe(
        spark,
        "topic_messages",
        make_numbered_messages(
            [0, 4, 5, 2**16 - 1, 2**16, 2**40, gap_end, gap_end + 9]
        ),
    )
    offset_ranges = [
        ("lake", batch_id, "flows", 0, *bounds, NOON, NOON)
        for batch_id, bounds in enumerate([(gap_end, gap_end + 1), (1, 5)])
    ]
    table = workspace.table("recovered")
    for _ in range(2):
        backfill(
            messages_df, make_dataframe(spark, "stream_offsets", offset_ranges), table
        )
    assert sorted(as_rows(table.read(spark).select("bytes"))) == [
        (5,),
        (2**16 - 1,),
        (2**16,),
        (2**40,),
    ]


def test_redrive_is_idempotent_and_quarantines_unrecoverable_messages_unchanged(
    spark, workspace
):
    # Synthetic payloads: a valid datum with a framing header, and undecodable bytes.
    framed = b"\0\x80\0\0\1" + encode_datum(make_flow())
    malformed = b"\1noise"
    messages_df = make_dataframe(
        spark,
        "edge_messages",
        [
            make_message(make_flow(), 0),
            make_message(framed, 1),
            make_message(malformed, 2),
        ],
    )
    flows_table = workspace.table("flows")
    quarantine_table = workspace.table("quarantine")
    for _ in range(2):
        redrive(messages_df, flows_table, quarantine_table)
    assert as_rows(flows_table.read(spark)) == [
        ("flows", 0, 1, 2**31 + 1, *values(make_flow()))
    ]
    assert as_rows(quarantine_table.read(spark)) == [
        (*make_message(malformed, 2).values(), "bad_length")
    ]


def test_duplicates_are_sampled_independently_and_deterministically(spark):
    flows_df = make_dataframe(
        spark,
        "flow_records",
        [make_flow(bytes=25)] * 4000
        + [make_flow(bytes=100)] * 3
        + [make_flow(bytes=0)],
    )
    sample_counts = to_multiset(
        threshold_sample(flows_df, threshold=100).select("bytes", "weighted_bytes")
    )
    assert sample_counts.keys() == {(25, 100), (100, 100)}
    assert (
        is_plausible_count(sample_counts[25, 100], 1000)
        and sample_counts[100, 100] == 3
    )
    assert (
        to_multiset(
            threshold_sample(flows_df.repartition(5), threshold=100).select(
                "bytes", "weighted_bytes"
            )
        )
        == sample_counts
    )


@pytest.mark.parametrize("data_dir", ["odd_dir", "medium_dir"], indirect=True)
def test_keeps_all_large_flows_and_samples_small_flows_proportionally_to_size(
    spark, data_dir
):
    flows_df = load(spark, data_dir, "flow_records")
    sample_df = sample_flows_by_size(spark, data_dir)
    unweighted_df = sample_df.drop("weighted_bytes")
    assert not to_multiset(unweighted_df) - to_multiset(flows_df.filter("bytes > 0"))
    assert to_multiset(unweighted_df.filter("bytes >= 100000")) == to_multiset(
        flows_df.filter("bytes >= 100000")
    )
    assert sample_df.filter("weighted_bytes != greatest(bytes, 100000)").isEmpty()
    sample_counts = Counter(
        protocol
        for (protocol,) in as_rows(
            unweighted_df.filter("bytes < 100000").select("ip_proto")
        )
    )
    for protocol, total_bytes in as_rows(
        flows_df.filter("bytes BETWEEN 1 AND 99999").groupBy("ip_proto").sum("bytes")
    ):
        assert is_plausible_count(sample_counts[protocol], total_bytes / 100_000)
