"""Boundary tests for each report, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from itertools import accumulate
from typing import NamedTuple

import pytest

from netweir.jobs import JOBS
from tests.builders import (
    NOON,
    NULL_RECORD,
    noon_plus,
    avro_field,
    encode_datum,
    make_flow,
    make_message,
    write_tables,
)
from tests.compare import to_multiset

DAY = NOON.date()
MIB = 1 << 20


class BoundaryCase(NamedTuple):
    tables: dict[str, list]
    columns: str
    expected: list[tuple]


def make_messages(*values: dict | bytes | None) -> list[dict]:
    return [make_message(value, offset) for offset, value in enumerate(values)]


def make_sized_messages(
    *specs: tuple[int, int | None, float], partition: int = 0
) -> list[dict]:
    """Build messages from (offset, payload size, send time in seconds after noon) tuples."""
    return [
        make_message(
            size and b"x" * size, offset, partition, noon_plus(seconds=seconds)
        )
        for offset, size, seconds in specs
    ]


def read(
    batch_id: int,
    start_offset: int,
    end_offset: int,
    took: float | None = 1,
    partition: int = 0,
) -> tuple:
    """Build an offset range row for the `lake` consumer, planned `batch_id` minutes after noon."""
    committed_at = None if took is None else noon_plus(minutes=batch_id, seconds=took)
    return (
        "lake",
        batch_id,
        "flows",
        partition,
        start_offset,
        end_offset,
        noon_plus(minutes=batch_id),
        committed_at,
    )


def file(
    path: str, size: int = 1, written: datetime = NOON, day: date | None = None
) -> tuple:
    return path, "t", day, "parquet", size, None, written


def make_scan_flows(
    source: str, host_count: int, port_count: int, flags: int = 2
) -> list[dict]:
    probe = make_flow(ip_src=source, tcp_flags=flags)
    return [
        probe | {"ip_dst": f"h{index % host_count}", "port_dst": index % port_count}
        for index in range(15)
    ]


def make_beacon_flows(source: str, *gaps: int) -> list[dict]:
    return [
        make_flow(noon_plus(seconds=seconds), ip_src=source)
        for seconds in accumulate(gaps, initial=0)
    ]


def make_reply_flow(**delay: float) -> dict:
    return make_flow(
        noon_plus(**delay),
        ip_src="58.8.0.1",
        ip_dst="10.34.0.1",
        port_src=53,
        port_dst=443,
    )


ADDRESS_BLOCKS = [
    (1, "10.0.0.0/24", "internal"),
    (3, "10.0.0.0/30", "external"),
    (2, "10.0.0.0/30", None),
]
BLOCK_BOUNDARY_FLOWS = [
    make_flow(ip_src=source)
    for source in ("10.0.0.3", "10.0.0.4", "10.0.0.255", "10.0.1.0", "10.0.0.03")
]
FILES = [
    file("a", 96 * MIB - 1),
    file("b", 32 * MIB + 1),
    file("c", 0),
    file("d", 96 * MIB),
]
OFFSET_RESET_TABLES = {
    "topic_messages": make_messages(*[None] * 10),
    "stream_offsets": [
        read(0, 1, 3),
        read(1, 6, 8),
        read(2, 2, 4),
        read(3, 4, 10, took=None),
    ],
}
HISTORY = {
    "table_snapshots": [
        (9, "t", datetime(2025, 3, 1), None),
        (4, "t", datetime(2025, 3, 4), None),
        (5, "t", datetime(2025, 3, 4), None),
        (2, "t", datetime(2025, 3, 5), None),
        (3, "t", datetime(2025, 3, 6), None),
        (7, "stopped", datetime(2025, 3, 1), None),
    ],
    "snapshot_files": [
        *(
            (9, path, True)
            for path in ("freed", "shared", "still kept", "back", "lost")
        ),
        *((5, path, False) for path in ("freed", "shared", "back")),
        (2, "freed", False),
        (3, "still kept", False),
        (3, "back", True),
        (7, "shared", True),
        (99, "failed", True),
    ],
    "data_files": [
        *map(file, ("freed", "shared", "still kept")),
        file("back", day=DAY),
        file("failed", written=datetime(2025, 3, 6, 23, 59, 59)),
        file("new", written=datetime(2025, 3, 7)),
    ],
}

CASES = {
    "ingest_from_saved_offsets": BoundaryCase(
        OFFSET_RESET_TABLES, "msg_offset", [(offset,) for offset in range(4, 10)]
    ),
    "backfill_skipped_offsets": BoundaryCase(
        OFFSET_RESET_TABLES, "msg_offset", [(4,), (5,)]
    ),
    "delivery_audit": BoundaryCase(
        OFFSET_RESET_TABLES,
        "read_once read_again before_start pending skipped",
        [(4, 1, 1, 2, 2)],
    ),
    "consumer_lag": BoundaryCase(
        {
            "topic_messages": make_sized_messages((3, 1, 0), (4, 5, 9), (9, None, 2)),
            "stream_offsets": OFFSET_RESET_TABLES["stream_offsets"],
        },
        "saved_offset pending_messages pending_bytes oldest_pending",
        [(4, 2, 5, noon_plus(seconds=2))],
    ),
    "batch_throughput": BoundaryCase(
        {
            "topic_messages": make_sized_messages((0, 3, 0), (2, 4, 0), (3, 9, 0))
            + make_sized_messages((0, None, 0), partition=1),
            "stream_offsets": [
                read(0, 0, 3),
                read(0, 0, 1, 1.5, 1),
                read(1, 3, 3, 0),
                read(2, 3, 4, None),
            ],
        },
        "batch_id messages value_bytes largest_range duration_seconds records_per_second",
        [(0, 3, 7, 2, 1.5, 2.0), (1, 0, 0, 0, 0.0, None), (2, 1, 9, 1, None, None)],
    ),
    "executor_idle_gaps": BoundaryCase(
        {
            "stream_offsets": [
                read(0, 0, 0, 0),
                read(1, 0, 0, 59),
                read(2, 0, 0, None),
                read(3, 0, 0, 2),
            ]
        },
        "batches busy_seconds idle_seconds longest_pause_seconds executor_releases",
        [(3, 61.0, 121.0, 61.0, 1)],
    ),
    "topic_throughput": BoundaryCase(
        {
            "topic_messages": make_sized_messages(
                (0, 1, 0), (1, None, 0.999999), (2, 9, 1), (3, 2, 59.999999), (4, 4, 60)
            )
        },
        "minute_start messages value_bytes largest_value peak_messages peak_bytes",
        [(NOON, 4, 12, 9, 2, 9), (noon_plus(minutes=1), 1, 4, 4, 1, 4)],
    ),
    "partition_balance": BoundaryCase(
        {
            "topic_messages": [
                make_message(None, offset, offset // 2) for offset in range(5)
            ]
        },
        "msg_partition last_offset message_share load_ratio busiest",
        [(0, 1, 0.4, 1.2, True), (1, 3, 0.4, 1.2, True), (2, 4, 0.2, 0.6, False)],
    ),
    "offset_gaps": BoundaryCase(
        {
            "topic_messages": make_sized_messages(
                (5, 1, 0), (6, 1, 9), (8, 1, 3), (200_000, 1, 4)
            )
        },
        "first_missing last_missing missing_count time_after",
        [(7, 7, 1, noon_plus(seconds=3)), (9, 199_999, 199_991, noon_plus(seconds=4))],
    ),
    "trigger_backlog": BoundaryCase(
        {
            "topic_messages": make_sized_messages(
                *(
                    (offset, 1, seconds)
                    for offset, seconds in enumerate([0] * 7 + [120, 240])
                )
            )
        },
        "arrivals batch_limit backlog",
        [(7, 2, 5), (1, 2, 2), (1, 2, 0)],
    ),
    "ingest_delay_percentiles": BoundaryCase(
        {
            "topic_messages": make_messages(
                None,
                *(make_flow(noon_plus(microseconds=-delay)) for delay in range(-1, 19)),
            )
        },
        "record_count p50_us p95_us p99_us max_us negative_count",
        [(20, 8, 17, 18, 18, 1)],
    ),
    "compaction_plan": BoundaryCase(
        {"data_files": FILES},
        "file_path group_no group_bytes needs_rewrite",
        [("a", 0, 128 * MIB, True), ("b", 0, 128 * MIB, True), ("c", 1, 0, False)],
    ),
    "small_file_report": BoundaryCase(
        {"data_files": FILES},
        "file_count small_files known_records median_bytes target_files surplus_files",
        [(4, 3, 0, 32 * MIB + 1, 2, 2)],
    ),
    "snapshot_expiry_plan": BoundaryCase(
        HISTORY, "snapshot_id file_path", [(9, None), (4, "freed"), (5, None)]
    ),
    "manifest_rewrite_plan": BoundaryCase(
        HISTORY,
        "table_name file_path flow_day added_by",
        [("t", "lost", None, 9), ("t", "back", DAY, 3), ("stopped", "shared", None, 7)],
    ),
    "orphan_file_audit": BoundaryCase(
        HISTORY,
        "file_path finding",
        [("failed", "orphan"), ("new", "recent"), ("lost", "missing")],
    ),
    "cidr_expand": BoundaryCase(
        {
            "address_blocks": [
                (2, "1.0.0.0/31", None),
                (1, "9.0.0.4/30", None),
                (0, "9.0.0.1/30", None),
            ]
        },
        "host pool_index",
        [("9.0.0.5", 0), ("9.0.0.6", 1), ("1.0.0.0", 2), ("1.0.0.1", 3)],
    ),
    "complete_flow_drafts": BoundaryCase(
        {
            "flow_drafts": [
                {
                    "draft_id": 1,
                    "observed_at": datetime(2025, 1, 1),
                    "ip_proto": "",
                    "bytes": 0,
                },
                {"draft_id": 2, "observed_at": noon_plus(milliseconds=120)},
            ]
        },
        "timestamp_start ip_proto bytes",
        [("2024-12-31 23:59:59", "", 0), ("2025-03-09 11:59:59.120000", "udp", 80)],
    ),
    "validate_flow_records": BoundaryCase(
        {
            "flow_records": [
                make_flow(
                    port_src=65535, tcp_flags=255, bytes=1, timestamp_start=str(NOON)
                ),
                make_flow(port_src=65536, ip_proto="TCP"),
                make_flow(timestamp_start=str(noon_plus(microseconds=1))),
                NULL_RECORD,
            ]
        },
        "problems row_count",
        [("ok", 1), ("range,protocol", 1), ("time_order", 1), ("null_field", 1)],
    ),
    "typed_flow_table": BoundaryCase(
        {
            "flow_records": [
                make_flow(
                    ip_src="255.255.255.255",
                    tcp_flags=129,
                    timestamp_start=str(noon_plus(microseconds=1)),
                ),
                make_flow(
                    ip_src="0.0.1.0", tcp_flags=0, timestamp_end="2025-02-29 00:00:00"
                ),
                make_flow(ip_src="0.0.1.00", tcp_flags=256),
            ]
        },
        "src_number duration_us flag_names",
        [(2**32 - 1, -1, "FIN,CWR"), (256, None, ""), (None, 1_000_000, None)],
    ),
    "replay_duplicate_profile": BoundaryCase(
        {
            "flow_records": [make_flow(bytes=7), make_flow(bytes=-2), NULL_RECORD] * 3
            + [make_flow()]
        },
        "flow_day copies record_count surplus_rows surplus_bytes",
        [(DAY, 3, 2, 4, 10), (DAY, 1, 1, 0, 0), (None, 3, 1, 2, 0)],
    ),
    "reconcile_topic_with_table": BoundaryCase(
        {
            "flow_records": [make_flow(), make_flow(bytes=1), *[NULL_RECORD] * 2],
            "topic_messages": make_messages(*[make_flow()] * 3, None),
        },
        "end_hour matched_rows topic_only table_only",
        [(NOON, 1, 2, 1), (None, 1, 0, 1)],
    ),
    "redrive_framed_messages": BoundaryCase(
        {
            "edge_messages": make_messages(
                b"\0\xff\xff\xff\xfe" + encode_datum(make_flow()),
                b"\1\0\0\0\7" + encode_datum(make_flow()),
                make_flow(),
                None,
            )
        },
        "msg_offset recovered schema_id bytes",
        [(0, True, 2**32 - 2, 1000), (1, False, None, None)],
    ),
    "ingest_with_quarantine": BoundaryCase(
        {
            "edge_messages": make_messages(
                encode_datum(make_flow()) + b"more",
                encode_datum(make_flow())[:-1],
                b"",
                None,
            )
        },
        "msg_offset status",
        [(0, "loaded"), (1, "quarantined"), (2, "quarantined"), (3, "null_value")],
    ),
    "evolve_flow_schema": BoundaryCase(
        {
            "flow_records": [make_flow(bytes=1)],
            "edge_messages": make_messages(
                encode_datum(make_flow(bytes=2))
                + avro_field("eth0")
                + avro_field(-7)
                + b"more",
                encode_datum(make_flow(bytes=3)) + avro_field("eth0"),
                encode_datum(make_flow(bytes=4)) + avro_field(b"\xff") + avro_field(7),
                b"",
                None,
            ),
        },
        "bytes interface_name vlan_id",
        [
            (1, None, None),
            (2, "eth0", -7),
            (3, None, None),
            (4, None, None),
            (None, None, None),
        ],
    ),
    "protocol_totals": BoundaryCase(
        {
            "flow_records": [
                make_flow(bytes=5),
                make_flow(bytes=-9),
                make_flow(ip_proto="TCP"),
                NULL_RECORD,
            ]
        },
        "ip_proto record_count total_bytes",
        [("tcp", 2, -4), ("TCP", 1, 1000), (None, 1, 0)],
    ),
    "top_talkers": BoundaryCase(
        {
            "flow_records": [
                *(make_flow(ip_src=source, bytes=1) for source in "kjihgfedcbaZZZZZ"),
                make_flow(bytes=0),
            ]
        },
        "talker_rank ip_src byte_share",
        [
            (1, "Z", 5 / 16),
            *((rank, source, 1 / 16) for rank, source in enumerate("abcdefghi", 2)),
        ],
    ),
    "service_rollup": BoundaryCase(
        {
            "flow_records": [
                make_flow(),
                make_flow(port_src=9000, port_dst=443),
                make_flow(port_dst=None, ip_src="other"),
            ]
        },
        "detail_level service_port record_count sources",
        [
            (3, 443, 2, 1),
            (3, None, 1, 1),
            (2, None, 3, 2),
            (1, None, 3, 2),
            (0, None, 3, 2),
        ],
    ),
    "exporter_bandwidth": BoundaryCase(
        {
            "flow_records": [
                make_flow(
                    noon_plus(minutes=5),
                    timestamp_start=str(noon_plus(seconds=-100)),
                    bytes=400,
                ),
                make_flow(timestamp_start=str(NOON), bytes=75),
                make_flow(timestamp_start=str(noon_plus(hours=-24, seconds=-1))),
            ]
        },
        "slot_start active_flows slot_bytes",
        [(noon_plus(minutes=-5), 1, 100.0), (NOON, 2, 375.0)],
    ),
    "zone_traffic_matrix": BoundaryCase(
        {"address_blocks": ADDRESS_BLOCKS, "flow_records": BLOCK_BOUNDARY_FLOWS},
        "src_zone record_count",
        [("unlabelled", 1), ("internal", 2), ("unlisted", 1), ("invalid", 1)],
    ),
    "block_usage": BoundaryCase(
        {
            "address_blocks": ADDRESS_BLOCKS,
            "flow_records": [
                *BLOCK_BOUNDARY_FLOWS,
                *[make_flow(ip_src="10.0.0.2")] * 2,
            ],
        },
        "block_id host_count active_hosts record_count",
        [(1, 254, 3, 4), (2, 2, 1, 2), (3, 2, 1, 2)],
    ),
    "stream_zone_enrich": BoundaryCase(
        {
            "address_blocks": ADDRESS_BLOCKS,
            "topic_messages": make_messages(*BLOCK_BOUNDARY_FLOWS),
        },
        "msg_offset src_block_id src_zone",
        [
            (0, 2, None),
            (1, 1, "internal"),
            (2, 1, "internal"),
            (3, None, None),
            (4, None, None),
        ],
    ),
    "stitch_conversations": BoundaryCase(
        {
            "flow_records": [
                make_flow(ip_src="h", ip_dst="h", port_src=a, port_dst=b)
                for a, b in [(10, 9), (10, 9), (9, 9)]
            ]
        },
        "port_a port_b forward_records backward_records",
        [(9, 10, 0, 2), (9, 9, 1, 0)],
    ),
    "scan_sources": BoundaryCase(
        {
            "flow_records": make_scan_flows("a", 15, 14)
            + make_scan_flows("b", 1, 15)
            + make_scan_flows("c", 14, 14)
            + make_scan_flows("d", 15, 15, 18)
        },
        "ip_src scan_kind",
        [("a", "hosts"), ("b", "ports")],
    ),
    "beacon_pairs": BoundaryCase(
        {
            "flow_records": make_beacon_flows(
                "four fifths", 110, 90, 111, 89, *[100] * 6
            )
            + make_beacon_flows("fewer", 110, 112, 111, 89, *[100] * 6)
            + make_beacon_flows("nine", 0, *[100] * 8)
        },
        "ip_src contacts median_gap_us regular_gaps",
        [("four fifths", 11, 100_000_000, 8)],
    ),
    "stream_minute_traffic": BoundaryCase(
        {
            "topic_messages": make_messages(
                make_flow(noon_plus(days=900)),
                make_flow(noon_plus(microseconds=-1)),
                make_flow(),
                make_flow(bytes=-1),
                None,
            )
        },
        "minute_start total_bytes",
        [(noon_plus(days=900), 1000), (noon_plus(minutes=-1), 1000), (NOON, 999)],
    ),
    "stream_drop_replays": BoundaryCase(
        {
            "topic_messages": [
                make_message(make_flow(), offset, at=noon_plus(seconds=seconds))
                for offset, seconds in enumerate([0, 0, 600, 1200.000001])
            ]
        },
        "msg_offset",
        [(0,), (3,)],
    ),
    "stream_late_split": BoundaryCase(
        {
            "topic_messages": make_messages(
                make_flow(),
                make_flow(noon_plus(seconds=-600)),
                make_flow(noon_plus(seconds=-600.000001)),
                None,
            )
        },
        "msg_offset high_mark route",
        [
            (0, None, "on_time"),
            (1, NOON, "on_time"),
            (2, NOON, "late"),
            (3, NOON, "undated"),
        ],
    ),
    "stream_host_sessions": BoundaryCase(
        {
            "topic_messages": make_messages(
                *(
                    make_flow(noon_plus(seconds=seconds))
                    for seconds in (0, 600, 900.000001, 300)
                )
            )
        },
        "session_end record_count",
        [(noon_plus(seconds=600), 3), (noon_plus(seconds=900.000001), 1)],
    ),
    "stream_exporter_silence": BoundaryCase(
        {
            "topic_messages": [
                make_message(
                    make_flow(peer_ip_src=exporter),
                    offset,
                    at=noon_plus(seconds=seconds),
                )
                for offset, (exporter, seconds) in enumerate(
                    [("a", 0), ("a", 900), ("a", 1801), ("b", 900), ("c", 901)]
                )
            ]
        },
        "peer_ip_src heard_again silent_us",
        [("a", noon_plus(seconds=1801), 901_000_000), ("b", None, 901_000_000)],
    ),
    "stream_flood_alerts": BoundaryCase(
        {
            "topic_messages": make_messages(
                *(make_flow(ip_src=f"s{n % 19}") for n in range(25)),
                make_flow(noon_plus(seconds=299.999999)),
            )
        },
        "window_start sources record_count",
        [(NOON, 20, 26)],
    ),
    "stream_reply_match": BoundaryCase(
        {
            "topic_messages": make_messages(
                *(
                    make_reply_flow(seconds=delay)
                    for delay in (-0.000001, 0, 30, 30.000001)
                ),
                make_flow(port_dst=53),
            )
        },
        "msg_offset replies first_reply_us",
        [(4, 2, 0)],
    ),
    "upsert_host_inventory": BoundaryCase(
        {
            "flow_records": [
                make_flow(ip_src="old"),
                make_flow(ip_src="both", peer_ip_src="a"),
            ],
            "topic_messages": make_messages(
                make_flow(ip_src="both", peer_ip_src="b"),
                make_flow(noon_plus(days=-1), ip_src="both", peer_ip_src="z"),
                make_flow(ip_src="new", timestamp_end=""),
            ),
        },
        "ip_src record_count last_exporter change_kind",
        [
            ("old", 1, "10.24.25.7", "kept"),
            ("both", 3, "b", "updated"),
            ("new", 1, None, "inserted"),
        ],
    ),
    "refine_landed_stream": BoundaryCase(
        {
            "topic_messages": make_messages(
                make_flow(),
                make_flow(),
                make_flow(bytes=1),
                make_flow(bytes=0),
                make_flow(bytes=0),
                None,
            )
        },
        "end_hour raw_rows rejected_rows duplicate_rows clean_rows clean_bytes",
        [(NOON, 5, 2, 1, 2, 1001), (None, 1, 1, 0, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs in a thread pool, each in its own Spark session, and yield their futures by job name."""

    def run_job(job: str, data_dir: str) -> Counter:
        return to_multiset(
            JOBS[job](spark.newSession(), data_dir).select(CASES[job].columns.split())
        )

    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp(job), **CASES[job].tables)
        for job in jobs
    }
    thread_pool = ThreadPoolExecutor(5)
    yield {
        job: thread_pool.submit(run_job, job, data_dir)
        for job, data_dir in data_dirs.items()
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(outcomes, job):
    assert outcomes[job].result() == Counter(CASES[job].expected)
