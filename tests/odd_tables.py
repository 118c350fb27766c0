"""Small input tables that cover edge cases. All values, including the malformed ones, are synthetic.

Values have low cardinality and timestamps are coarse-grained, so ties, duplicates and gaps exactly
at a threshold are common. The data is skewed: one host sends a third of the flows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from netweir.schema import FLOW_FIELDS
from tests.builders import (
    NOON,
    NULL_RECORD,
    noon_plus,
    encode_avro_long,
    encode_datum,
    make_flow,
    make_message,
)

GATEWAY = "10.0.0.1"
HOSTS = [
    "10.0.0.0",
    "10.0.0.2",
    "10.0.0.6",
    "10.0.0.9",
    "10.0.0.255",
    "10.0.1.0",
    "10.0.1.255",
    "9.9.9.9",
    "0.0.0.0",
]
INVALID_ADDRESSES = [
    "",
    " 10.0.0.1",
    "10.0.0.01",
    "10.0.0",
    "10.0.0.256",
    "10.0.0.1\n",
    "::1",
    "１0.0.0.1",
    "10.0.0.+1",
]
INVALID_TIMESTAMPS = [
    "",
    "2025-02-30 10:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 12:00:60",
    "2025-03-09T12:00:00",
    "2025-03-09 12:00:00.120",
    "2025-03-09 12:00:00 ",
    "2025-03-09 12:00:00\n",
    "2025-3-9 12:00:00",
    "1969-12-31 23:59:59",
]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "2025-03-09 02:30:00",
    "2025-03-09 12:00:00.000000",
    "9999-12-31 23:50:00",
]

_EDGE_CASE_VALUES = {
    **dict.fromkeys(
        ["peer_ip_src", "ip_src", "ip_dst"], [*INVALID_ADDRESSES, "255.255.255.255"]
    ),
    **dict.fromkeys(
        ["timestamp_start", "timestamp_end", "timestamp_arrival"],
        INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS,
    ),
    **dict.fromkeys(["port_src", "port_dst", "tcp_flags"], [-1, 0, 258, 65536]),
    **dict.fromkeys(["packets", "bytes"], [0, -40, 2**40]),
    "export_proto_seqno": [2**63 - 1, -(2**63)],
    "ip_proto": ["TCP", "tcp ", "6", ""],
    "writer_id": ["", "é", "e\u0301", "🛰" * 2000, "\0"],
}

_ADDRESS_BLOCKS = [
    ("10.0.0.0/23", "internal"),
    ("10.0.0.0/29", "Internal"),
    ("10.0.0.0/29", "external"),
    ("10.0.0.8/31", None),
    ("10.0.0.6/32", "external"),
    ("255.255.255.252/30", "external"),
    ("0.0.0.0/31", "external"),
    ("192.168.7.0/28", "internal"),
    ("10.0.0.1/24", "internal"),
    ("10.0.0.0/33", "internal"),
    ("10.0.0.0/08", "internal"),
    (" 10.0.0.0/24", "internal"),
    ("2001:db8::/32", "external"),
    ("10.0.0.0", "internal"),
    (None, "internal"),
]

# Starting offset of each partition. Two partitions cross a multiple of 2^16.
_PARTITION_START_OFFSETS = {
    ("flows", 0): 65_500,
    ("flows", 1): 2**32 - 40,
    ("flows", 4): 0,
    ("Flows", 0): 7,
    ("flows_lab", 0): 0,
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    stored_records = _make_flow_records(rng, days=8)
    records_with_nulls = [
        record | {rng.choice(FLOW_FIELDS): None}
        for record in rng.sample(stored_records, 60)
    ]
    messages = _make_topic_messages(
        rng, _make_flow_records(rng, days=1) + stored_records[:20]
    )
    return {
        "flow_records": stored_records
        + records_with_nulls
        + records_with_nulls[:5]
        + [NULL_RECORD] * 3,
        "topic_messages": messages,
        "edge_messages": _make_edge_messages(rng),
        "stream_offsets": _make_offset_history(rng),
        "flow_drafts": _make_draft_records(rng, records_with_nulls + [NULL_RECORD]),
        "address_blocks": [
            (index * 30_000 - 50_000, *block)
            for index, block in enumerate(_ADDRESS_BLOCKS)
        ],
        "producer_runs": _make_runs(),
        "data_files": (files := _files(rng)),
        "host_labels": _make_labels(rng),
        **_make_snapshot_tables(rng, files),
    }


def _make_flow_records(rng: Random, days: int) -> list[dict]:
    records = []
    for _ in range(180):
        event_time = noon_plus(
            days=-rng.randrange(days),
            seconds=30 * rng.randrange(120),
            microseconds=rng.random() < 0.1,
        )
        record = make_flow(
            event_time,
            peer_ip_src=rng.choice(HOSTS[:3]),
            ip_src=GATEWAY if rng.random() < 0.6 else rng.choice(HOSTS),
            ip_dst=rng.choice(HOSTS),
            port_src=rng.choice([22, 40_000, 40_000]),
            port_dst=rng.choice([22, 22, 443]),
            tcp_flags=rng.choice([0, 2, 18, 255]),
            ip_proto=rng.choice(["tcp", "tcp", "udp"]),
            timestamp_start=str(
                event_time
                - timedelta(seconds=rng.choice([-1, 0, 30, 300, 700, 86_400, 86_401]))
            ),
            packets=rng.randint(1, 20),
            bytes=rng.choice([40, 40, 1500, 99_999, 100_000]),
        )
        if rng.random() < 0.4:
            field = rng.choice(list(_EDGE_CASE_VALUES))
            record[field] = rng.choice(_EDGE_CASE_VALUES[field])
        elif rng.random() < 0.4:
            records.append(
                _make_reply_flow(record, rng.choice([-1, 0, 7, 30, 30.000001]))
            )
        records += [record] * rng.choice([1, 1, 1, 1, 2, 3])
    return records + _make_attack_flows()


def _make_reply_flow(request: dict, delay_seconds: float) -> dict:
    start_time = datetime.fromisoformat(request["timestamp_start"]) + timedelta(
        seconds=delay_seconds
    )
    swapped_fields = {
        "ip_src": "ip_dst",
        "ip_dst": "ip_src",
        "port_src": "port_dst",
        "port_dst": "port_src",
    }
    return (
        request
        | {field: request[opposite] for field, opposite in swapped_fields.items()}
        | {"timestamp_start": str(start_time)}
    )


def _make_attack_flows() -> list[dict]:
    """Build each attack pattern twice: exactly at its detection threshold and just below it."""
    records = []
    for shortfall in (0, 1):
        host = f"172.16.0.{shortfall}"
        records += [
            make_flow(
                noon_plus(minutes=9), ip_src=host, ip_dst=f"10.0.1.{n}", tcp_flags=2
            )
            for n in range(15 - shortfall)
        ]
        records += [
            make_flow(noon_plus(minutes=69), ip_src=host, port_dst=n, tcp_flags=2)
            for n in range(15 - shortfall)
        ]
        records += [
            make_flow(noon_plus(seconds=200 + 9 * n), ip_src=f"8.8.0.{n}", ip_dst=host)
            for n in range(20 - shortfall)
        ]
        beacon_seconds = [0, 100, 200, 310, 400, 500, 600, 700, 800, 950][shortfall:]
        records += [
            make_flow(noon_plus(seconds=second), ip_src=host, ip_dst="7.7.7.7")
            for second in beacon_seconds
        ]
    return records + [make_flow(ip_src="5.5.5.5", ip_dst="5.5.5.5")]


def _make_topic_messages(rng: Random, records: list[dict]) -> list[dict]:
    offsets = dict(_PARTITION_START_OFFSETS)
    messages = []
    payloads = [*records, *[None] * 8, *[records[0]] * 12]
    rng.shuffle(payloads)
    for value in payloads:
        copy_to_other_topics = rng.random() < 0.05
        for topic, partition in [
            rng.choice(list(offsets)[:3]),
            *list(offsets)[3:] * copy_to_other_topics,
        ]:
            sent_at = noon_plus(
                minutes=5 * rng.choice([0, 1, 2, 4, 7, 11, 12, 13, 16, 30]),
                hours=rng.choice([7, 8]),
            )
            messages.append(
                make_message(
                    value, offsets[topic, partition], partition, sent_at, topic
                )
            )
            offsets[topic, partition] += rng.choice(
                [1] * 40 + [2, 5, 200_000] * (len(messages) > 250)
            )
    rng.shuffle(messages)
    return messages


def _make_edge_messages(rng: Random) -> list[dict]:
    valid_payload = encode_datum(make_flow())
    mixed_payloads = [
        valid_payload,
        None,
        valid_payload + b"extra",
        b"",
        valid_payload[:-1],
        valid_payload[:40],
        b'{"bytes": 1}',
        encode_avro_long(-3) + valid_payload,
        b"\xff" * 12,
        encode_datum(make_flow(writer_id=b"\xed\xa0\x80")),
        b"\0\0\0\0\x07" + valid_payload,
        b"\0\xff\xff\xff\xff" + valid_payload,
        b"\1\0\0\0\x07" + valid_payload,
        b"\0\0\0\0\x07" * 2 + valid_payload,
        b"\0\0\0\0\x07",
        b"\0",
    ]
    payloads_by_partition = {
        ("edge_north", 0): mixed_payloads,
        ("edge_north", 1): [valid_payload] * 3,
        ("edge_south", 0): rng.sample(mixed_payloads, len(mixed_payloads)),
        ("edge west", 2): [valid_payload, None, valid_payload],
    }
    return [
        make_message(value, 10 + offset, partition, topic=topic)
        for (topic, partition), payloads in payloads_by_partition.items()
        for offset, value in enumerate(payloads)
    ]


def _make_offset_history(rng: Random) -> list[tuple]:
    rows = []
    for stream, batch_count in {"lake": 6, "audit": 9, "trial": 1}.items():
        for (topic, partition), first_offset in list(_PARTITION_START_OFFSETS.items())[
            : 2 if stream == "lake" else None
        ]:
            end_offset = first_offset + rng.choice([0, 3])
            for batch_id in range(batch_count):
                start_offset = max(
                    0, end_offset + rng.choice([0, 0, -9, 6, 300_000 * (batch_id > 5)])
                )
                end_offset = start_offset + rng.choice([0, 5, 14])
                planned_at = noon_plus(minutes=batch_id)
                committed_at = (
                    None
                    if batch_id == batch_count - 1
                    else planned_at + timedelta(seconds=rng.choice([0, 1.5]))
                )
                rows.append(
                    (
                        stream,
                        batch_id,
                        topic,
                        partition,
                        start_offset,
                        end_offset,
                        planned_at,
                        committed_at,
                    )
                )
    return rows


def _make_draft_records(rng: Random, records: list[dict]) -> list[dict]:
    timestamps = [
        NOON,
        noon_plus(milliseconds=120),
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 1, 1),
    ]
    return [
        record | {"draft_id": n, "observed_at": rng.choice(timestamps)}
        for n, record in enumerate(records)
    ]


def _make_runs() -> list[tuple]:
    bounded_runs = [("flows", 3, 40, 2), ("flows", 1, None, None), ("lab/1", 2, 5, 20)]
    unbounded_runs = [("flows", 2, 4, 0), ("soak", 1, None, 0)]
    empty_runs = [
        ("flows", None, 5, 1),
        ("flows", 0, 5, 1),
        ("flows", 1, 0, 1),
        ("flows", -1, -5, 1),
        ("idle", 1, 5, -1),
    ]
    return [
        (n, *run, noon_plus(milliseconds=-3))
        for n, run in enumerate(bounded_runs + unbounded_runs + empty_runs)
    ]


def _files(rng: Random) -> list[tuple]:
    sizes = [0, 900, 900, 60 << 20, (96 << 20) - 1, 96 << 20, 5 << 30]
    return [
        (
            f"{rng.choice('aZé')}/{index}",
            rng.choice(["flows", "flows", "Flows"]),
            rng.choice([None, date(2025, 3, 9)]),
            rng.choice(["parquet", "parquet", "avro"]),
            rng.choice(sizes),
            rng.choice([None, 0, 70]),
            noon_plus(minutes=rng.randrange(4)),
        )
        for index in range(90)
    ]


def _make_snapshot_tables(rng: Random, files: list[tuple]) -> dict[str, list[tuple]]:
    commit_times = [datetime(2025, 3, day) for day in (3, 4, 4, 5, 8)]
    times_by_table = {
        "flows": commit_times,
        "Flows": commit_times[:4],
        "stopped": commit_times[:2],
    }
    snapshot_ids = rng.sample(range(100), 30)
    snapshots = [
        (snapshot_id, table, rng.choice(times_by_table[table]), None)
        for snapshot_id, table in zip(snapshot_ids, [*times_by_table] * 9)
    ]
    paths = [
        *(file[0] for file in files[:50]),
        *(f"lost/{index}" for index in range(9)),
    ]
    entries = {
        (rng.choice(snapshot_ids), rng.choice(paths)): rng.random() < 0.4
        for _ in range(330)
    }
    return {
        "table_snapshots": snapshots,
        "snapshot_files": [(*key, added) for key, added in entries.items()],
    }


def _make_labels(rng: Random) -> list[tuple]:
    random_labels = [
        (rng.choice(HOSTS), rng.choice([True, False, False, None]), NOON)
        for _ in range(20)
    ]
    fixed_labels = [
        ("10.0.0.9", True, noon_plus(days=2)),
        ("10.0.0.9", None, noon_plus(days=3)),
        ("no such host", True, NOON),
    ]
    return [
        (label_id, *label)
        for label_id, label in enumerate(random_labels + fixed_labels)
    ]
