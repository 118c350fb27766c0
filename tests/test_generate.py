"""Tests for synthetic load generation: the address pool, generated records and producers."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from ipaddress import IPv4Address, IPv4Network
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, unhex

from netweir.functions.draws import UniformSampler
from netweir.operators.address_plan import (
    ADDRESS_FIELDS,
    AddressPool,
    address_sample,
    invalid_blocks,
    read_blocks,
)
from netweir.operators.generate import (
    generate_flows,
    generate_records,
    build_load_request,
    get_noop_runs,
)
from netweir.operators.payload import decode_messages
from netweir.operators.publish import publish_flow_load, publish_load
from netweir.sources.datasets import load
from netweir.sources.message_log import MessageLog
from netweir.streaming.fleet import load_test_round_trip
from netweir.streaming.relay import replay_endless_stream
from tests.builders import NOON, noon_plus, make_dataframe
from tests.compare import as_rows, to_multiset, is_plausible_count, partition_sizes

PORTS = [20, 21, 22, 23, 53, 80, 194, 443, 989, 990, 8080]
NESTED_BLOCKS = {
    1: "10.0.0.0/27",
    2: "10.0.0.0/30",
    3: "10.0.0.0/30",
    7: "255.255.255.255/32",
    9: "0.0.0.0/31",
}


def create_address_blocks_df(spark, blocks: dict[int, str | None]):
    return make_dataframe(
        spark,
        "address_blocks",
        [(block_id, cidr, None) for block_id, cidr in blocks.items()],
    )


def assert_uniform(samples: list, domain: list) -> None:
    counts = Counter(samples)
    assert counts.keys() == set(domain)
    for value, weight in Counter(domain).items():
        assert is_plausible_count(
            counts[value], len(samples) * weight / len(domain)
        ), value


def test_default_address_plan_has_expected_hosts_per_zone(spark):
    hosts_by_zone = AddressPool(read_blocks(spark)).hosts().groupBy("zone")
    summary_df = hosts_by_zone.agg(
        count("*"),
        F.max("pool_index"),
        min_by("host", "pool_index"),
        max_by("host", "pool_index"),
    )
    assert sorted(as_rows(summary_df)) == [
        ("external", 405_750, 602_651, "1.46.0.1", "2.16.89.254"),
        ("internal", 196_902, 196_901, "10.34.0.1", "172.20.193.110"),
    ]


def test_invalid_blocks_are_reported_with_reason(spark):
    report_df = invalid_blocks(
        create_address_blocks_df(
            spark, {1: None, 2: "::/0", 3: "10.0.0.1/8", 4: "0.0.0.0/0"}
        )
    )
    problems = dict(as_rows(report_df.select("block_id", "problem")))
    assert problems == {
        1: "missing",
        2: "not an IPv4 block",
        3: "bits set after the prefix",
    }


def test_addresses_are_sampled_uniformly_and_independently(spark):
    pool_entries = [
        (str(host), block_id)
        for block_id, cidr in NESTED_BLOCKS.items()
        for host in IPv4Network(cidr).hosts()
    ]
    columns = (
        AddressPool(create_address_blocks_df(spark, NESTED_BLOCKS))
        .draw_addresses(spark.range(20_000), UniformSampler(["id"]))
        .toArrow()
        .to_pydict()
    )
    field_samples = [
        list(zip(columns[address_col], columns[block_col]))
        for address_col, block_col in ADDRESS_FIELDS.items()
    ]
    assert sorted(columns["id"]) == list(range(20_000))
    for samples in field_samples:
        assert_uniform(samples, pool_entries)
    for left, right in combinations(field_samples, 2):
        assert is_plausible_count(
            sum(a == b for a, b in zip(left, right)), 20_000 / len(pool_entries)
        )


def test_samples_full_address_space_without_materializing_it(spark):
    pool = AddressPool(
        create_address_blocks_df(
            spark, {1: "0.0.0.0/0", 2: "10.0.0.1/32", 3: "0.0.0.0/0"}
        )
    )
    samples = as_rows(
        pool.draw_addresses(spark.range(4000), UniformSampler(["id"])).select(
            "ip_src", "src_block_id"
        )
    )
    block_halves = [
        (int(IPv4Address(host)) >> 31, block_id) for host, block_id in samples
    ]
    assert_uniform(block_halves, [(0, 1), (1, 1), (0, 3), (1, 3)])


def test_sampled_hosts_belong_to_their_blocks_regardless_of_join_strategy(
    spark, odd_dir, request
):
    sample = address_sample(spark, odd_dir).toArrow()
    cidrs = dict(
        as_rows(load(spark, odd_dir, "address_blocks").select("block_id", "cidr"))
    )
    assert to_multiset(sample.select(["draft_id"])) == to_multiset(
        load(spark, odd_dir, "flow_drafts").select("draft_id")
    )
    for row in sample.to_pylist():
        for address_col, block_col in ADDRESS_FIELDS.items():
            assert (
                IPv4Address(row[address_col])
                in IPv4Network(cidrs[row[block_col]]).hosts()
            )
    request.getfixturevalue("as_at_scale")
    assert to_multiset(address_sample(spark, odd_dir)) == to_multiset(sample)


def test_generated_fields_are_uniform_over_their_domains(spark):
    request = build_load_request(spark, "flows", NOON, record_count=40_000)
    columns = (
        generate_records(
            request, AddressPool(create_address_blocks_df(spark, NESTED_BLOCKS))
        )
        .toArrow()
        .to_pydict()
    )
    hosts = [
        str(host)
        for cidr in NESTED_BLOCKS.values()
        for host in IPv4Network(cidr).hosts()
    ]
    domains = {
        **dict.fromkeys(ADDRESS_FIELDS, hosts),
        **dict.fromkeys(["port_src", "port_dst", "export_proto_seqno"], PORTS),
        "ip_proto": ["tcp", "udp", "icmp"],
        "tcp_flags": range(256),
        "packets": range(1, 101),
        "bytes": range(1, 1001),
        "event_type": ["purge"],
        "export_proto_version": [10],
        "flows": [1],
        "writer_id": ["writer-000001"],
        "record_no": range(1, 40_001),
    }
    for name, domain in domains.items():
        assert_uniform(columns[name], domain)
    assert_uniform(
        list(zip(columns["port_src"], columns["port_dst"])),
        [(a, b) for a in PORTS for b in PORTS],
    )
    for name, offset_seconds in {
        "timestamp_start": -1,
        "timestamp_end": 0,
        "timestamp_arrival": 1,
    }.items():
        assert columns[name] == [
            str(noon_plus(seconds=offset_seconds, milliseconds=record_no))
            for record_no in columns["record_no"]
        ]


def test_generate_flows_is_deterministic_and_covers_only_finite_runs(
    spark, odd_dir, request
):
    first_result = generate_flows(spark, odd_dir).toArrow()
    assert to_multiset(first_result.select(["run_id"])) == {(0,): 40, (1,): 10, (2,): 5}
    request.getfixturevalue("as_at_scale")
    assert to_multiset(generate_flows(spark, odd_dir)) == to_multiset(first_result)


def test_noop_runs_are_reported_with_reason(spark, odd_dir):
    reasons = dict(
        as_rows(
            get_noop_runs(load(spark, odd_dir, "producer_runs")).select(
                "run_id", "kind"
            )
        )
    )
    assert reasons == {
        5: "no producers",
        6: "no producers",
        7: "no records",
        8: "no producers",
        9: "negative cycles",
    }


def test_producers_generate_distinct_payloads_and_resend_them_each_cycle(
    spark, odd_dir
):
    sent_df = publish_flow_load(spark, odd_dir)
    cycles_by_message = defaultdict(list)
    for run_id, client_id, cycle, record_no, topic, value in as_rows(sent_df):
        cycles_by_message[run_id, client_id, record_no, topic, value].append(cycle)
    runs = {0: ("flows", 3, 40, 2), 1: ("flows", 1, 10, 1), 2: ("lab/1", 2, 5, 20)}
    assert {key[:4]: sorted(cycles) for key, cycles in cycles_by_message.items()} == {
        (run_id, f"Kafka-P{101 + producer}", record_index + 1, topic): list(
            range(1, num_cycles + 1)
        )
        for run_id, (topic, num_producers, num_records, num_cycles) in runs.items()
        for producer in range(num_producers)
        for record_index in range(num_records)
    }
    assert len({value for *_, value in cycles_by_message}) == len(cycles_by_message)
    decoded_df = decode_messages(
        sent_df.withColumn("msg_value", unhex("value_hex")),
        ["record_no"],
        ["timestamp_end"],
    )
    assert all(
        end_time == str(noon_plus(milliseconds=record_no - 3))
        for record_no, end_time in as_rows(decoded_df)
    )


def test_publishes_each_batch_once_per_cycle_without_keys(spark, workspace):
    log = MessageLog(workspace.path("topics"), partitions=4, file_messages=50)
    request = build_load_request(
        spark, "flows", NOON, producers=2, record_count=6, cycles=25
    )
    batches_df = publish_load(request, read_blocks(spark), log.publisher(spark))
    expected = {
        ("flows", None, value): 25
        for (value,) in as_rows(batches_df.select("msg_value"))
    }
    assert (
        to_multiset(log.read(spark).select("topic", "msg_key", "msg_value")) == expected
    )
    assert partition_sizes(log.read(spark)) == dict.fromkeys(range(4), 75)
    assert (
        max(to_multiset(log.read(spark).select("_metadata.file_path")).values()) <= 50
    )


def test_round_trip_ingests_all_published_messages(spark, odd_dir):
    hourly_rows = load_test_round_trip(spark, odd_dir).collect()
    previous_hour = NOON - timedelta(hours=1)
    expected = {
        ("flows", previous_hour): 14,
        ("flows", NOON): 236,
        ("lab/1", previous_hour): 80,
        ("lab/1", NOON): 120,
    }
    assert {
        (row.topic, row.end_hour): row.messages_sent for row in hourly_rows
    } == expected
    assert all(
        (row.rows_landed, row.bytes_landed) == (row.messages_sent, row.bytes_sent)
        for row in hourly_rows
    )


def test_soak_test_stops_on_cycle_boundary(spark, odd_dir):
    producers = replay_endless_stream(spark, odd_dir).collect()
    assert sorted(row[:4] for row in producers) == [
        (3, "Kafka-P101", "flows", 4),
        (3, "Kafka-P102", "flows", 4),
        (4, "Kafka-P101", "soak", 10),
    ]
    assert all(
        row.cycles_sent >= 3
        and row.messages_sent == row.distinct_values * row.cycles_sent
        for row in producers
    )
