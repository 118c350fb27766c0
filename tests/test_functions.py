"""Tests for the timestamp, IP address, TCP flag, integer division and random sampling functions."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from ipaddress import IPv4Address

from netweir.functions.addresses import ipv4_to_long, long_to_ipv4
from netweir.functions.draws import UniformSampler
from netweir.functions.flows import flag_names
from netweir.functions.numbers import trunc_div, ceil_div
from netweir.functions.times import (
    HOUR,
    floor_time,
    flow_day,
    flow_hour,
    format_time,
    parse_time,
    to_micros,
)
from tests.compare import as_rows, is_plausible_count
from tests.odd_tables import INVALID_ADDRESSES, INVALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS


def evaluate_column(spark, schema: str, inputs: list, column) -> list:
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in inputs], schema
    )
    return [value for (value,) in as_rows(df.select(column))]


def test_parse_time_requires_exact_format(spark):
    parsed = evaluate_column(
        spark,
        "text STRING",
        [*EDGE_CASE_TIMESTAMPS, *INVALID_TIMESTAMPS, None],
        parse_time("text"),
    )
    assert parsed == [
        *map(datetime.fromisoformat, EDGE_CASE_TIMESTAMPS),
        *[None] * (len(INVALID_TIMESTAMPS) + 1),
    ]


def test_flow_day_and_hour_require_valid_end_timestamp(spark):
    inputs = ["2025-03-09 02:30:00", *INVALID_TIMESTAMPS]
    assert evaluate_column(spark, "timestamp_end STRING", inputs, flow_day()) == [
        date(2025, 3, 9),
        *[None] * len(INVALID_TIMESTAMPS),
    ]
    assert evaluate_column(spark, "timestamp_end STRING", inputs, flow_hour()) == [
        2,
        *[None] * len(INVALID_TIMESTAMPS),
    ]


def test_format_time_uses_six_fractional_digits_or_none(spark):
    expected = [
        "2024-01-01 00:00:01",
        "2024-01-01 00:00:01.120000",
        "2025-03-09 02:30:00.000001",
        "1969-12-31 23:59:59.999999",
        "0999-01-01 00:00:00",
        "9999-12-31 23:59:59.999999",
    ]
    timestamps = [*map(datetime.fromisoformat, expected), None]
    assert evaluate_column(
        spark, "time TIMESTAMP_NTZ", timestamps, format_time("time")
    ) == [*expected, None]


def test_time_arithmetic_is_exact_and_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 30),
        datetime.max,
    ]
    micros = [(ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert (
        evaluate_column(spark, "time TIMESTAMP_NTZ", timestamps, to_micros("time"))
        == micros
    )
    assert (
        evaluate_column(
            spark, "time TIMESTAMP_NTZ", timestamps, floor_time("time", HOUR)
        )
        == hours
    )


def test_ipv4_to_long_round_trip(spark):
    addresses = [
        "0.0.0.0",
        "10.34.0.255",
        "172.17.129.49",
        "1.20.100.9",
        "255.255.255.255",
    ]
    numbers = [int(IPv4Address(address)) for address in addresses]
    assert (
        evaluate_column(spark, "text STRING", addresses, ipv4_to_long("text"))
        == numbers
    )
    assert evaluate_column(
        spark, "number BIGINT", [*numbers, None], long_to_ipv4("number")
    ) == [*addresses, None]


def test_ipv4_to_long_returns_null_for_invalid_addresses(spark):
    assert set(
        evaluate_column(
            spark,
            "text STRING",
            [*INVALID_ADDRESSES, "1.2.3.4.5", None],
            ipv4_to_long("text"),
        )
    ) == {None}


def test_flags_are_decoded_only_for_tcp(spark):
    flows = [
        ("tcp", 18),
        ("tcp", 0),
        ("tcp", 129),
        ("tcp", 256),
        ("tcp", -1),
        ("TCP", 2),
        ("udp", 2),
    ]
    names = evaluate_column(
        spark, "ip_proto STRING, tcp_flags BIGINT", flows, flag_names()
    )
    assert names == ["SYN,ACK", "", "FIN,CWR", None, None, None, None]


def test_integer_division_is_exact_beyond_double_precision(spark):
    large_value = 2**62 + 1
    assert evaluate_column(spark, "n BIGINT", [large_value], trunc_div("n", 3)) == [
        large_value // 3
    ]
    assert evaluate_column(
        spark, "n BIGINT", [0, 6, large_value], ceil_div("n", 3)
    ) == [0, 2, -(-large_value // 3)]


def test_samples_are_uniform_independent_and_unaffected_by_partitioning(spark):
    def sample_pairs(num_partitions: int) -> list[tuple]:
        sampler = UniformSampler(["id"])
        return as_rows(
            spark.range(0, 30_000, 1, num_partitions).select(
                sampler.between("a", 1, 5), sampler.choice("b", "xyz")
            )
        )

    pair_counts = Counter(sample_pairs(1))
    assert set(pair_counts) == {
        (number, letter) for number in range(1, 6) for letter in "xyz"
    }
    assert all(is_plausible_count(count, 2000) for count in pair_counts.values())
    assert sample_pairs(7) == sample_pairs(1)
