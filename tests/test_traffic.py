"""Tests that check traffic estimates against exact results and longest-prefix matching against brute force."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from ipaddress import IPv4Address, IPv4Network
from random import Random

import pytest

from netweir.operators.address_plan import BlockIndex
from netweir.traffic.estimates import (
    approx_distinct_hosts,
    approx_flow_size_quantiles,
    estimate_size_quantiles,
)
from tests.builders import make_flow, make_dataframe
from tests.compare import as_rows, query


@pytest.mark.parametrize("data_dir", ["odd_dir", "large_dir"], indirect=True)
def test_distinct_host_estimates_are_within_ten_percent(spark, data_dir):
    exact_rows = query(
        data_dir,
        """SELECT peer_ip_src, flow_day, count(*), count(DISTINCT ip_src), count(DISTINCT ip_dst) FROM typed_flows
           WHERE peer_ip_src IS NOT NULL AND flow_day IS NOT NULL GROUP BY peer_ip_src, ROLLUP (flow_day)""",
    )
    estimates = {
        row[:3]: row[3:] for row in as_rows(approx_distinct_hosts(spark, data_dir))
    }
    assert estimates.keys() == {row[:3] for row in exact_rows}
    for row in exact_rows:
        for estimate, count in zip(estimates[row[:3]], row[3:]):
            assert abs(estimate - count) <= (max(count / 10, 2) if count else 0)


@pytest.mark.parametrize("data_dir", ["odd_dir", "large_dir"], indirect=True)
def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT flow_day, ip_proto, list(bytes ORDER BY bytes) FROM typed_flows WHERE bytes IS NOT NULL GROUP BY ALL"
    sizes_by_group = {
        (day, protocol): sizes for day, protocol, sizes in query(data_dir, sql)
    }
    rows = as_rows(approx_flow_size_quantiles(spark, data_dir))
    assert len(rows) == len({row[:3] for row in rows}) == 3 * len(sizes_by_group)
    for day, protocol, percentile, count, size in rows:
        sizes = sizes_by_group[day, protocol]
        min_rank = bisect_left(sizes, size) + 1
        max_rank = bisect_right(sizes, size)
        tolerance = count / 1000 + 1
        assert count == len(sizes) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantiles_preserve_values_beyond_double_precision(spark):
    quantiles_df = estimate_size_quantiles(
        make_dataframe(spark, "flow_records", [make_flow(bytes=2**60 + 1)])
    )
    assert set(as_rows(quantiles_df.select("flow_bytes"))) == {(2**60 + 1,)}


def test_block_index_returns_longest_prefix_match_at_every_prefix_length(spark):
    rng = Random(3)

    def generate_nearby_address() -> int:
        return 0x0A0B0C0D ^ rng.getrandbits(rng.randrange(33))

    blocks = [
        IPv4Network((generate_nearby_address(), prefix_len), strict=False)
        for prefix_len in [*range(1, 33)] * 3
    ]
    addresses = [IPv4Address(generate_nearby_address()) for _ in range(300)] + [
        block[end] for block in blocks for end in (0, -1)
    ]

    def find_longest_prefix_match(address: IPv4Address) -> int | None:
        matching_ids = [
            block_id for block_id, block in enumerate(blocks) if address in block
        ]
        return min(
            matching_ids,
            key=lambda block_id: (-blocks[block_id].prefixlen, block_id),
            default=None,
        )

    index = BlockIndex(
        make_dataframe(
            spark,
            "address_blocks",
            [(n, str(block), None) for n, block in enumerate(blocks)],
        )
    )
    tagged_df = index.tag_ends(
        make_dataframe(
            spark,
            "flow_records",
            [make_flow(ip_src=str(address)) for address in addresses],
        )
    )
    actual = sorted(as_rows(tagged_df.select("ip_src", "src_block_id")), key=str)
    assert actual == sorted(
        ((str(address), find_longest_prefix_match(address)) for address in addresses),
        key=str,
    )
