"""Tests for prefix-preserving IP address pseudonymization. All keys are dummy values."""

from __future__ import annotations

from ipaddress import IPv4Address
from itertools import pairwise
from random import Random

from netweir.operators.pseudonyms import pseudonymize_flow_export, with_pseudonyms
from netweir.sources.datasets import create_local_table
from tests.compare import as_rows, assert_matches_sql, is_plausible_count


def pseudonymize_addresses(spark, addresses: list[int], key: str) -> list[int]:
    df = create_local_table(
        spark, [(str(IPv4Address(address)),) for address in addresses], "address STRING"
    )
    return [
        int(IPv4Address(pseudonym))
        for (pseudonym,) in as_rows(with_pseudonyms(df, "address", key))
    ]


def test_pseudonyms_preserve_prefixes_and_flip_each_bit_half_the_time(spark):
    rng = Random(1)
    samples = [rng.getrandbits(32) for _ in range(2000)]
    addresses = sorted(
        {
            0,
            2**32 - 1,
            *samples,
            *(address ^ 1 << rng.randrange(32) for address in samples),
        }
    )
    pairs = list(zip(addresses, pseudonymize_addresses(spark, addresses, "one key")))
    assert all(
        (a ^ b).bit_length() == (x ^ y).bit_length()
        for (a, x), (b, y) in pairwise(pairs)
    )
    for prefix_len in range(32):
        flips = {
            address >> 32 - prefix_len: (address ^ pseudonym) >> 31 - prefix_len & 1
            for address, pseudonym in pairs
        }
        assert is_plausible_count(sum(flips.values()), len(flips) / 2)

    expected = [pseudonym for _, pseudonym in pairs[:5]]
    assert (
        pseudonymize_addresses(spark, addresses[:5], "one key")
        == expected
        != pseudonymize_addresses(spark, addresses[:5], "another key")
    )


def test_export_preserves_row_counts_per_valid_address(spark, odd_dir):
    assert_matches_sql(
        pseudonymize_flow_export(spark, odd_dir, "a key").drop("pseudonym"),
        odd_dir,
        """SELECT address, count(*) FILTER (place = 1) AS peer_rows, count(*) FILTER (place = 2) AS src_rows,
               count(*) FILTER (place = 3) AS dst_rows
           FROM (
               SELECT unnest([peer_ip_src, ip_src, ip_dst]) AS address, unnest([1, 2, 3]) AS place,
                   unnest([peer_number, src_number, dst_number]) AS number
               FROM typed_flows
           )
           WHERE number IS NOT NULL GROUP BY ALL""",
    )
