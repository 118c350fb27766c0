"""Validate IPv4 addresses and convert between dotted-decimal strings and unsigned 32-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, shiftright, substring_index, when

from netweir.functions.columns import column

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = (
    rf"{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}"
)


def is_valid_ipv4(address: Column | str) -> Column:
    """Check that the address is exactly four octets from 0 to 255, without leading zeros."""
    return column(address).rlike(rf"\A{_IPV4_PATTERN}\z")


def ipv4_to_long(address: Column | str) -> Column:
    """Convert an IPv4 address to a long in network byte order, or null if it is invalid."""
    address = column(address)
    first, second, third, fourth = (
        substring_index(substring_index(address, ".", index), ".", -1).try_cast("long")
        for index in (1, 2, 3, 4)
    )
    return when(
        is_valid_ipv4(address), ((first * 256 + second) * 256 + third) * 256 + fourth
    )


def long_to_ipv4(value: Column | str) -> Column:
    octets = [
        shiftright(value, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    ]
    return when(column(value).isNotNull(), concat_ws(".", *octets))


def prefix_length(cidr: Column | str) -> Column:
    """Return the prefix length of a CIDR string (`address/length`), or null if it is malformed."""
    is_valid = column(cidr).rlike(rf"\A{_IPV4_PATTERN}/(?:3[0-2]|[12]?\d)\z")
    return when(is_valid, substring_index(cidr, "/", -1).try_cast("int"))
