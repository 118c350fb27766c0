"""Column expressions that interpret the ports and TCP flags of flow records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, least, when

PROTOCOLS = ("tcp", "udp", "icmp")
TCP_FLAGS = {
    "FIN": 1,
    "SYN": 2,
    "RST": 4,
    "PSH": 8,
    "ACK": 16,
    "URG": 32,
    "ECE": 64,
    "CWR": 128,
}


def service_port() -> Column:
    """Return the lower of the two ports, which is usually the server's, or null if either is null."""
    has_both_ports = col("port_src").isNotNull() & col("port_dst").isNotNull()
    return when(has_both_ports, least("port_src", "port_dst"))


def _has_valid_tcp_flags() -> Column:
    return (col("ip_proto") == "tcp") & col("tcp_flags").between(0, 255)


def _has_flag(name: str) -> Column:
    return col("tcp_flags").bitwiseAND(TCP_FLAGS[name]) != 0


def flag_names() -> Column:
    """Return the names of the set flags, such as `SYN,ACK`; null unless the flow is TCP with flags in 0-255."""
    return when(
        _has_valid_tcp_flags(),
        concat_ws(",", *[when(_has_flag(name), name) for name in TCP_FLAGS]),
    )


def is_probe() -> Column:
    """Check whether the flow is an incomplete TCP handshake (SYN without ACK)."""
    return _has_valid_tcp_flags() & _has_flag("SYN") & ~_has_flag("ACK")


def is_login() -> Column:
    """Check whether the flow targets the SSH or Telnet port over TCP."""
    return (col("ip_proto") == "tcp") & col("port_dst").isin(22, 23)
