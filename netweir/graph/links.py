"""Build the edge list of the host graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from netweir.functions.addresses import ipv4_to_long
from netweir.functions.columns import with_non_null_column


def build_host_edges(flows: DataFrame) -> DataFrame:
    """Return one edge (`src` and `dst` as longs) for each flow between two valid IPv4 addresses."""
    flows_with_src = with_non_null_column(flows, "src", ipv4_to_long("ip_src"))
    return with_non_null_column(flows_with_src, "dst", ipv4_to_long("ip_dst")).select(
        "src", "dst"
    )
