"""Keyed, prefix-preserving IP address pseudonymization (Xu, Fan, Ammar and Moon, 2002).

A keyed hash of the preceding bits determines whether each address bit is flipped. Two pseudonyms
therefore share exactly as many leading bits as their addresses. No mapping table is stored or joined.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, expr, posexplode

from netweir.functions.addresses import ipv4_to_long, long_to_ipv4, is_valid_ipv4
from netweir.sources.datasets import load
from netweir.workspace import Workspace

log = logging.getLogger(__name__)

KEY_SETTING = "spark.netweir.pseudonymSecret"
ADDRESS_FIELDS = {
    "peer_ip_src": "peer_rows",
    "ip_src": "src_rows",
    "ip_dst": "dst_rows",
}

# The flip decisions for five bits form a 31-node binary tree, so one 32-bit digest word covers them all.
_BITS_PER_STEP = 5


def with_pseudonyms(df: DataFrame, address_col: str, key: str) -> DataFrame:
    """Pseudonymize the valid IPv4 addresses in `address_col` using `key`. Other values become null."""
    secret = hashlib.sha256(key.encode()).hexdigest()[:32]
    bit_offsets = range(0, 32, _BITS_PER_STEP)
    digest_words = {
        f"_word{start}": expr(
            f"BIGINT(conv(left(sha2(concat('{secret}/{start}/', shiftright(_number, {32 - start})), 256), 8), 16, 10))"
        )
        for start in bit_offsets
    }

    def build_flip_mask(bit: int) -> str:
        depth = bit % _BITS_PER_STEP
        node = f"INT({1 << depth} + (shiftright(_number, {32 - bit}) & {(1 << depth) - 1}))"
        return f"shiftleft(shiftright(_word{bit - depth}, {node}) & 1, {31 - bit})"

    hashed = df.withColumn("_number", ipv4_to_long(address_col)).withColumns(
        digest_words
    )
    flipped = hashed.withColumn(
        "_pseudonym", expr(" ^ ".join(["_number", *map(build_flip_mask, range(32))]))
    )
    return flipped.withColumn(address_col, long_to_ipv4("_pseudonym")).select(
        df.columns
    )


def pseudonymize_flows(flows: DataFrame, key: str) -> DataFrame:
    """Pseudonymize the exporter, source and destination addresses of each flow."""
    for address_col in ADDRESS_FIELDS:
        flows = with_pseudonyms(flows, address_col, key)
    return flows


def pseudonymize_flow_export(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Export a pseudonymized flow table and return the address mapping, with occurrence counts, for the data owner.

    `key` defaults to the `spark.netweir.pseudonymSecret` setting. Neither the key nor the mapping is persisted.
    """
    if not (key := key or spark.conf.get(KEY_SETTING, "")):
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms; don't hand this export out",
            KEY_SETTING,
        )
    flows = load(spark, data_dir, "flow_records")
    export_table = Workspace(spark, "pseudonymize_flow_export").table("export")
    export_table.append(pseudonymize_flows(flows, key))

    exploded_cols = posexplode(array(*ADDRESS_FIELDS)).alias("place", "pseudonym")
    count_exprs = [
        count_if(col("place") == i).alias(name)
        for i, name in enumerate(ADDRESS_FIELDS.values())
    ]
    pseudonym_counts = (
        export_table.read(spark)
        .select(exploded_cols)
        .groupBy("pseudonym")
        .agg(*count_exprs)
    )
    addresses = flows.select(
        explode(array(*ADDRESS_FIELDS)).alias("address")
    ).distinct()
    valid_addresses = addresses.filter(is_valid_ipv4("address")).withColumn(
        "pseudonym", col("address")
    )
    mapping = with_pseudonyms(valid_addresses, "pseudonym", key)
    return mapping.join(pseudonym_counts, "pseudonym", "left").select(
        "address", "pseudonym", *ADDRESS_FIELDS.values()
    )
