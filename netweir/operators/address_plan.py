"""Address plan operations: CIDR block parsing, host sampling and longest-prefix matching."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    min_by,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from netweir.functions.addresses import ipv4_to_long, long_to_ipv4, prefix_length
from netweir.functions.draws import DEFAULT_SEED, UniformSampler
from netweir.functions.numbers import trunc_div
from netweir.plans.expand import repeat_rows
from netweir.plans.running import chunk_by_number, sum_before, with_running_aggregates
from netweir.plans.stored import Lookup
from netweir.sources.datasets import SCHEMAS, load, create_local_table
from netweir.workspace import Workspace

# CIDR blocks by zone. Load tests sample addresses from these when no address plan is provided.
DEFAULT_BLOCKS = {
    "internal": (
        "10.34.0.0/16",
        "10.24.25.0/24",
        "11.64.0.0/15",
        "10.115.19.144/28",
        "172.17.129.48/30",
        "172.23.129.224/28",
        "172.20.193.96/28",
    ),
    "external": (
        "1.46.0.0/19",
        "23.221.80.0/20",
        "58.8.0.0/14",
        "1.186.0.0/15",
        "2.16.89.0/24",
    ),
}

# Maps each address field to the column that identifies the block it was sampled from.
ADDRESS_FIELDS = {
    "peer_ip_src": "peer_block_id",
    "ip_src": "src_block_id",
    "ip_dst": "dst_block_id",
}

_NARROW_BUCKET_SIZE = 1 << 8
_WIDE_BUCKET_SIZE = 1 << 16


def read_blocks(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the address plan from Parquet, or use `DEFAULT_BLOCKS` if no path is given."""
    if path:
        return spark.read.schema(SCHEMAS["address_blocks"]).parquet(path)
    defaults = [
        (cidr, zone) for zone, blocks in DEFAULT_BLOCKS.items() for cidr in blocks
    ]
    return create_local_table(
        spark,
        [(i, *block) for i, block in enumerate(defaults, 1)],
        SCHEMAS["address_blocks"],
    )


def _parse_cidr_blocks(blocks: DataFrame) -> DataFrame:
    network = ipv4_to_long(substring_index("cidr", "/", 1))
    return (
        blocks.withColumns({"prefix_length": prefix_length("cidr"), "network": network})
        .withColumn("address_count", expr("shiftleft(1L, 32 - prefix_length)"))
        .withColumn("is_valid", expr("network % address_count <=> 0"))
    )


def valid_blocks(blocks: DataFrame) -> DataFrame:
    """Return the IPv4 blocks that have no host bits set, with their numeric address and host ranges.

    The host range excludes the network and broadcast addresses, except in a /31 or /32.
    """
    reserved = when(col("prefix_length") < 31, 1).otherwise(0)
    host_cols = {
        "first_host": col("network") + reserved,
        "host_count": col("address_count") - 2 * reserved,
    }
    return (
        _parse_cidr_blocks(blocks)
        .filter("is_valid")
        .drop("is_valid")
        .withColumns(host_cols)
    )


def invalid_blocks(blocks: DataFrame) -> DataFrame:
    """Return the rows rejected by `valid_blocks`, with the reason in `problem`."""
    reason = (
        when(col("cidr").isNull(), "missing")
        .when(col("prefix_length").isNull(), "not an IPv4 block")
        .otherwise("bits set after the prefix")
    )
    return (
        _parse_cidr_blocks(blocks)
        .filter(~col("is_valid"))
        .select(*blocks.columns, reason.alias("problem"))
    )


class AddressPool:
    """The hosts of all valid blocks, indexed in `block_id` order. A host in two blocks appears twice."""

    def __init__(self, blocks: DataFrame):
        self._blocks = valid_blocks(blocks).select(
            "block_id", "zone", "first_host", "host_count"
        )
        self._ranges = with_running_aggregates(
            self._blocks,
            [],
            ["block_id"],
            chunk_by_number("block_id"),
            first_index=sum_before("host_count"),
        )

    def hosts(self) -> DataFrame:
        """Return one row per pool entry, with `block_id`, `zone`, `host` and `pool_index`."""
        return repeat_rows(self._ranges, "host_count", "place").select(
            "block_id",
            "zone",
            long_to_ipv4(col("first_host") + col("place")).alias("host"),
            (col("first_index") + col("place")).alias("pool_index"),
        )

    def draw_addresses(self, df: DataFrame, sampler: UniformSampler) -> DataFrame:
        """Add the `ADDRESS_FIELDS` columns by sampling three pool entries independently and uniformly."""
        pool_size, bucket_size, buckets = self._cells
        offset = col("_index") - col("first_index")
        join_cond = (trunc_div("_index", bucket_size) == col("cell")) & offset.between(
            0, col("host_count") - 1
        )
        # The host is never null. Making it non-nullable keeps the generated code small enough for the JVM to compile.
        host = long_to_ipv4(zeroifnull(col("first_host") + offset))
        for address_col, block_id_col in ADDRESS_FIELDS.items():
            sampled = buckets.join(
                df.withColumn("_index", sampler.below(address_col, pool_size)),
                join_cond,
            )
            df = sampled.select(
                *df.columns,
                host.alias(address_col),
                col("block_id").alias(block_id_col),
            )
        return df

    @cached_property
    def _cells(self) -> tuple[int, int, Lookup]:
        """The pool size, bucket size and bucket-to-block lookup, used to sample without enumerating hosts.

        The bucket size is the average block size. This keeps both the bucket count and the number of
        candidate blocks per sample near their minimum, regardless of the distribution of block sizes.
        """
        pool_size, block_count = self._blocks.agg(
            F.sum("host_count"), count("*")
        ).first()
        if not pool_size:
            raise ValueError("the address plan has no valid block to draw hosts from")
        bucket_size = pool_size // block_count
        last_index = col("first_index") + col("host_count") - 1
        bucket = explode(
            sequence(
                trunc_div("first_index", bucket_size),
                trunc_div(last_index, bucket_size),
            )
        )
        return (
            pool_size,
            bucket_size,
            Lookup(self._ranges.drop("zone").withColumn("cell", bucket)),
        )


class BlockIndex:
    """Longest-prefix-match index over CIDR blocks. Ties are broken by the lowest `block_id`.

    Blocks are bucketed by each /24 they overlap, or by each /16 if they are at least that large. A /24
    bucket then holds at most 518 distinct blocks, and there are only 65,536 /16s. A lookup therefore
    takes two joins with no fan-out, which also works for streaming DataFrames.
    """

    def __init__(self, blocks: DataFrame):
        deduplicated = (
            valid_blocks(blocks)
            .groupBy("network", "address_count")
            .agg(
                F.min("block_id").alias("block_id"),
                min_by("zone", "block_id").alias("zone"),
            )
            .withColumn(
                "cell_size",
                when(
                    col("address_count") >= _WIDE_BUCKET_SIZE, _WIDE_BUCKET_SIZE
                ).otherwise(_NARROW_BUCKET_SIZE),
            )
        )
        bucket = explode(
            expr(
                "sequence(network div cell_size, (network + address_count - 1) div cell_size)"
            )
        )
        sorted_blocks = sort_array(
            collect_list(struct("address_count", "network", "block_id", "zone"))
        )
        buckets = (
            deduplicated.withColumn("cell", bucket)
            .groupBy("cell_size", "cell")
            .agg(sorted_blocks.alias("blocks"))
        )
        # The best match can only change at multiples of the bucket's smallest block size, so precompute one per step.
        best_matches_sql = """transform(
            sequence(cell * cell_size, (cell + 1) * cell_size - 1, step),
            address -> INT(array_position(transform(blocks, b -> address & -b.address_count = b.network), true)) - 1
        )"""
        buckets_with_step = buckets.withColumn(
            "step", expr("least(blocks[0].address_count, cell_size)")
        )
        self._cells = Lookup(
            buckets_with_step.withColumn("winners", expr(best_matches_sql))
        )

    def tag_ends(self, flows: DataFrame) -> DataFrame:
        """Apply `tag` to `ip_src` and `ip_dst`, using the column prefixes `src` and `dst`."""
        return self.tag(self.tag(flows, "ip_src", "src"), "ip_dst", "dst")

    def tag(self, df: DataFrame, address_col: str, prefix: str) -> DataFrame:
        """Add `<prefix>_number`, `<prefix>_block_id` and `<prefix>_zone` for a column of IP address strings."""
        number_col = f"{prefix}_number"
        parsed = df.withColumn(number_col, ipv4_to_long(address_col))
        bucketed = parsed.withColumn(
            "_narrow_cell", trunc_div(number_col, _NARROW_BUCKET_SIZE)
        )
        wide_buckets = broadcast(self._filed_by(_WIDE_BUCKET_SIZE, "_wide"))
        match_index = f"_narrow.winners[INT({number_col} % {_NARROW_BUCKET_SIZE} div _narrow.step)]"
        return (
            self._cells.join_spread(
                bucketed,
                "_narrow_cell",
                "left",
                self._filed_by(_NARROW_BUCKET_SIZE, "_narrow"),
            )
            .join(
                wide_buckets,
                trunc_div(number_col, _WIDE_BUCKET_SIZE) == col("_wide_cell"),
                "left",
            )
            .select(
                *parsed.columns,
                expr(
                    f"coalesce(get(_narrow.blocks, {match_index}), _wide.blocks[0]) AS _block"
                ),
            )
            .withColumns(
                {
                    f"{prefix}_block_id": col("_block.block_id"),
                    f"{prefix}_zone": col("_block.zone"),
                }
            )
            .drop("_block")
        )

    def _filed_by(self, bucket_size: int, name: str) -> DataFrame:
        buckets = self._cells.rows.filter(col("cell_size") == bucket_size)
        return buckets.select(
            col("cell").alias(f"{name}_cell"),
            struct("blocks", "step", "winners").alias(name),
        )


def cidr_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the address plan into its hosts, and write invalid blocks to a report."""
    blocks = load(spark, data_dir, "address_blocks")
    Workspace(spark, "cidr_expand").report("invalid_blocks", invalid_blocks(blocks))
    return AddressPool(blocks).hosts()


def address_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exporter, source and destination addresses for each partial record, with replacement."""
    pool = AddressPool(load(spark, data_dir, "address_blocks"))
    return pool.draw_addresses(
        load(spark, data_dir, "flow_drafts").select("draft_id"),
        UniformSampler(["draft_id"], seed),
    )
