"""Approximate metrics from sketches: bounded-size summaries that are computed per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
    xxhash64,
)

from netweir.functions.columns import with_non_null_column
from netweir.functions.times import flow_day
from netweir.sources.datasets import load
from netweir.workspace import Workspace

# A HyperLogLog sketch of 2^12 registers takes about 4 KiB and has a standard error of 1.6%.
_SKETCH_BITS = 12
# A KLL sketch of this size takes about 200 KiB and has a rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_SKETCH_MERGE_TASKS = 256


def build_host_sketches(flows: DataFrame) -> DataFrame:
    """Return the record count and HLL sketches of source and destination addresses per exporter and day."""

    def build_sketch(ip_column: str) -> Column:
        # HLL sketches ignore empty strings, which count as addresses here, so hash the values first.
        return hll_sketch_agg(
            when(col(ip_column).isNotNull(), xxhash64(ip_column)), _SKETCH_BITS
        )

    valid_flows = with_non_null_column(
        flows.filter(col("peer_ip_src").isNotNull()), "flow_day", flow_day()
    )
    return valid_flows.groupBy("peer_ip_src", "flow_day").agg(
        count("*").alias("record_count"),
        build_sketch("ip_src").alias("sources"),
        build_sketch("ip_dst").alias("destinations"),
    )


def estimate_distinct_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts per exporter, daily and overall (null day), from `build_host_sketches` output alone."""
    sketch_columns = ("sources", "destinations")
    overall = sketches.groupBy("peer_ip_src").agg(
        F.sum("record_count").alias("record_count"),
        *[hll_union_agg(name).alias(name) for name in sketch_columns],
    )
    combined = sketches.unionByName(overall, allowMissingColumns=True)
    return combined.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )


def estimate_size_quantiles(
    flows: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of flow size in bytes per day and protocol. Each estimate is an observed value.

    Nearly every task produces a sketch for the dominant protocol, so the sketches are merged in two stages.
    """
    salt = spark_partition_id() % _SKETCH_MERGE_TASKS
    sketches = (
        flows.filter(col("bytes").isNotNull())
        .select(flow_day().alias("flow_day"), "ip_proto", "bytes", salt.alias("share"))
        .groupBy("flow_day", "ip_proto", "share")
        .agg(
            count("*").alias("records"),
            kll_sketch_agg_bigint("bytes", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("flow_day", "ip_proto")
        .agg(
            F.sum("records").alias("record_count"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    sizes = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), sizes)).alias(
        "percent_level", "flow_bytes"
    )
    return sketches.select("*", quantiles).select(
        "flow_day", "ip_proto", "percent_level", "record_count", "flow_bytes"
    )


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts per exporter, daily and overall, using a persisted table of sketches."""
    table = Workspace(spark, "approx_distinct_hosts").table("host_sketches")
    table.append(build_host_sketches(load(spark, data_dir, "flow_records")))
    return estimate_distinct_hosts(table.read(spark))


def approx_flow_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail flow sizes for capacity planning and alert thresholds."""
    return estimate_size_quantiles(load(spark, data_dir, "flow_records"))
