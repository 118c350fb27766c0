"""Downsample flows for long-term storage using threshold sampling (Duffield, Lund and Thorup, 2005)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, lit

from netweir.functions.draws import DEFAULT_SEED, UniformSampler
from netweir.plans.expand import repeat_rows
from netweir.schema import FLOW_FIELDS
from netweir.sources.datasets import load
from netweir.workspace import Workspace

DEFAULT_THRESHOLD = 100_000


def threshold_sample(
    records: DataFrame, threshold: int = DEFAULT_THRESHOLD, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep every flow of at least `threshold` bytes and sample smaller ones with probability bytes / threshold.

    Each sampled flow gets `weighted_bytes` = max(bytes, threshold), so any sum of it is an unbiased
    estimate of the byte total. Records have no key, so duplicates are numbered and sampled independently.
    """
    large_flows = records.filter(col("bytes") >= threshold).select(*FLOW_FIELDS)
    small_flows = records.filter(col("bytes").between(1, threshold - 1))
    record_counts = small_flows.groupBy(*FLOW_FIELDS).agg(count("*").alias("copies"))

    # The hash ignores null fields, so include a null mask in its input.
    null_mask = expr(f"array({', '.join(f'isnull({name})' for name in FLOW_FIELDS)})")
    is_sampled = UniformSampler([*FLOW_FIELDS, null_mask, "copy_no"], seed).below(
        "keep", threshold
    ) < col("bytes")
    # Most records are unique and not sampled, so drop those before repeat_rows shuffles them.
    candidates = record_counts.withColumn("copy_no", lit(0).cast("long")).filter(
        (col("copies") > 1) | is_sampled
    )
    sampled = (
        repeat_rows(candidates, "copies", "copy_no")
        .filter(is_sampled)
        .select(*FLOW_FIELDS)
    )
    return large_flows.unionByName(sampled).withColumn(
        "weighted_bytes", greatest("bytes", lit(threshold))
    )


def sample_flows_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sampled flow table that retains all large flows and has weights for estimating byte totals."""
    table = Workspace(spark, "sample_flows_by_size").table("sample")
    table.append(threshold_sample(load(spark, data_dir, "flow_records")))
    return table.read(spark)
