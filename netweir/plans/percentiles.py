"""Exact percentiles for groups of any size. Spark's built-ins collect each group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from netweir.plans.running import (
    group_sum,
    sum_before,
    with_range_chunks,
    with_running_aggregates,
)


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with `occurrences`, `rows_below`, `group_size` and `aggregates`."""
    counts = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("occurrences"), *aggregates
    )
    return with_running_aggregates(
        with_range_chunks(counts, [*group_cols, value_col]),
        group_cols,
        [value_col],
        "chunk",
        rows_below=sum_before("occurrences"),
        group_size=group_sum("occurrences"),
    ).drop("chunk")


def percentile(value_col: str, percent: int) -> Column:
    """Build an aggregate that computes the nearest-rank percentile from the output of `rank_distinct_values`."""
    reaches_percentile = (col("rows_below") + col("occurrences")) * 100 >= col(
        "group_size"
    ) * percent
    return F.min(when(reaches_percentile, col(value_col)))
