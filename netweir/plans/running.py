"""Running aggregates for groups of any size.

A standard window processes a whole group in one task. This module splits each group into ordered,
contiguous chunks and runs the group-level window over just one summary row per chunk. The aggregate
of the preceding chunks is then prepended to each chunk as a seed row, so chunks run in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright, spark_partition_id

from netweir.functions.columns import column
from netweir.plans.stored import MaterializedFrame

CHUNK_BITS = 16


class Measure(NamedTuple):
    """An aggregate function that can merge its own partial results, and its input expression."""

    combine: Callable[[Column | str], Column]
    value: Column
    whole_group: bool = False


def sum_before(value: Column | str) -> Measure:
    """Sum an integer value over the preceding rows in the group; 0 for the first row."""
    return Measure(F.sum, column(value).cast("long"))


def max_before(value: Column | str) -> Measure:
    """Take the maximum over the preceding rows in the group; null for the first row."""
    return Measure(F.max, column(value))


def min_before(value: Column | str) -> Measure:
    """Take the minimum over the preceding rows in the group; null for the first row."""
    return Measure(F.min, column(value))


def group_sum(value: Column | str) -> Measure:
    """Sum an integer value over all rows in the group."""
    return Measure(F.sum, column(value).cast("long"), whole_group=True)


def group_max(value: Column | str) -> Measure:
    """Take the maximum over all rows in the group."""
    return Measure(F.max, column(value), whole_group=True)


def chunk_by_number(number: Column | str) -> Column:
    """Return a chunk ID for rows ordered by a unique and fairly dense number, such as an offset."""
    return shiftright(number, CHUNK_BITS)


def with_range_chunks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `chunk` column that range-partitions rows into roughly equal parts, whatever their distribution.

    `keys` lists the grouping columns followed by the sort columns. Range boundaries are sampled,
    so the result is materialized to give every reader the same chunks.
    """
    return MaterializedFrame(
        rows.repartitionByRange(*keys).withColumn("chunk", spark_partition_id())
    ).rows


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column | str,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure. Within each group, `chunk` must be non-decreasing when sorted by `order`."""
    rows = rows.withColumns(
        {"_chunk": column(chunk), **{name: m.value for name, m in measures.items()}}
    )

    summaries = rows.groupBy(*group_cols, "_chunk").agg(
        *[m.combine(name).alias(name) for name, m in measures.items()]
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_chunk")
    preceding_chunks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_chunks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = summaries.withColumns(
        {
            name: m.combine(name).over(
                all_chunks if m.whole_group else preceding_chunks
            )
            for name, m in measures.items()
        }
    )

    # The seed row already holds the final whole-group aggregates, so data rows must not contribute again.
    data_rows = rows.drop(
        *[name for name, m in measures.items() if m.whole_group]
    ).withColumn("_real", lit(True))
    combined = data_rows.unionByName(
        seed_rows.withColumn("_real", lit(False)), allowMissingColumns=True
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_chunk")
        .orderBy("_real", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        name: m.combine(name).over(preceding_rows) for name, m in measures.items()
    }
    sums = {
        name: coalesce(aggregates[name], lit(0))
        for name, m in measures.items()
        if m.combine is F.sum
    }
    return (
        combined.withColumns(aggregates | sums).filter("_real").drop("_chunk", "_real")
    )
