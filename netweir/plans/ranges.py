"""Totals over position ranges, computed without a range join.

A range's total is the suffix total at its start minus the suffix total at its end, so the cost
doesn't depend on how wide the ranges are or how much they overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, when

from netweir.plans.running import Measure, chunk_by_number, with_running_aggregates
from netweir.plans.stored import Lookup

_BUCKET_BITS = 8


def with_suffix_totals(
    points: DataFrame,
    boundaries: DataFrame,
    group_cols: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Add the measures to each boundary, aggregated over the points in its group at or above its position.

    Both inputs must have non-null `group_cols` and a long `position` column. Point positions must be
    unique within a group. The measures are computed from the columns of `points`.
    """
    values = points.select(
        *group_cols, "position", *[m.value.alias(name) for name, m in measures.items()]
    )
    partial_measures = {
        name: m._replace(value=col(name)) for name, m in measures.items()
    }
    boundary_lookup = Lookup(boundaries)
    if boundary_lookup.is_small:
        values = _preaggregate_points(
            values, boundary_lookup.rows, group_cols, partial_measures
        )

    combined = values.withColumn("_is_mark", lit(False)).unionByName(
        boundary_lookup.rows.withColumn("_is_mark", lit(True)), allowMissingColumns=True
    )
    descending_order = [desc("position"), "_is_mark"]
    totals = with_running_aggregates(
        combined,
        group_cols,
        descending_order,
        -chunk_by_number("position"),
        **partial_measures,
    )
    return totals.filter("_is_mark").select(*boundaries.columns, *measures)


def _preaggregate_points(
    values: DataFrame,
    boundaries: DataFrame,
    group_cols: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    """Aggregate each bucket of points to one row before the shuffle, unless it contains a boundary.

    `boundaries` must be small enough to broadcast.
    """
    bucket = col("position").bitwiseAND(-(1 << _BUCKET_BITS)).alias("_cell")
    boundary_buckets = boundaries.select(
        *group_cols, bucket, lit(True).alias("_divided")
    ).distinct()
    return (
        values.select("*", bucket)
        .join(broadcast(boundary_buckets), [*group_cols, "_cell"], "left")
        .groupBy(
            *group_cols,
            when(col("_divided"), col("position"))
            .otherwise(col("_cell"))
            .alias("position"),
        )
        .agg(*[m.combine(name).alias(name) for name, m in measures.items()])
    )
