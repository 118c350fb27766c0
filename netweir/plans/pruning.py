"""Filters that prune historical data to the rows a batch can affect."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from netweir.functions.numbers import floor_to
from netweir.functions.times import HOUR

_MAX_TIME_BUCKETS = 10_000
_MAX_TIME_RANGES = 24
_BLOOM_WORD_BITS = 20


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Filter `df`, without shuffling it, to rows whose keys occur in `keys_df`. False positives are possible.

    Builds a Bloom filter from `keys_df` in which each key sets three bits of one word. The filter has
    at most 2^20 words regardless of the number of keys, so it is always safe to broadcast.
    """
    word_index = shiftrightunsigned("_hash", 64 - _BLOOM_WORD_BITS).alias("_word")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, INT(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    key_hash = xxhash64(*keys).alias("_hash")
    bloom_filter = (
        keys_df.select(key_hash).groupBy(word_index).agg(bit_or(bit_mask).alias("_set"))
    )
    probed = (
        df.select("*", key_hash)
        .select("*", word_index)
        .join(broadcast(bloom_filter), "_word")
    )
    return probed.filter(col("_set").bitwiseAND(bit_mask) == bit_mask).select(
        df.columns
    )


def build_day_predicate(batch: DataFrame) -> Column:
    """Build a partition pruning predicate that matches the batch's `flow_day` values, including null."""
    days = [day for (day,) in batch.select("flow_day").distinct().collect()]
    return col("flow_day").isin([day for day in days if day]) | (
        col("flow_day").isNull() & lit(None in days)
    )


def build_key_time_filter(
    batch: DataFrame,
    keys: Sequence[str],
    margin: int,
    start_col: str,
    end_col: str | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows with a batch key and within `margin` of a batch timestamp. It may keep extra rows."""

    def prune_history(history: DataFrame) -> DataFrame:
        return bloom_filter_by_keys(
            history.filter(
                overlaps_time_ranges(
                    compute_time_ranges(batch, start_col, margin), start_col, end_col
                )
            ),
            batch,
            keys,
        )

    return prune_history


def compute_time_ranges(
    df: DataFrame, time_micros: Column | str, margin: int
) -> list[tuple[int, int]]:
    """Return a bounded number of inclusive ranges covering all times within `margin` of a timestamp in `df`.

    Unlike a single min/max range, these stay selective when a bad clock dates one row to 1970. They
    are built from hourly buckets, or from larger buckets if the rows cover too many distinct hours.
    """
    bucket_size = HOUR
    while (
        len(
            buckets := df.select(floor_to(time_micros, bucket_size))
            .distinct()
            .take(_MAX_TIME_BUCKETS + 1)
        )
        > _MAX_TIME_BUCKETS
    ):
        bucket_size *= 8
    if not (starts := sorted(start for (start,) in buckets)):
        return []

    gaps = [
        (before, after)
        for before, after in zip(starts, starts[1:])
        if after - before > bucket_size
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    first_buckets = [starts[0], *(after for _, after in widest_gaps)]
    last_buckets = [*(before for before, _ in widest_gaps), starts[-1]]
    return [
        (first - margin, last + bucket_size + margin)
        for first, last in zip(first_buckets, last_buckets)
    ]


def overlaps_time_ranges(
    time_ranges: list[tuple[int, int]], start_col: str, end_col: str | None = None
) -> Column:
    """Check whether the timestamp in `start_col`, or the interval up to `end_col`, overlaps any of the ranges."""
    overlaps = [
        (col(end_col or start_col) >= low) & (col(start_col) <= high)
        for low, high in time_ranges
    ]
    return reduce(operator.or_, overlaps, lit(False))
