"""Skew-aware query plans match their naive equivalents and distribute hot keys across tasks."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from netweir.functions.times import DAY, HOUR
from netweir.operators.address_plan import AddressPool
from netweir.operators.generate import classify_runs, generate_batches
from netweir.plans.expand import repeat_rows
from netweir.plans.percentiles import percentile, rank_distinct_values
from netweir.plans.pruning import bloom_filter_by_keys, compute_time_ranges
from netweir.plans.running import (
    group_sum,
    max_before,
    chunk_by_number,
    sum_before,
    with_running_aggregates,
)
from netweir.plans.stored import BROADCAST_LIMIT_SETTING, Lookup, ScratchScope
from netweir.session import scoped_settings
from netweir.sources.datasets import load
from netweir.traffic.volumes import protocol_totals
from tests.builders import local_path
from tests.compare import as_rows, to_multiset


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df: DataFrame) -> float:
    rows_per_task = to_multiset(
        df.withColumn("task", spark_partition_id()).toArrow().select(["task"])
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def skewed_df(spark) -> DataFrame:
    return spark.range(3000).selectExpr(
        "IF(id % 10 = 0, INT(id % 3), NULL) AS key",
        "id * 1000 - 70000 AS place",
        "nullif(hash(id) % 50, 7) AS value",
    )


def test_running_aggregates_match_window_functions_and_reduce_skew(spark, as_at_scale):
    df = skewed_df(spark)
    key_window = Window.partitionBy("key")
    preceding = key_window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {
        "before": sum_before("value"),
        "highest": max_before("value"),
        "all": group_sum("value"),
    }
    chunked_df = with_running_aggregates(
        df, ["key"], ["place"], chunk_by_number("place"), **aggregates
    )
    naive_df = df.select(
        "*",
        zeroifnull(F.sum("value").over(preceding)),
        F.max("value").over(preceding),
        F.sum("value").over(key_window),
    )
    assert to_multiset(chunked_df.select(*df.columns, *aggregates)) == to_multiset(
        naive_df
    )
    assert largest_task_share(chunked_df) < 0.6 < largest_task_share(naive_df)


def test_percentiles_are_exact(spark, as_at_scale):
    df = skewed_df(spark).dropna(subset="value")
    percentiles = (1, 50, 99)
    result_df = (
        rank_distinct_values(df, ["key"], "value")
        .groupBy("key")
        .agg(*[percentile("value", p) for p in percentiles])
    )
    groups = as_rows(df.groupBy("key").agg(sort_array(collect_list("value"))))
    expected = {
        (key, *[values[-(-len(values) * p // 100) - 1] for p in percentiles])
        for key, values in groups
    }
    assert set(as_rows(result_df)) == expected


def test_repeated_rows_are_uniquely_indexed_and_distributed_across_tasks(spark):
    repeat_counts = {0: 300_000, 1: 1, 2: 0, 3: -4, 4: None, 5: 16_384, 6: 16_385}
    repeated_df = repeat_rows(
        spark.createDataFrame(repeat_counts.items(), "id INT, times INT"),
        "times",
        "copy",
    )
    summary_df = repeated_df.groupBy("id").agg(
        count("*"), count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert sorted(as_rows(summary_df)) == [
        (row_id, n, n, 0, n - 1) for row_id, n in repeat_counts.items() if n and n > 0
    ]
    assert largest_task_share(repeated_df) < 0.3


def test_lookup_is_broadcast_only_within_size_limit(spark, capsys):
    assert "BroadcastHashJoin" in get_query_plan(
        Lookup(spark.range(1000)).join(spark.range(10**9), "id"), capsys
    )
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: 4000}):
        assert "Broadcast" not in get_query_plan(
            Lookup(spark.range(1000)).join(spark.range(10**9), "id"), capsys
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_regular_join_and_distributes_hot_keys(
    spark, as_at_scale, how
):
    facts_df = spark.range(20_000).selectExpr(
        "id", "IF(id % 10 < 7, 7, IF(id % 10 = 9, INT(id), NULL)) AS key"
    )
    lookup = Lookup(spark.range(400).selectExpr("id DIV 2 AS key", "id AS value"))
    joined_df = lookup.join_spread(facts_df, "key", how)
    assert (
        to_multiset(joined_df) == to_multiset(lookup.join(facts_df, "key", how))
        and largest_task_share(joined_df) < 0.75
    )


def test_scratch_files_are_deleted_on_scope_exit(spark):
    with ScratchScope() as scratch:
        [file] = map(local_path, scratch.store(spark.range(0, 3, 1, 1)).inputFiles())
        assert file.exists()
    assert not file.exists()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_ids = {
        row_id
        for (row_id,) in as_rows(
            bloom_filter_by_keys(
                spark.range(100_000), spark.range(0, 100_000, 50), ["id"]
            )
        )
    }
    assert candidate_ids >= set(range(0, 100_000, 50)) and len(candidate_ids) < 2010


def test_time_ranges_are_limited_in_number_and_skip_clock_skew_gaps(spark):
    timestamps = [5, *(20_000 * DAY + 3 * HOUR * step for step in range(100))]
    ranges = compute_time_ranges(
        spark.createDataFrame([(ts,) for ts in timestamps], "at BIGINT"),
        "at",
        margin=10,
    )
    assert len(ranges) <= 24
    assert all(
        any(low <= ts - 10 and ts + 10 <= high for low, high in ranges)
        for ts in timestamps
    )
    assert not any(low <= 10_000 * DAY <= high for low, high in ranges)


def test_time_ranges_preserve_gaps_with_many_distinct_hours(spark):
    hours_df = spark.range(12_000).union(spark.range(400_000, 412_000))
    ranges = compute_time_ranges(hours_df, col("id") * HOUR, margin=0)
    assert ranges == [(0, 12_000 * HOUR), (400_000 * HOUR, 412_000 * HOUR)]


def test_record_generator_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, capsys
):
    pool = AddressPool(load(spark, small_dir, "address_blocks"))
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generate_batches(
            classify_runs(load(spark, small_dir, "producer_runs")), pool
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_report_prunes_unused_columns(spark, small_dir, capsys):
    plan = get_query_plan(protocol_totals(spark, small_dir), capsys)
    assert (
        "ReadSchema: struct<ip_proto:string,packets:bigint,flows:bigint,bytes:bigint>"
        in plan
    )
