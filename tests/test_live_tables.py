"""Streaming table contents are independent of batching, arrival order, restarts and crashes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from netweir.functions.times import flow_day
from netweir.schema import MESSAGE_FIELDS, MESSAGE_KEY, POSITION_COLUMNS
from netweir.sources.datasets import load
from netweir.sources.topics import EARLIEST
from netweir.sql import get_job_sql
from netweir.streaming import (
    floods,
    heavy_hitters,
    inventory,
    late_split,
    merge,
    minute_traffic,
    quarantine,
    refinement,
    replays,
    replies,
    sessions,
)
from netweir.streaming.ingest import Ingest
from tests.builders import (
    noon_plus,
    make_flow,
    delete_last_commit,
    make_dataframe,
    make_message,
    list_data_files,
)
from tests.compare import as_rows, assert_matches_sql, assert_same_table, query, run_sql
from tests.odd_tables import make_edge_case_tables


def split_into_thirds(messages: list[dict]) -> list[list[dict]]:
    size = -(-len(messages) // 3)
    return [messages[start : start + size] for start in range(0, len(messages), size)]


@pytest.fixture
def feed(spark, arrivals, workspace) -> Callable:
    """Run a stream once per batch, replaying the second batch. Defaults to the shuffled edge-case topic."""

    def run_batches(
        start: Callable, *targets, batches=None, topic="flows", **settings
    ) -> None:
        run = workspace.catch_up()
        for batch_index, batch in enumerate(
            batches or split_into_thirds(make_edge_case_tables()["topic_messages"])
        ):
            arrivals.deliver(batch)
            start(
                arrivals.log.stream(spark, topic), *targets, run, **settings
            ).awaitTermination()
            if batch_index == 1:
                delete_last_commit(run.checkpoint)
                start(
                    arrivals.log.stream(spark, topic), *targets, run, **settings
                ).awaitTermination()

    return run_batches


@pytest.fixture
def assert_result_of(odd_dir) -> Callable:
    return lambda job, df: assert_same_table(df, run_sql(odd_dir, get_job_sql(job)))


@pytest.mark.parametrize(
    "job, make_table, start",
    [
        (
            minute_traffic.stream_minute_traffic,
            minute_traffic.totals_table,
            minute_traffic.start_minute_totals,
        ),
        (
            replays.stream_drop_replays,
            replays.originals_table,
            replays.start_replay_filter,
        ),
        (floods.stream_flood_alerts, floods.alert_table, floods.start_flood_alerts),
        (
            replies.stream_reply_match,
            replies.request_table,
            replies.start_reply_matching,
        ),
        (
            sessions.stream_exporter_silence,
            sessions.silence_table,
            sessions.start_silence_watch,
        ),
    ],
    ids=["minutes", "replays", "floods", "replies", "silences"],
)
def test_streaming_table_matches_batch_result(
    spark, workspace, feed, assert_result_of, job, make_table, start
):
    table = make_table(spark, workspace.path("table"))
    feed(start, table)
    assert_result_of(job, table.read())


def test_host_sessions(spark, workspace, feed, assert_result_of):
    table = sessions.session_table(spark, workspace.path("table"))
    feed(sessions.start_host_sessions, table)
    assert_result_of(
        sessions.stream_host_sessions, sessions.format_host_sessions(table)
    )


def test_late_duplicate_retracts_rows_reclassified_as_replays(spark, workspace, feed):
    table = replays.originals_table(spark, workspace.path("table"))
    batches = [
        [
            make_message(make_flow(), minute, at=noon_plus(minutes=minute))
            for minute in minutes
        ]
        for minutes in ([0, 20, 45], [10, 41])
    ]
    feed(replays.start_replay_filter, table, batches=batches)
    assert sorted(as_rows(table.read().select("msg_offset"))) == [(0,), (41,)]


def test_inventory_upserts(spark, odd_dir, workspace, feed, assert_result_of):
    table = inventory.inventory_table(spark, workspace.path("table"))
    inventory.seed_inventory(load(spark, odd_dir, "flow_records"), table)
    feed(inventory.start_inventory_upserts, table)
    assert_result_of(inventory.upsert_host_inventory, table.read())


def test_merge_is_idempotent_on_full_topic_replay(
    spark, odd_dir, arrivals, workspace, feed, assert_result_of
):
    table = workspace.table("flows", partition_by=("flow_day",))
    table.append(
        load(spark, odd_dir, "flow_records").withColumns(
            {"inserted": lit(False), "flow_day": flow_day()}
        )
    )
    feed(merge.start_merge, table)
    merge.start_merge(
        arrivals.log.stream(spark, "flows"), table, workspace.catch_up("again")
    ).awaitTermination()
    assert_result_of(merge.merge_new_flows, table.read(spark).drop("flow_day"))


def test_merge_reads_only_matching_and_null_day_partitions(spark, workspace, feed):
    table = workspace.table("flows", partition_by=("flow_day",))
    existing_df = make_dataframe(
        spark,
        "flow_records",
        [
            make_flow(),
            make_flow(noon_plus(days=-1)),
            make_flow(timestamp_end="0 o'clock"),
        ],
    )
    table.append(
        existing_df.withColumns({"inserted": lit(False), "flow_day": flow_day()})
    )
    for path in list_data_files(f"{table.location(spark)}/flow_day=2025-03-08"):
        path.write_text("spoiled on purpose")
    incoming = [
        make_flow(),
        make_flow(bytes=1),
        *(make_flow(timestamp_end=f"{number} o'clock") for number in range(100)),
    ]
    feed(
        merge.start_merge,
        table,
        batches=[
            [make_message(record, offset) for offset, record in enumerate(incoming)]
        ],
    )
    assert (
        table.read(spark)
        .filter("inserted AND NOT flow_day <=> DATE '2025-03-08'")
        .count()
        == 100
    )


def test_refinement_processes_raw_table_across_restarts_and_crash(
    spark, arrivals, workspace, assert_result_of, monkeypatch
):
    raw = workspace.table("raw")
    rejected = workspace.table("rejected")
    clean = workspace.table("clean", partition_by=("flow_day",))
    summary = refinement.summary_table(spark, workspace.path("summary"))

    def run_refinement() -> None:
        refinement.start_refinement(
            raw, clean, rejected, summary, workspace.catch_up("refine")
        ).awaitTermination()

    first, second, third = split_into_thirds(make_edge_case_tables()["topic_messages"])
    for batch in (first, second + third):
        arrivals.deliver(batch)
        Ingest(arrivals.log, "flows", raw, workspace.catch_up(), EARLIEST).run_to_end(
            spark
        )
        if batch is not first:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(summary, "apply", None)
                run_refinement()
        run_refinement()
    assert_result_of(refinement.refine_landed_stream, summary.read())
    totals = summary.read().agg(F.sum("clean_rows"), F.sum("rejected_rows")).first()
    assert (clean.read(spark).count(), rejected.read(spark).count()) == totals


def test_late_split_handles_unordered_archive_across_batches(
    spark, odd_dir, assert_result_of
):
    assert_result_of(
        late_split.stream_late_split,
        late_split.stream_late_split(spark, odd_dir, max_messages=200),
    )


def test_high_watermarks_persist_across_restarts(
    spark, workspace, feed, assert_result_of
):
    tables = {route: workspace.table(route) for route in late_split.ROUTES}
    sorted_messages = sorted(
        make_edge_case_tables()["topic_messages"],
        key=lambda message: message["msg_offset"],
    )
    feed(
        late_split.start_late_split, tables, batches=split_into_thirds(sorted_messages)
    )
    routed_dfs = [
        table.read(spark).select(
            *POSITION_COLUMNS, "ended_at", "high_mark", lit(route).alias("route")
        )
        for route, table in tables.items()
    ]
    assert_result_of(late_split.stream_late_split, reduce(DataFrame.union, routed_dfs))


def test_quarantine_stores_full_envelopes_exactly_once(spark, odd_dir, workspace, feed):
    flows = workspace.table("flows")
    quarantined = workspace.table("quarantine")
    batches = split_into_thirds(make_edge_case_tables()["edge_messages"])
    feed(
        quarantine.start_quarantining_ingest,
        flows,
        quarantined,
        batches=batches,
        topic=None,
    )
    valid_sql = (
        f"SELECT {', '.join(MESSAGE_KEY)}, $record FROM decoded_edge WHERE NOT damaged"
    )
    malformed_sql = (
        f"SELECT {', '.join(MESSAGE_FIELDS)} FROM decoded_edge WHERE damaged"
    )
    assert_matches_sql(flows.read(spark).drop("status"), odd_dir, valid_sql)
    assert_matches_sql(
        quarantined.read(spark).filter("reason IS NOT NULL").drop("reason"),
        odd_dir,
        malformed_sql,
    )


def assert_heavy_hitter_bounds(
    result_df: DataFrame, counts: dict[str, int], one_in: int
) -> None:
    record_count = sum(counts.values())
    rows = as_rows(result_df)
    assert {source for source, *_ in rows} >= {
        source for source, count in counts.items() if count * one_in >= record_count
    }
    for source, estimate, total in rows:
        assert total == record_count
        assert (
            counts[source]
            >= record_count / (2 * one_in)
            >= abs(estimate - counts[source])
        )


def test_heavy_hitter_bounds_hold_when_cardinality_exceeds_summary_size(
    spark, workspace, feed
):
    sources_by_batch = [
        [*["early"] * 90, *["steady"] * 25, *(f"a{n}" for n in range(90))],
        [*["steady"] * 25, *(f"b{n % 60}" for n in range(240))],
        [*[""] * 100, *["steady"] * 25, *["light"] * 30, *(f"c{n}" for n in range(90))],
    ]
    batches = [
        [
            make_message(make_flow(ip_src=source), offset, partition)
            for offset, source in enumerate(batch)
        ]
        for partition, batch in enumerate(sources_by_batch)
    ]
    summary = heavy_hitters.summary_table(spark, workspace.path("summary"))
    feed(heavy_hitters.start_heavy_hitters, summary, batches=batches, one_in=10)
    assert summary.read().count() <= 41
    assert_heavy_hitter_bounds(
        heavy_hitters.find_heavy_hitters(summary.read(), 10),
        Counter(sum(sources_by_batch, [])),
        10,
    )


@pytest.mark.parametrize("data_dir", ["odd_dir", "medium_dir"], indirect=True)
def test_heavy_hitter_bounds_hold_on_flow_topic(spark, data_dir):
    counts = query(
        data_dir,
        "SELECT ip_src, count(*) FROM flow_topic WHERE msg_value IS NOT NULL GROUP BY ALL",
    )
    assert_heavy_hitter_bounds(
        heavy_hitters.stream_heavy_hitters(spark, data_dir), dict(counts), 1000
    )
