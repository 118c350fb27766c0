"""End-to-end tests that run CLI commands in sequence, as an operator would."""

from __future__ import annotations

from pathlib import Path

import pytest

from netweir.cli import main
from netweir.jobs import JOBS
from netweir.sources.message_log import MessageLog
from netweir.sql import get_job_sql
from netweir.streaming.ingest import Ingest
from netweir.streaming.runner import StreamRun
from tests.builders import noon_plus, make_flow, make_message, list_data_files
from tests.compare import assert_same_table, to_multiset, partition_sizes, run_sql


def netweir(command: str) -> None:
    main(command.split())


def test_publish_ingest_and_compact(spark, workspace):
    topic_args = f"--log {workspace.path('topics')} --topic flows"
    table_args = (
        f"--warehouse {workspace.root} --database {workspace.name} --table flows"
    )
    ingest_command = f"ingest {topic_args} {table_args} --checkpoint {workspace.path('checkpoint')} --until-caught-up"
    ingest_command += " --max-messages 1000"
    netweir(ingest_command)
    netweir(f"publish {topic_args} --producers 2 --count 50 --cycles 3")
    netweir(ingest_command)
    netweir(f"compact {table_args} --into compacted")
    compacted = workspace.table("compacted")
    assert list(to_multiset(compacted.read(spark)).values()) == [3] * 100
    assert len(list_data_files(compacted.location(spark))) == 1


def test_compaction_and_expiration_run_concurrently_with_ingest(
    spark, arrivals, workspace, capsys
):
    table = workspace.table("flows", partition_by=("flow_day",), maintained=True)
    table_args = f"--database {workspace.name} --table flows"
    run = StreamRun(workspace.path("checkpoint"), interval_seconds=0.05)
    stream = Ingest(arrivals.log, "flows", table, run, "earliest").launch(spark)
    try:
        for offset, command in enumerate(
            ["", "compact", "maintain --as-of 2025-03-10 --keep-days 5"]
        ):
            arrivals.deliver(
                [
                    make_message(make_flow(), offset),
                    make_message(make_flow(noon_plus(days=-8)), offset, partition=1),
                ]
            )
            # The first call may return based on a directory listing that started before the messages arrived.
            stream.processAllAvailable()
            stream.processAllAvailable()
            if command:
                netweir(f"{command} {table_args}")
    finally:
        stream.stop()
    assert (
        "flow_day=2025-03-09: 3 rows in 2 files, now 3 in 1" in capsys.readouterr().out
    )
    assert list(
        to_multiset(
            spark.table(table.identifier).select("_metadata.file_path")
        ).values()
    ) == [3]
    netweir(f"expire {table_args} --as-of 2025-03-10 --keep-days 0")
    assert spark.table(table.identifier).isEmpty()


def test_catalog_view_reads_finalized_days_from_parquet(spark, workspace):
    table_args = (
        f"--warehouse {workspace.root} --database {workspace.name} --table landing"
    )
    layout_args = "--file-format avro --partition-by flow_day"
    netweir(
        f"generate {table_args} {layout_args} --count 30 --started-at 2025-03-08T23:59:59.990"
    )
    netweir(f"finish {table_args} --view flows --open-day 2025-03-09")
    for path in list_data_files(
        f"{workspace.table('landing').location(spark)}/flow_day=2025-03-08"
    ):
        path.write_text("spoiled on purpose")
    assert to_multiset(
        spark.table(f"{workspace.name}.flows").select("file_format")
    ) == {("parquet",): 9, ("avro",): 21}


def test_saved_offsets_take_precedence_over_the_latest_position(
    spark, odd_dir, workspace
):
    netweir(
        f"ingest --log {odd_dir}/topic_messages.parquet --topic flows --start latest --until-caught-up --keep-offsets "
        f"--take-over {odd_dir}/stream_offsets.parquet lake --checkpoint {workspace.path('checkpoint')} "
        f"--warehouse {workspace.root} --database {workspace.name} --table flows"
    )
    expected = run_sql(odd_dir, get_job_sql(JOBS["ingest_from_saved_offsets"]))
    assert_same_table(workspace.table("flows").read(spark), expected)


def test_generate_expire_and_replay(spark, workspace, capsys):
    table_args = (
        f"--warehouse {workspace.root} --database {workspace.name} --table flows"
    )
    netweir(
        f"generate {table_args} --partition-by flow_day --count 30 --started-at 2025-03-08T23:59:59.990"
    )
    netweir(f"expire {table_args} --as-of 2025-03-10 --keep-days 1")
    netweir(
        f"replay {table_args} --log {workspace.path('topics')} --topic again --partitions 2 --cycles 2"
    )
    assert "2025-03-08: 9 rows" in capsys.readouterr().out
    assert partition_sizes(
        MessageLog(workspace.path("topics")).read(spark, "again")
    ) == {0: 21, 1: 21}


def test_run_command_writes_job_output(spark, small_dir, workspace):
    netweir(
        f"run protocol_totals --data {small_dir} --output {workspace.path('totals')}"
    )
    expected = run_sql(small_dir, get_job_sql(JOBS["protocol_totals"]))
    assert_same_table(spark.read.parquet(workspace.path("totals")), expected)


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        netweir("run --help")
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
    assert JOBS.keys() <= set(
        (Path(__file__).parents[1] / "README.md").read_text().split("`")
    )


@pytest.mark.parametrize(
    "wrong", ["--cycles -1", "--producers 0", "--brokers both:9092", "--conf no-value"]
)
def test_rejects_invalid_options(wrong):
    with pytest.raises(SystemExit, match="2"):
        netweir(f"publish --log topics --topic flows {wrong}")
