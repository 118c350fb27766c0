"""Benchmark the effect of ingest settings on throughput."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from netweir.maintenance.file_sets import FileSet
from netweir.plans.stored import create_scratch_folder
from netweir.session import scoped_settings
from netweir.sources.datasets import FLOW_TOPIC, create_local_table
from netweir.sources.message_log import MessageLog, sort_by_offset, open_topic_archive
from netweir.sources.topics import EARLIEST, MAX_BATCH_MESSAGES
from netweir.streaming.ingest import Ingest
from netweir.workspace import Workspace

# The table layout of each write mode.
WRITE_MODES = {
    "unpartitioned": {},
    "fanout": {"partition_by": ("flow_day",), "distribution": "none"},
    "hash": {"partition_by": ("flow_day",), "distribution": "hash"},
}

# Make Spark read each file unsplit in its own task, as it would a topic partition.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
}

_RESULTS_SCHEMA = """
    partitions INT, least_batches INT, file_format STRING, write_mode STRING, batch_limit BIGINT, batches BIGINT,
    records BIGINT, data_files BIGINT, stored_bytes BIGINT, seconds DOUBLE"""


@dataclass(frozen=True)
class Trial:
    """A benchmark configuration. Its batch limit is min(default limit, topic size) divided by `least_batches`."""

    partitions: int = 9
    least_batches: int = 1
    file_format: str = "parquet"
    write_mode: str = "unpartitioned"

    def file_messages(self, total_messages: int) -> int:
        """Return the messages per file for a topic of `total_messages`. A batch reads one file per partition."""
        num_files = self.least_batches * self.partitions
        return max(
            1,
            min(math.ceil(total_messages / num_files), MAX_BATCH_MESSAGES // num_files),
        )


# A baseline, followed by trials that vary one setting at a time.
DEFAULT_TRIALS = (
    Trial(),
    Trial(file_format="avro"),
    Trial(write_mode="fanout"),
    Trial(write_mode="hash"),
    Trial(partitions=3),
    Trial(least_batches=3),
)


def benchmark_trials(
    spark: SparkSession,
    source: MessageLog,
    topic: str,
    workspace: Workspace,
    trials: Sequence[Trial] = DEFAULT_TRIALS,
) -> DataFrame:
    """Ingest the whole topic once per trial, timing each from table creation to the last commit.

    The first trial gets a warm-up run so that its timing excludes executor warm-up.
    """
    messages = source.read(spark, topic)
    total_messages = messages.count()
    results = {}
    for messages_per_file in dict.fromkeys(
        trial.file_messages(total_messages) for trial in trials
    ):
        with create_scratch_folder(spark) as folder:
            backlog = MessageLog(folder, file_messages=messages_per_file)
            backlog.fill(sort_by_offset(messages, total_messages))
            if not results:
                _run_trial(spark, backlog, topic, workspace, "rehearsal", trials[0])
            for index, trial in enumerate(trials):
                if trial.file_messages(total_messages) == messages_per_file:
                    results[index] = _run_trial(
                        spark, backlog, topic, workspace, f"trial_{index}", trial
                    )
    results_df = create_local_table(
        spark, [results[index] for index in sorted(results)], _RESULTS_SCHEMA
    )
    return results_df.selectExpr("*", "records / seconds AS records_per_second")


def _run_trial(
    spark: SparkSession,
    backlog: MessageLog,
    topic: str,
    workspace: Workspace,
    name: str,
    trial: Trial,
) -> tuple:
    table = workspace.table(
        name, file_format=trial.file_format, **WRITE_MODES[trial.write_mode]
    )
    batch_limit = backlog.file_messages * trial.partitions
    source = backlog.as_backlog(spark, topic, batch_limit)
    start_time = time.perf_counter()
    with scoped_settings(spark, _TASK_PER_FILE_SETTINGS):
        query = Ingest(
            source, topic, table, workspace.catch_up(name), EARLIEST, batch_limit
        ).launch(spark)
        query.awaitTermination()
    elapsed_seconds = time.perf_counter() - start_time

    num_records = table.read(spark).count()
    num_batches = query.lastProgress.batchId + 1 if num_records else 0
    num_files, stored_bytes = (
        FileSet.committed(spark, table).files.agg(count("*"), F.sum("length")).first()
    )
    return (
        *astuple(trial),
        batch_limit,
        num_batches,
        num_records,
        num_files,
        stored_bytes or 0,
        elapsed_seconds,
    )


def ingest_settings_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flow topic under each default trial and report records per second, file count and bytes."""
    return benchmark_trials(
        spark,
        open_topic_archive(data_dir),
        FLOW_TOPIC,
        Workspace(spark, "ingest_settings_benchmark"),
    )
