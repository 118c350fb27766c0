"""A downstream job that incrementally refines the raw table into clean rows, rejected rows and an hourly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from netweir.functions.numbers import total
from netweir.functions.times import HOUR, floor_time, flow_day, parse_time
from netweir.operators.quality import with_validation_errors
from netweir.plans.pruning import build_day_predicate, bloom_filter_by_keys
from netweir.plans.stored import cached
from netweir.schema import FLOW_FIELDS
from netweir.sources.tables import Table
from netweir.sources.topics import MAX_BATCH_MESSAGES
from netweir.sources.versioned import VersionedTable
from netweir.streaming.ingest import ingest_archive
from netweir.streaming.merge import find_new_records
from netweir.streaming.runner import StreamRun, batch_label, for_each_batch
from netweir.workspace import Workspace

# Roughly the number of bytes written by one full ingestion batch.
MAX_BATCH_BYTES = 256 << 20

_GROUP_KEY = ["end_hour", "peer_ip_src"]
_METRIC_COLUMNS = [
    "raw_rows",
    "rejected_rows",
    "duplicate_rows",
    "clean_rows",
    "clean_bytes",
]


def summary_table(spark: SparkSession, folder: str) -> VersionedTable:
    columns = [
        "end_hour TIMESTAMP_NTZ",
        "peer_ip_src STRING",
        *(f"{name} BIGINT" for name in _METRIC_COLUMNS),
    ]
    return VersionedTable(spark, folder, ", ".join(columns), key=_GROUP_KEY)


def start_refinement(
    raw: Table,
    clean: Table,
    rejected: Table,
    summary: VersionedTable,
    run: StreamRun,
    max_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Stream from `raw`, appending invalid rows to `rejected` and deduplicated valid rows to `clean`.

    `clean` is partitioned by `flow_day`, so deduplication reads only the days present in the batch. Clean rows
    store their batch ID, so a batch that is retried after a crash produces the same summary.
    """
    spark = summary.spark
    raw_stream = spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    ).table(raw.identifier)
    validated = with_validation_errors(raw_stream.select(*FLOW_FIELDS))
    rejected.ensure(spark, validated.schema)
    clean.ensure(
        spark,
        validated.drop("problems")
        .schema.add("batch_no", "long")
        .add("flow_day", "date"),
    )
    end_hour = floor_time(parse_time("timestamp_end"), HOUR).alias("end_hour")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if summary.has_batch(batch_id):
            return
        session = batch_df.sparkSession
        batch_no = lit(batch_id).cast("long")
        with cached(batch_df):
            rejected.append_once(
                batch_df.filter("problems IS NOT NULL"), batch_label(batch_id)
            )
            valid_records = batch_df.filter("problems IS NULL").withColumn(
                "flow_day", flow_day()
            )
            new_records = find_new_records(valid_records, clean.read(session))
            clean.append_once(
                new_records.withColumn("batch_no", batch_no), batch_label(batch_id)
            )

            inserted = clean.read(session).filter(
                build_day_predicate(valid_records) & (col("batch_no") == batch_no)
            )
            raw_stats = batch_df.groupBy(end_hour, "peer_ip_src").agg(
                count("*").alias("raw_rows"), count("problems").alias("rejected_rows")
            )
            clean_stats = inserted.select(
                end_hour,
                "peer_ip_src",
                lit(1).alias("clean_rows"),
                inserted.bytes.alias("clean_bytes"),
            )
            combined_stats = summary.read(
                lambda df: bloom_filter_by_keys(df, raw_stats, _GROUP_KEY)
            )
            for stats in (raw_stats, clean_stats):
                combined_stats = combined_stats.unionByName(
                    stats, allowMissingColumns=True
                )
            sums = combined_stats.groupBy(_GROUP_KEY).agg(
                *[total(name).alias(name) for name in _METRIC_COLUMNS]
            )
            summary.apply(
                sums.withColumn(
                    "duplicate_rows", expr("raw_rows - rejected_rows - clean_rows")
                ),
                batch_id,
            )

    return for_each_batch(
        validated,
        process_batch,
        run,
        [clean.location(spark), rejected.location(spark), summary.folder],
    )


def refine_landed_stream(
    spark: SparkSession,
    data_dir: str,
    max_messages: int = MAX_BATCH_MESSAGES,
    **table_options: str,
) -> DataFrame:
    """Ingest the flow topic into a raw table, refine it as a stream and return the hourly summary.

    `table_options` may specify a `catalog` and `table_format` for the raw, clean and rejected tables.
    """
    workspace = Workspace(spark, "refine_landed_stream")
    raw = workspace.table("raw", **table_options)
    rejected = workspace.table("rejected", **table_options)
    clean = workspace.table("clean", partition_by=("flow_day",), **table_options)
    summary = summary_table(spark, workspace.path("summary"))
    ingest_archive(spark, data_dir, raw, workspace.catch_up("ingest"), max_messages)
    start_refinement(
        raw, clean, rejected, summary, workspace.catch_up("refinement")
    ).awaitTermination()
    return summary.read()
