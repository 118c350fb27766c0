"""Validation, type conversion and duplicate profiling for flow records, which are ingested as is."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    least,
    lit,
    nullif,
    when,
)

from netweir.functions.addresses import ipv4_to_long, is_valid_ipv4
from netweir.functions.flows import PROTOCOLS, flag_names
from netweir.functions.numbers import total
from netweir.functions.times import HOUR, floor_time, flow_day, parse_time, to_micros
from netweir.operators.payload import decode_messages, first_null_field
from netweir.schema import FLOW_FIELDS
from netweir.sources.datasets import FLOW_TOPIC, load
from netweir.sources.message_log import open_topic_archive
from netweir.sources.tables import Table, append_routed
from netweir.workspace import Workspace

# Maps each parsed timestamp column to its source string column.
_TIMESTAMP_COLUMNS = {
    "started_at": "timestamp_start",
    "ended_at": "timestamp_end",
    "arrived_at": "timestamp_arrival",
}


def _with_parsed_timestamps(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {parsed: parse_time(raw) for parsed, raw in _TIMESTAMP_COLUMNS.items()}
    )


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add `problems`: a comma-separated list of failed checks, or null for a valid record.

    A null field fails only the `null_field` check.
    """
    checks = {
        "null_field": first_null_field().isNotNull(),
        "address": ~is_valid_ipv4("peer_ip_src")
        | ~is_valid_ipv4("ip_src")
        | ~is_valid_ipv4("ip_dst"),
        "time": expr(
            " OR ".join(
                f"{raw} IS NOT NULL AND {parsed} IS NULL"
                for parsed, raw in _TIMESTAMP_COLUMNS.items()
            )
        ),
        "time_order": col("started_at") > col("ended_at"),
        "range": expr(
            """port_src NOT BETWEEN 0 AND 65535 OR port_dst NOT BETWEEN 0 AND 65535
               OR tcp_flags NOT BETWEEN 0 AND 255 OR packets < 1 OR bytes < 1"""
        ),
        "protocol": ~col("ip_proto").isin(*PROTOCOLS),
    }
    failed_checks = concat_ws(
        ",", *[when(check, name) for name, check in checks.items()]
    )
    validated = _with_parsed_timestamps(records).select(
        *records.columns, failed_checks.alias("problems")
    )
    return validated.withColumn("problems", nullif("problems", lit("")))


def split_by_validity(
    records: DataFrame, clean_table: Table, reject_table: Table
) -> None:
    """Append valid records to `clean_table` and invalid ones, with their errors, to `reject_table`."""
    validated = with_validation_errors(records)
    clean_table.ensure(records.sparkSession, records.schema)
    reject_table.ensure(records.sparkSession, validated.schema)
    routed = validated.withColumn(
        "outcome", when(col("problems").isNull(), "clean").otherwise("rejected")
    )
    append_routed(
        routed,
        "outcome",
        {"clean": clean_table, "rejected": reject_table},
        label=uuid.uuid4().hex,
    )


def to_typed_flows(records: DataFrame) -> DataFrame:
    """Parse timestamps, convert addresses to integers and decode TCP flags. Invalid values become null."""
    return _with_parsed_timestamps(records).select(
        "peer_ip_src",
        "ip_src",
        "ip_dst",
        "port_src",
        "port_dst",
        "ip_proto",
        "packets",
        "bytes",
        ipv4_to_long("ip_src").alias("src_number"),
        ipv4_to_long("ip_dst").alias("dst_number"),
        *_TIMESTAMP_COLUMNS,
        (to_micros("ended_at") - to_micros("started_at")).alias("duration_us"),
        flag_names().alias("flag_names"),
    )


def profile_duplicates(records: DataFrame) -> DataFrame:
    """Count distinct records by day and number of copies, with the extra rows and bytes due to duplicates."""
    duplicate_count = col("copies") - 1
    return (
        records.groupBy(*FLOW_FIELDS)
        .agg(count("*").alias("copies"))
        .groupBy(flow_day().alias("flow_day"), "copies")
        .agg(
            count("*").alias("record_count"),
            (count("*") * duplicate_count).alias("surplus_rows"),
            (total("bytes") * duplicate_count).alias("surplus_bytes"),
        )
    )


def reconcile(topic_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Reconcile topic and table records per flow end hour, matching on all fields and counting duplicates."""
    in_topic = col("in_topic")
    combined = topic_df.withColumn("in_topic", lit(True)).unionByName(
        table_df.withColumn("in_topic", lit(False))
    )
    counts = combined.groupBy(*FLOW_FIELDS).agg(
        count_if(in_topic).alias("sent"), count_if(~in_topic).alias("landed")
    )
    hourly = counts.groupBy(
        floor_time(parse_time("timestamp_end"), HOUR).alias("end_hour")
    ).agg(
        F.sum("sent").alias("topic_rows"),
        F.sum("landed").alias("table_rows"),
        F.sum(least("sent", "landed")).alias("matched_rows"),
    )
    return hourly.selectExpr(
        "*",
        "topic_rows - matched_rows AS topic_only",
        "table_rows - matched_rows AS table_only",
    )


def validate_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flow table into clean and reject tables, and count rows by exporter and validation errors."""
    workspace = Workspace(spark, "validate_flow_records")
    clean_table = workspace.table("clean")
    reject_table = workspace.table("rejected")
    split_by_validity(load(spark, data_dir, "flow_records"), clean_table, reject_table)
    combined = (
        clean_table.read(spark)
        .withColumn("problems", lit("ok"))
        .unionByName(reject_table.read(spark))
    )
    return combined.groupBy("peer_ip_src", "problems").agg(
        count("*").alias("row_count")
    )


def typed_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed copy of the flow table for downstream analytics."""
    table = Workspace(spark, "typed_flow_table").table("typed_flows")
    table.append(to_typed_flows(load(spark, data_dir, "flow_records")))
    return table.read(spark)


def replay_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplication that replayed records cause in the flow table."""
    return profile_duplicates(load(spark, data_dir, "flow_records"))


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flow table's missing and extra records relative to the flow topic."""
    topic_df = decode_messages(open_topic_archive(data_dir).read(spark, FLOW_TOPIC))
    return reconcile(topic_df, load(spark, data_dir, "flow_records"))
