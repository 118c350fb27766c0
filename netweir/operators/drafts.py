"""Fill in a producer's partial records (drafts) so they can be published."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from netweir.functions.times import SECOND, format_time, add_micros
from netweir.schema import FLOW_SCHEMA
from netweir.sources.datasets import load

# Default values for fields that a partial record leaves unset.
RECORD_TEMPLATE = {
    "event_type": "purge",
    "peer_ip_src": "192.168.0.1",
    "ip_src": "127.0.0.1",
    "ip_dst": "10.124.7.1",
    "port_src": 80,
    "port_dst": 8080,
    "tcp_flags": 1,
    "ip_proto": "udp",
    "export_proto_seqno": 3616409109,
    "export_proto_version": 10,
    "packets": 1,
    "flows": 1,
    "bytes": 80,
    "writer_id": "writer-000001",
}


def with_flow_times(
    df: DataFrame, observed_at: str = "observed_at", delay: int = SECOND
) -> DataFrame:
    """Add the start, end and arrival timestamps as strings.

    A flow ends at `observed_at`, starts `delay` microseconds earlier and arrives `delay` microseconds later.
    """
    offsets = {
        "timestamp_start": -delay,
        "timestamp_end": 0,
        "timestamp_arrival": delay,
    }
    return df.withColumns(
        {
            name: format_time(add_micros(observed_at, offset))
            for name, offset in offsets.items()
        }
    )


def with_defaults(
    df: DataFrame,
    keep: Sequence[str] = (),
    defaults: Mapping[str, object] = RECORD_TEMPLATE,
    schema: StructType = FLOW_SCHEMA,
) -> DataFrame:
    """Select the `keep` columns and the `schema` fields, filling null or missing fields from `defaults`."""
    existing_cols = set(df.columns)

    def fill_default(field: StructField) -> Column:
        default = lit(defaults.get(field.name)).cast(field.dataType.simpleString())
        return (
            coalesce(field.name, default) if field.name in existing_cols else default
        ).alias(field.name)

    return df.select(*keep, *map(fill_default, schema))


def complete_partial_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build complete records from rows that have `observed_at` and any subset of the flow fields."""
    return with_defaults(with_flow_times(df), keep)


def complete_flow_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete every record in `flow_drafts`. Provided values are preserved without validation."""
    return complete_partial_records(load(spark, data_dir, "flow_drafts"), ["draft_id"])
