"""Input tables, each stored in the data directory as a file or directory named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netweir.schema import FLOW_SCHEMA, MESSAGE_SCHEMA

# The topic that carries production traffic.
FLOW_TOPIC = "flows"

SCHEMAS = {
    "flow_records": FLOW_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "edge_messages": MESSAGE_SCHEMA,
    "stream_offsets": """
        stream_name STRING, batch_id BIGINT, topic STRING, msg_partition INT, start_offset BIGINT,
        end_offset BIGINT, planned_at TIMESTAMP_NTZ, committed_at TIMESTAMP_NTZ""",
    "flow_drafts": """
        draft_id BIGINT, observed_at TIMESTAMP_NTZ, event_type STRING, peer_ip_src STRING, ip_src STRING,
        ip_dst STRING, port_src BIGINT, port_dst BIGINT, tcp_flags BIGINT, ip_proto STRING,
        export_proto_seqno BIGINT, packets BIGINT, bytes BIGINT""",
    "address_blocks": "block_id BIGINT, cidr STRING, zone STRING",
    "producer_runs": """
        run_id BIGINT, topic STRING, producers INT, record_count BIGINT, cycles INT, started_at TIMESTAMP_NTZ""",
    "data_files": """
        file_path STRING, table_name STRING, flow_day DATE, file_format STRING, size_bytes BIGINT,
        record_count BIGINT, written_at TIMESTAMP_NTZ""",
    "host_labels": "label_id BIGINT, host STRING, malicious BOOLEAN, labelled_at TIMESTAMP_NTZ",
    "table_snapshots": "snapshot_id BIGINT, table_name STRING, committed_at TIMESTAMP_NTZ, operation STRING",
    "snapshot_files": "snapshot_id BIGINT, file_path STRING, added BOOLEAN",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small local relation via Arrow. A DataFrame built from a list would start Python workers on each use."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
