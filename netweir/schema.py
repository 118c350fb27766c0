"""The flow record and message envelope schemas shared by all jobs."""

from __future__ import annotations

import json

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Flow record fields in wire order. Avro encoding is positional, so the order must not change.
FLOW_SCHEMA = StructType(
    [
        StructField("event_type", StringType()),
        StructField("peer_ip_src", StringType()),
        StructField("ip_src", StringType()),
        StructField("ip_dst", StringType()),
        StructField("port_src", LongType()),
        StructField("port_dst", LongType()),
        StructField("tcp_flags", LongType()),
        StructField("ip_proto", StringType()),
        StructField("timestamp_start", StringType()),
        StructField("timestamp_end", StringType()),
        StructField("timestamp_arrival", StringType()),
        StructField("export_proto_seqno", LongType()),
        StructField("export_proto_version", LongType()),
        StructField("packets", LongType()),
        StructField("flows", LongType()),
        StructField("bytes", LongType()),
        StructField("writer_id", StringType()),
    ]
)
FLOW_FIELDS = tuple(FLOW_SCHEMA.fieldNames())

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_timestamp", TimestampNTZType()),
        StructField("timestamp_type", IntegerType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
    ]
)
MESSAGE_FIELDS = tuple(MESSAGE_SCHEMA.fieldNames())

# Key columns for a partition, a message within its topic, and a message across all topics.
PARTITION_KEY = ("topic", "msg_partition")
POSITION_COLUMNS = ("msg_partition", "msg_offset")
MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")

# Key columns for one consumer's progress in one partition.
CONSUMER_KEY = ("stream_name", "topic", "msg_partition")

_AVRO_TYPES = {StringType(): "string", LongType(): "long"}


def wire_layout(schema: StructType) -> list[tuple[str, str]]:
    """Return the name and Avro type of each field. Only flat records of strings and longs are supported."""
    unsupported = [field.name for field in schema if field.dataType not in _AVRO_TYPES]
    if unsupported:
        raise ValueError(
            f"only string and long fields can be sent as messages, not {unsupported}"
        )
    return [(field.name, _AVRO_TYPES[field.dataType]) for field in schema]


def avro_schema(schema: StructType = FLOW_SCHEMA, name: str = "netflow") -> str:
    """Return the Avro schema as JSON, for other applications that read or write the messages."""
    fields = [
        {"name": field_name, "type": avro_type}
        for field_name, avro_type in wire_layout(schema)
    ]
    return json.dumps(
        {"type": "record", "name": name, "namespace": f"{name}.avro", "fields": fields}
    )
