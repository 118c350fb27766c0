"""Builders for small test inputs. The Avro encoder here is independent of the library's."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from netweir.plans.stored import BROADCAST_LIMIT_SETTING
from netweir.schema import FLOW_FIELDS
from netweir.sources.datasets import FLOW_TOPIC, SCHEMAS
from netweir.sources.message_log import MessageLog

NOON = datetime(2025, 3, 9, 12)
NULL_RECORD = dict.fromkeys(FLOW_FIELDS)

# Force large-scale code paths on small data by disabling broadcast joins and shuffle partition coalescing.
LARGE_SCALE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def noon_plus(**delta: float) -> datetime:
    return NOON + timedelta(**delta)


def make_flow(at: datetime = NOON, **overrides) -> dict:
    """Build a valid flow record whose end timestamp is `at`."""
    record = {
        "event_type": "purge",
        "peer_ip_src": "10.24.25.7",
        "ip_src": "10.34.0.1",
        "ip_dst": "58.8.0.1",
        "port_src": 443,
        "port_dst": 8080,
        "tcp_flags": 18,
        "ip_proto": "tcp",
        "timestamp_start": str(at - timedelta(seconds=1)),
        "timestamp_end": str(at),
        "timestamp_arrival": str(at + timedelta(seconds=1)),
        "export_proto_seqno": 53,
        "export_proto_version": 10,
        "packets": 64,
        "flows": 1,
        "bytes": 1000,
        "writer_id": "writer-000001",
    }
    return record | overrides


def values(record: dict) -> tuple:
    return tuple(record[name] for name in FLOW_FIELDS)


def encode_avro_long(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    digits = [
        zigzag >> shift & 127 for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([digit + 128 for digit in digits[:-1]] + digits[-1:])


def avro_field(value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return encode_avro_long(value)
    raw = value.encode() if isinstance(value, str) else value
    return encode_avro_long(len(raw)) + raw


def encode_datum(record: dict) -> bytes:
    return b"".join(map(avro_field, values(record)))


def make_message(
    value: dict | bytes | None,
    offset: int,
    partition: int = 0,
    at: datetime = NOON,
    topic: str = FLOW_TOPIC,
) -> dict:
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": at,
        "timestamp_type": 0,
        "msg_key": None,
        "msg_value": encode_datum(value) if isinstance(value, dict) else value,
    }


def make_numbered_messages(offsets: Iterable[int], partition: int = 0) -> list[dict]:
    """Build one message per offset, with the record's `bytes` field set to that offset."""
    return [
        make_message(make_flow(bytes=offset), offset, partition) for offset in offsets
    ]


def make_arrow_table(table_name: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of the named input table."""
    spark_schema = SCHEMAS[table_name]
    if isinstance(spark_schema, str):
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, spark_schema.split(","))
            ]
        )
    else:
        schema = to_arrow_schema(spark_schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write each table to `folder` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


class IncrementalMessageLog:
    """A message log that appends one Parquet file per `deliver` call."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self._folder = folder
        self._stamp = 0
        self.log = MessageLog(str(folder))

    def deliver(self, messages: Sequence[dict]) -> None:
        self._stamp = max(self._stamp + 1_000_000, time.time_ns())
        staging_path = self._folder / ".arriving"
        pq.write_table(make_arrow_table("topic_messages", messages), staging_path)
        os.utime(staging_path, ns=(self._stamp, self._stamp))
        staging_path.rename(self._folder / f"{self._stamp}.parquet")


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_data_files(location: str) -> list[Path]:
    """List data files recursively, skipping the hidden files and directories that readers ignore."""
    folder = local_path(location)
    files = [path for path in folder.rglob("*") if path.is_file()]
    return sorted(
        path
        for path in files
        if not any(part[0] in "._" for part in path.relative_to(folder).parts)
    )


def parquet_codecs(location: str) -> set[str]:
    footers = [pq.read_metadata(path) for path in list_data_files(location)]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def delete_last_commit(checkpoint: str) -> None:
    """Delete the checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = local_path(checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
