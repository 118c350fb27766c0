"""Encode and decode messages. Each value is a single unframed Avro datum in which every field is required."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    raise_error,
    when,
)
from pyspark.sql.avro.functions import from_avro
from pyspark.sql.types import StringType, StructField, StructType

from netweir.functions import avro_batches
from netweir.functions.avro import encode_varint, encode_zigzag
from netweir.schema import FLOW_SCHEMA, MESSAGE_KEY, avro_schema, wire_layout
from netweir.sources.datasets import load
from netweir.sources.tables import Table
from netweir.workspace import Workspace

# Serialize the batch decoder with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(avro_batches)

# Set to true on clusters with Spark's Avro module to run all strict (fail-fast) decoding in the JVM.
AVRO_MODULE_SETTING = "spark.netweir.avroModule"

NULL_FIELD_ERROR = "a message can't carry a null in field"


def first_null_field(schema: StructType = FLOW_SCHEMA) -> Column:
    """Return the name of the row's first null field, or null if the row is complete."""
    cases = " ".join(
        f"WHEN `{name}` IS NULL THEN '{name}'" for name in schema.fieldNames()
    )
    return expr(f"CASE {cases} END")


def value_hex(value: Column | str = "msg_value") -> Column:
    return lower(F.hex(value))


def encode_records(
    records: DataFrame, keep: Sequence[str] = (), schema: StructType = FLOW_SCHEMA
) -> DataFrame:
    """Encode each row as an Avro datum in `msg_value`, passing through the `keep` columns.

    Fields are resolved by name. A null field raises an error.
    """
    varint_cols, binary_cols, parts = [], [], []
    for i, (name, avro_type) in enumerate(wire_layout(schema)):
        varint_col = f"_number{i}"
        binary_col = f"_text{i}"
        if avro_type == "long":
            varint_cols.append(encode_zigzag(name).alias(varint_col))
            parts.append(encode_varint(varint_col, usual_bytes=5))
        else:
            varint_cols.append(expr(f"2L * octet_length(`{name}`) AS {varint_col}"))
            binary_cols.append(expr(f"CAST(`{name}` AS BINARY) AS {binary_col}"))
            parts += [encode_varint(varint_col, usual_bytes=1), binary_col]

    prepared = records.select(
        *keep, *varint_cols, *binary_cols, first_null_field(schema).alias("_null_field")
    )
    null_field_error = raise_error(concat_ws(" ", lit(NULL_FIELD_ERROR), "_null_field"))
    value = when(col("_null_field").isNull(), concat(*parts)).otherwise(
        null_field_error
    )
    return prepared.select(*keep, value.alias("msg_value"))


def decode_messages(
    messages: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    schema: StructType = FLOW_SCHEMA,
) -> DataFrame:
    """Decode `fields` (all by default) from `msg_value`, passing through the `keep` columns.

    A null value yields null fields. Every field is validated, even if it isn't selected, and a corrupt
    value raises an error that identifies its location.
    """
    if messages.sparkSession.conf.get(AVRO_MODULE_SETTING, "false").lower() == "true":
        records = decode_with_avro_module(messages, keep, schema)
        return records if fields is None else records.select(*keep, *fields)
    return _decode(
        messages, keep, fields, schema, "msg_value", StructType(), strict=True
    )


def try_decode_messages(
    messages: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    schema: StructType = FLOW_SCHEMA,
    value: str = "msg_value",
    optional: StructType | None = None,
) -> DataFrame:
    """Like `decode_messages`, but a corrupt value yields null fields and an error reason in `damage`.

    `optional` lists trailing fields that only newer producers write. They are null unless all can be decoded.
    """
    return _decode(
        messages, keep, fields, schema, value, optional or StructType(), strict=False
    )


def _decode(
    messages: DataFrame,
    keep: Sequence[str],
    fields: Sequence[str] | None,
    schema: StructType,
    value: str,
    optional: StructType,
    strict: bool,
) -> DataFrame:
    layouts = wire_layout(schema), wire_layout(optional)
    location_cols = [
        name for name in MESSAGE_KEY if strict and name in messages.columns
    ]
    data_fields = schema if fields is None else [schema[name] for name in fields]
    error_fields = [] if strict else [StructField("damage", StringType())]
    output_schema = StructType(
        [
            *(messages.schema[name] for name in keep),
            *data_fields,
            *optional,
            *error_fields,
        ]
    ).toNullable()
    output_cols = output_schema.fieldNames()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = avro_batches.decode_datums(batch[value], *layouts) | {
                name: batch[name] for name in keep
            }
            if strict:
                avro_batches.raise_on_corruption(
                    columns["damage"], [batch[name] for name in location_cols]
                )
            yield pa.record_batch([columns[name] for name in output_cols], output_cols)

    return messages.select(*dict.fromkeys([*keep, *location_cols, value])).mapInArrow(
        decode_batches, output_schema
    )


def is_decode_error(error: Exception) -> bool:
    """Return whether `error` was caused by a corrupt value in `decode_messages`."""
    return any(
        marker in str(error)
        for marker in (
            f"{avro_batches.DamagedMessage.__name__}: ",
            "MALFORMED_AVRO_MESSAGE",
        )
    )


def decode_with_avro_module(
    messages: DataFrame, keep: Sequence[str] = (), schema: StructType = FLOW_SCHEMA
) -> DataFrame:
    """Like `decode_messages`, but runs in the JVM. Requires Spark's Avro module, which doesn't validate UTF-8."""
    record = from_avro("msg_value", avro_schema(schema), {"mode": "FAILFAST"})
    return messages.select(*keep, record.alias("_record")).select(*keep, "_record.*")


def encode_or_reject(records: DataFrame, reject_table: Table) -> DataFrame:
    """Encode the complete records, and append the others to `reject_table` with their `missing_field`."""
    validated = records.withColumn("missing_field", first_null_field())
    reject_table.append(validated.filter(col("missing_field").isNotNull()))
    return encode_records(validated.filter(col("missing_field").isNull()))


def avro_encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored flow's Avro payload as hex, or the name of the null field that prevents encoding."""
    reject_table = Workspace(spark, "avro_encode_records").table("rejects")
    encoded = encode_or_reject(load(spark, data_dir, "flow_records"), reject_table)
    payloads = encoded.select(
        value_hex().alias("value_hex"), length("msg_value").alias("value_size")
    )
    return payloads.unionByName(
        reject_table.read(spark).select("missing_field"), allowMissingColumns=True
    )
