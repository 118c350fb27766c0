"""Tests for Avro payload encoding and decoding. The malformed payloads are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from netweir.functions.avro_batches import decode_datums
from netweir.operators.payload import (
    AVRO_MODULE_SETTING,
    NULL_FIELD_ERROR,
    decode_messages,
    encode_or_reject,
    encode_records,
    is_decode_error,
    try_decode_messages,
)
from netweir.schema import FLOW_FIELDS, FLOW_SCHEMA, avro_schema, wire_layout
from netweir.session import scoped_settings
from tests.builders import (
    NULL_RECORD,
    encode_avro_long,
    encode_datum,
    make_flow,
    make_dataframe,
    make_message,
    values,
)
from tests.compare import as_rows

WIRE_LAYOUT = wire_layout(FLOW_SCHEMA)
EDGE_CASE_LONGS = sorted(
    {
        sign * 2**bits + delta
        for bits in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    }
)
EDGE_CASE_RECORDS = [
    *(
        make_flow(bytes=number, port_src=-number)
        for number in [*EDGE_CASE_LONGS, 2**63 - 1]
    ),
    *(
        make_flow(writer_id=text, event_type=text)
        for text in ["", "é", "\0", "x" * 63, "x" * 64, "🛰" * 2048]
    ),
    make_flow(export_proto_seqno=-(2**63)),
]

records = st.fixed_dictionaries(
    {
        name: (
            st.text(max_size=70)
            if avro_type == "string"
            else st.integers(-(2**63), 2**63 - 1)
        )
        for name, avro_type in WIRE_LAYOUT
    }
)


def read(batch: list[bytes | None]) -> list[dict]:
    return pa.table(
        decode_datums(pa.array(batch, pa.binary()), WIRE_LAYOUT)
    ).to_pylist()


def read_plainly(value: bytes) -> dict | None:
    """Decode one payload byte by byte as a reference implementation. Return None if it is malformed."""
    record = {}
    for name, avro_type in WIRE_LAYOUT:
        varint_size = next(
            (i + 1 for i, byte in enumerate(value[:10]) if byte < 128), None
        )
        zigzag = sum(
            (byte & 127) << 7 * i for i, byte in enumerate(value[:varint_size])
        )
        if varint_size is None or zigzag >> 64:
            return None
        number, value = -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2, value[
            varint_size:
        ]
        record[name] = number
        if avro_type == "string":
            if not 0 <= number <= len(value):
                return None
            try:
                record[name], value = value[:number].decode(), value[number:]
            except UnicodeDecodeError:
                return None
    return record


def test_encoding_matches_known_bytes(spark):
    schema = StructType().add("number", "long").add("text", "string")
    df = spark.createDataFrame(
        [(0, ""), (-1, "tcp"), (8080, "é"), (3616409109, ""), (-(2**63), "")], schema
    )
    encoded = [value.hex() for (value,) in as_rows(encode_records(df, schema=schema))]
    assert encoded == [
        "0000",
        "0106746370",
        "a07e04c3a9",
        "aa98f0f81a00",
        "ffffffffffffffffff0100",
    ]


def test_edge_case_longs_and_strings_round_trip(spark):
    encoded_df = encode_records(
        make_dataframe(spark, "flow_records", EDGE_CASE_RECORDS).select(
            *reversed(FLOW_FIELDS)
        )
    )
    assert as_rows(encoded_df) == [
        (encode_datum(record),) for record in EDGE_CASE_RECORDS
    ]
    assert as_rows(decode_messages(encoded_df)) == list(map(values, EDGE_CASE_RECORDS))


def test_avro_library_decodes_encoded_records(spark):
    record = make_flow(export_proto_seqno=-(2**63), writer_id="é" * 70)
    [(value,)] = as_rows(
        encode_records(make_dataframe(spark, "flow_records", [record]))
    )
    avro = spark._jvm.org.apache.avro
    reader = avro.generic.GenericDatumReader(avro.Schema.Parser().parse(avro_schema()))
    decoded = reader.read(None, avro.io.DecoderFactory.get().binaryDecoder(value, None))
    assert [str(decoded.get(name)) for name in FLOW_FIELDS] == list(
        map(str, values(record))
    )


def test_encoding_raises_on_null_field(spark):
    with pytest.raises(Exception, match=f"{NULL_FIELD_ERROR} ip_dst"):
        encode_records(
            make_dataframe(
                spark, "flow_records", [make_flow(), make_flow(ip_dst=None, bytes=None)]
            )
        ).collect()


def test_incomplete_records_are_written_intact_to_rejects_table(spark, workspace):
    rejects = workspace.table("rejects")
    incomplete = make_flow(packets=None)
    encoded_df = encode_or_reject(
        make_dataframe(spark, "flow_records", [make_flow(), incomplete]), rejects
    )
    assert as_rows(encoded_df) == [(encode_datum(make_flow()),)]
    assert as_rows(rejects.read(spark)) == [(*values(incomplete), "packets")]


def test_wire_layout_rejects_types_other_than_string_and_long():
    with pytest.raises(ValueError, match="share"):
        wire_layout(StructType().add("share", "double"))


def test_decode_errors_are_classified_and_isolated_per_row(spark):
    valid_payload = encode_datum(make_flow())
    cases = [
        (valid_payload, None),
        (b"", "empty"),
        (valid_payload[:6], "truncated"),
        (valid_payload + b"later bytes", None),
        (valid_payload[:-1], "bad_length"),
        (encode_avro_long(-1) + valid_payload, "bad_length"),
        (b"\xff" * 9 + b"\x02" + valid_payload, "long_overflow"),
        (None, None),
        (encode_datum(make_flow(ip_proto=b"\xc0\x80")), "bad_utf8"),
        (valid_payload, None),
    ]
    messages = make_dataframe(
        spark,
        "topic_messages",
        [make_message(value, offset) for offset, (value, _) in enumerate(cases)],
    )
    expected = [
        (*values(NULL_RECORD if error or value is None else make_flow()), error)
        for value, error in cases
    ]
    assert as_rows(try_decode_messages(messages.coalesce(1))) == expected


@pytest.mark.parametrize("fields", [None, ["ip_src"]])
def test_strict_decoding_reports_malformed_message_position_even_if_no_field_is_used(
    spark, fields
):
    messages = make_dataframe(
        spark,
        "topic_messages",
        [
            make_message(make_flow(), 6, 2),
            make_message(make_flow(writer_id=b"\xff"), 7, 2),
        ],
    )
    with pytest.raises(Exception, match="flows/2/7 bad_utf8") as exc_info:
        decode_messages(messages, fields=fields).count()
    assert is_decode_error(exc_info.value)


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.none() | records, max_size=5))
def test_decodes_arbitrary_record_batches(batch):
    decoded = read([record and encode_datum(record) for record in batch])
    assert decoded == [(record or NULL_RECORD) | {"damage": None} for record in batch]


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 130), st.integers(0, 130), st.binary(max_size=12)),
        max_size=8,
    )
)
def test_batch_decoder_matches_reference_on_fuzzed_payloads(mutations):
    valid_payload = encode_datum(make_flow(writer_id="é"))
    batch = [
        valid_payload[:start] + noise + valid_payload[start + length :]
        for start, length, noise in mutations
    ]
    decoded = [None if row.pop("damage") else row for row in read(batch)]
    assert decoded == list(map(read_plainly, batch))


def test_decodes_sliced_arrow_array():
    batch = pa.array([encode_datum(make_flow(bytes=size)) for size in range(5)]).slice(
        2, 2
    )
    assert decode_datums(batch, WIRE_LAYOUT)["bytes"].to_pylist() == [2, 3]


def test_strict_decoding_uses_from_avro_when_avro_module_is_enabled(spark, monkeypatch):
    monkeypatch.setattr(
        "netweir.operators.payload.from_avro",
        lambda *args: struct(lit(7).alias("bytes")),
    )
    messages = make_dataframe(spark, "topic_messages", [make_message(make_flow(), 3)])
    with scoped_settings(spark, {AVRO_MODULE_SETTING: True}):
        assert as_rows(decode_messages(messages, ["msg_offset"], ["bytes"])) == [(3, 7)]
