"""DuckDB views shared by the reference queries. A view may depend on those listed before it."""

from __future__ import annotations

from netweir.schema import FLOW_SCHEMA, wire_layout

_LAYOUT = wire_layout(FLOW_SCHEMA)


def _parse_timestamp_sql(expr: str) -> str:
    """Build SQL to parse a timestamp. Valid values are in 1970 or later and round-trip to the same string."""
    parsed = f"try_cast({expr} AS TIMESTAMP)"
    formatted = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S'), strftime({parsed}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"CASE WHEN year({parsed}) BETWEEN 1970 AND 9999 AND {expr} IN ({formatted}) THEN {parsed} END"


def _parse_address_sql(expr: str) -> str:
    """Build SQL to parse an IPv4 address. Valid values have four octets and round-trip to the same string."""
    a, b, c, d = (
        f"try_cast(split_part({expr}, '.', {index}) AS UTINYINT)::BIGINT"
        for index in (1, 2, 3, 4)
    )
    formatted = f"{a} || '.' || {b} || '.' || {c} || '.' || {d}"
    return f"CASE WHEN {expr} = {formatted} THEN (({a} * 256 + {b}) * 256 + {c}) * 256 + {d} END"


def _typed_flows_sql(source_table: str) -> str:
    return f"""
        SELECT *,
            {_parse_timestamp_sql("timestamp_start")} AS started_at,
            {_parse_timestamp_sql("timestamp_end")} AS ended_at,
            {_parse_timestamp_sql("timestamp_arrival")} AS arrived_at,
            ended_at::DATE AS flow_day,
            {_parse_address_sql("peer_ip_src")} AS peer_number,
            {_parse_address_sql("ip_src")} AS src_number,
            {_parse_address_sql("ip_dst")} AS dst_number
        FROM {source_table}"""


def _decode_messages_sql(
    source_table: str, layout: list[tuple[str, str]] = _LAYOUT
) -> str:
    """Build SQL to decode each payload's hex digits field by field. Corrupt payloads never yield the last field."""
    string_indexes = ", ".join(
        str(index) for index, (_, dtype) in enumerate(layout) if dtype == "string"
    )
    fields = ", ".join(
        f"fields[{index}]::{'VARCHAR' if dtype == 'string' else 'BIGINT'} AS {name}"
        for index, (name, dtype) in enumerate(layout, 1)
    )
    return f"""
        WITH RECURSIVE reading(topic, msg_partition, msg_offset, rest, fields) AS (
            SELECT topic, msg_partition, msg_offset, hex(msg_value), []::VARCHAR[] FROM {source_table}
            UNION ALL
            SELECT topic, msg_partition, msg_offset, substr(rest, length(varint) + digits + 1),
                list_append(fields, field)
            FROM (
                SELECT *,
                    if(zigzag % 2 = 0, zigzag // 2, -((zigzag + 1) // 2)) AS number,
                    len(fields) IN ({string_indexes}) AS is_text,
                    CASE
                        WHEN NOT is_text THEN 0
                        WHEN 2 * number BETWEEN 0 AND length(rest) - length(varint) THEN (2 * number)::BIGINT
                    END AS digits,
                    if(is_text, try(decode(unhex(substr(rest, length(varint) + 1, digits)))), number::VARCHAR) AS field
                FROM (
                    SELECT *, list_sum([
                        (('0x' || substr(varint, 2 * i + 1, 2))::INTEGER & 127)::HUGEINT << (7 * i)
                        FOR i IN range(length(varint) // 2)
                    ]) AS zigzag
                    FROM (SELECT *, regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].') AS varint FROM reading)
                    WHERE len(fields) < {len(layout)}
                )
            )
            WHERE zigzag < 1::HUGEINT << 64 AND field IS NOT NULL
        )
        SELECT m.*, m.msg_value IS NOT NULL AND fields IS NULL AS damaged, {fields}
        FROM {source_table} m
        LEFT JOIN (FROM reading WHERE len(fields) = {len(layout)}) USING (topic, msg_partition, msg_offset)"""


def _encode_varint_sql(expr: str) -> str:
    zigzag = f"if({expr} < 0, -2 * {expr}::HUGEINT - 1, 2 * {expr}::HUGEINT)"
    return f"""array_to_string([
        printf('%02x', (rest % 128 + if(rest > 127, 128, 0))::INTEGER)
        FOR rest IN [{zigzag} >> shift FOR shift IN range(0, 64, 7) IF shift = 0 OR {zigzag} >> shift > 0]
    ], '')"""


_FIELD_HEX_SQL = {
    name: (
        f"{_encode_varint_sql(f'strlen({name})')} || lower(hex(encode({name})))"
        if dtype == "string"
        else _encode_varint_sql(name)
    )
    for name, dtype in _LAYOUT
}
_DATUM_HEX_SQL = " || ".join(_FIELD_HEX_SQL.values())
_FIRST_NULL_FIELD_SQL = (
    "CASE "
    + " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name, _ in _LAYOUT)
    + " END"
)

VIEWS = {
    "typed_flows": _typed_flows_sql("flow_records"),
    "encoded_flows": f"""
        SELECT {_FIRST_NULL_FIELD_SQL} AS missing_field, CASE WHEN missing_field IS NULL THEN {_DATUM_HEX_SQL} END AS value_hex
        FROM flow_records""",
    "decoded_topics": _decode_messages_sql("topic_messages"),
    "typed_topics": _typed_flows_sql("decoded_topics"),
    "flow_topic": "FROM typed_topics WHERE topic = 'flows'",
    "encoded_fields": f"""
        SELECT topic, unnest({list(_FIELD_HEX_SQL)}) AS field, unnest([{", ".join(_FIELD_HEX_SQL.values())}]) AS field_hex
        FROM decoded_topics
        WHERE msg_value IS NOT NULL""",
    "decoded_edge": _decode_messages_sql("edge_messages"),
    "extended_edge": _decode_messages_sql(
        "edge_messages", [*_LAYOUT, ("interface_name", "string"), ("vlan_id", "long")]
    ),
    "framed_edge": """
        SELECT topic, msg_partition, msg_offset, unhex(substr(hex(msg_value), 11)) AS msg_value,
            try_cast('0x' || substr(hex(msg_value), 3, 8) AS BIGINT) AS schema_id
        FROM edge_messages
        WHERE hex(msg_value) LIKE '00%'""",
    "decoded_frames": _decode_messages_sql("framed_edge"),
    "valid_blocks": f"""
        SELECT *,
            {_parse_address_sql("split_part(cidr, '/', 1)")} AS network,
            1::BIGINT << (32 - prefix_length) AS address_count,
            if(prefix_length < 31, network + 1, network) AS first_host,
            if(prefix_length < 31, address_count - 2, address_count) AS host_count
        FROM address_blocks
        JOIN range(33) lengths(prefix_length) ON cidr = split_part(cidr, '/', 1) || '/' || prefix_length
        WHERE network % address_count = 0""",
    "committed_ranges": "FROM stream_offsets WHERE committed_at IS NOT NULL",
    "host_verdicts": """
        FROM host_labels
        WHERE malicious IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY host ORDER BY labelled_at DESC, label_id DESC) = 1""",
    "ordered_snapshots": """
        SELECT *,
            row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS place,
            place = count(*) OVER (PARTITION BY table_name) AS is_current
        FROM table_snapshots""",
    "used_files": """
        SELECT user_.*, file_path, author.snapshot_id AS added_by
        FROM snapshot_files entry
        JOIN ordered_snapshots author USING (snapshot_id)
        JOIN ordered_snapshots user_ ON user_.table_name = author.table_name AND user_.place >= author.place
        QUALIFY row_number() OVER (PARTITION BY user_.snapshot_id, file_path ORDER BY author.place DESC) = 1
            AND entry.added""",
}
