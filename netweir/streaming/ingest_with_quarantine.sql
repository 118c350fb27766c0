SELECT
    topic, msg_partition, msg_offset,
    CASE WHEN damaged THEN 'quarantined' WHEN msg_value IS NULL THEN 'null_value' ELSE 'loaded' END AS status,
    $record,
    CASE WHEN damaged THEN lower(hex(msg_value)) END AS value_hex
FROM decoded_edge
