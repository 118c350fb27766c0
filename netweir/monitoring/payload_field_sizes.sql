SELECT topic, field, count(*) AS messages, sum(size)::BIGINT AS wire_bytes, max(size) AS largest_bytes,
    wire_bytes / sum(sum(size)) OVER (PARTITION BY topic) AS byte_share
FROM (SELECT topic, field, length(field_hex) // 2 AS size FROM encoded_fields)
GROUP BY topic, field
