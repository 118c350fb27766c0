WITH best AS (
    SELECT number, block_id, zone
    FROM (SELECT DISTINCT unnest([src_number, dst_number]) AS number FROM flow_topic)
    JOIN valid_blocks ON number >= network AND number < network + address_count
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY prefix_length DESC, block_id) = 1
)
SELECT
    msg_partition, msg_offset, ip_src, ip_dst,
    src.block_id AS src_block_id, src.zone AS src_zone, dst.block_id AS dst_block_id, dst.zone AS dst_zone
FROM flow_topic
LEFT JOIN best src ON src.number = src_number
LEFT JOIN best dst ON dst.number = dst_number
