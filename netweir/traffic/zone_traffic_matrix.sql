WITH zones AS (
    SELECT number, first(coalesce(zone, 'unlabelled') ORDER BY prefix_length DESC, block_id) AS zone
    FROM (SELECT DISTINCT unnest([src_number, dst_number]) AS number FROM typed_flows)
    JOIN valid_blocks ON number >= network AND number < network + address_count
    GROUP BY number
)
SELECT
    flow_day,
    if(src_number IS NULL, 'invalid', coalesce(src.zone, 'unlisted')) AS src_zone,
    if(dst_number IS NULL, 'invalid', coalesce(dst.zone, 'unlisted')) AS dst_zone,
    count(*) AS record_count,
    coalesce(sum(packets), 0)::BIGINT AS total_packets,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM typed_flows
LEFT JOIN zones src ON src.number = src_number
LEFT JOIN zones dst ON dst.number = dst_number
GROUP BY ALL
