SELECT
    block_id, cidr, host_count,
    count(DISTINCT ip_src) AS active_hosts,
    count(ip_src) AS record_count,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    active_hosts / host_count AS active_share
FROM valid_blocks
LEFT JOIN typed_flows ON src_number >= first_host AND src_number < first_host + host_count
GROUP BY block_id, cidr, host_count
