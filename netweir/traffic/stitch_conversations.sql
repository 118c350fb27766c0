SELECT
    ip_proto,
    if(is_forward, ip_src, ip_dst) AS ip_a,
    if(is_forward, port_src, port_dst) AS port_a,
    if(is_forward, ip_dst, ip_src) AS ip_b,
    if(is_forward, port_dst, port_src) AS port_b,
    count(*) FILTER (is_forward) AS forward_records,
    count(*) FILTER (NOT is_forward) AS backward_records,
    coalesce(sum(bytes) FILTER (is_forward), 0)::BIGINT AS forward_bytes,
    coalesce(sum(bytes) FILTER (NOT is_forward), 0)::BIGINT AS backward_bytes,
    min(started_at) AS first_start,
    max(ended_at) AS last_end
FROM (SELECT *, (ip_src, port_src) <= (ip_dst, port_dst) AS is_forward FROM typed_flows)
WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL AND port_src IS NOT NULL AND port_dst IS NOT NULL
    AND ip_proto IS NOT NULL
GROUP BY ALL
