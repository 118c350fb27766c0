SELECT
    ip_proto,
    count(*) AS record_count,
    coalesce(sum(packets), 0)::BIGINT AS total_packets,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    coalesce(sum(flows), 0)::BIGINT AS total_flows
FROM flow_records
GROUP BY ip_proto
