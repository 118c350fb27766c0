SELECT
    date_trunc('minute', ended_at) AS minute_start,
    ip_proto,
    count(*) AS record_count,
    sum(packets)::BIGINT AS total_packets,
    sum(bytes)::BIGINT AS total_bytes
FROM flow_topic
WHERE ended_at IS NOT NULL
GROUP BY ALL
