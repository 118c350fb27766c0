SELECT
    ip_dst,
    date_trunc('minute', ended_at) - to_minutes(back) AS window_start,
    count(DISTINCT ip_src) AS sources,
    count(*) AS record_count,
    sum(packets)::BIGINT AS total_packets
FROM (SELECT *, unnest(range(5)) AS back FROM flow_topic WHERE ended_at IS NOT NULL)
GROUP BY ALL
HAVING sources >= 20
