SELECT
    flow_day,
    (row_number() OVER (PARTITION BY flow_day ORDER BY total_bytes DESC, ip_src))::INTEGER AS talker_rank,
    ip_src, total_bytes, record_count, destinations,
    total_bytes / sum(total_bytes) OVER (PARTITION BY flow_day) AS byte_share
FROM (
    SELECT
        flow_day, ip_src,
        sum(bytes)::BIGINT AS total_bytes, count(*) AS record_count, count(DISTINCT ip_dst) AS destinations
    FROM typed_flows
    WHERE ip_src IS NOT NULL AND flow_day IS NOT NULL AND bytes > 0
    GROUP BY ALL
)
QUALIFY talker_rank <= 10
