WITH marked AS (
    SELECT
        ip_src, ended_at, bytes,
        ended_at > lag(ended_at) OVER (PARTITION BY ip_src ORDER BY ended_at) + INTERVAL 5 MINUTE AS after_pause
    FROM flow_topic
    WHERE ended_at IS NOT NULL
)
SELECT
    ip_src,
    min(ended_at) AS session_start,
    max(ended_at) AS session_end,
    count(*) AS record_count,
    sum(bytes)::BIGINT AS total_bytes
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ip_src ORDER BY ended_at) AS session_no FROM marked)
GROUP BY ip_src, session_no
