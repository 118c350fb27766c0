SELECT
    msg_partition, msg_offset, ended_at,
    max(ended_at) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark,
    CASE
        WHEN ended_at IS NULL THEN 'undated'
        WHEN ended_at + INTERVAL 10 MINUTE < high_mark THEN 'late'
        ELSE 'on_time'
    END AS route
FROM flow_topic
