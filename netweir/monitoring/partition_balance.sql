SELECT
    *,
    messages / sum(messages) OVER (PARTITION BY topic) AS message_share,
    messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio,
    messages = max(messages) OVER (PARTITION BY topic) AS busiest
FROM (
    SELECT
        topic,
        msg_partition,
        count(*) AS messages,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset
    FROM topic_messages
    GROUP BY ALL
)
