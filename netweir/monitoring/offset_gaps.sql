SELECT
    topic,
    msg_partition,
    lag(msg_offset) OVER rising + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_count,
    lag(msg_timestamp) OVER rising AS time_before,
    msg_timestamp AS time_after
FROM topic_messages
WINDOW rising AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
