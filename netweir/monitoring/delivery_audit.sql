SELECT
    stream_name, topic, msg_partition,
    count(msg_offset) FILTER (outcome = 'once') AS read_once,
    count(msg_offset) FILTER (outcome = 'again') AS read_again,
    count(msg_offset) FILTER (outcome = 'before') AS before_start,
    count(msg_offset) FILTER (outcome = 'pending') AS pending,
    count(msg_offset) FILTER (outcome = 'skipped') AS skipped,
    read_again = 0 AND skipped = 0 AS exactly_once
FROM (
    SELECT
        stream_name, topic, msg_partition, msg_offset,
        count(*) FILTER (msg_offset >= start_offset AND msg_offset < end_offset) AS times_read,
        CASE
            WHEN times_read = 1 THEN 'once'
            WHEN times_read > 1 THEN 'again'
            WHEN msg_offset < min(start_offset) THEN 'before'
            WHEN msg_offset >= max(end_offset) THEN 'pending'
            ELSE 'skipped'
        END AS outcome
    FROM committed_ranges
    LEFT JOIN topic_messages USING (topic, msg_partition)
    GROUP BY stream_name, topic, msg_partition, msg_offset
)
GROUP BY stream_name, topic, msg_partition
