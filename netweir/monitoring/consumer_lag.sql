SELECT
    stream_name, topic, msg_partition, saved_offset,
    count(*) FILTER (is_pending) AS pending_messages,
    coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
    min(msg_timestamp) FILTER (is_pending) AS oldest_pending
FROM (
    SELECT *, saved_offset IS NULL OR msg_offset >= saved_offset AS is_pending
    FROM (SELECT DISTINCT stream_name, topic FROM stream_offsets)
    JOIN topic_messages USING (topic)
    LEFT JOIN (
        SELECT stream_name, topic, msg_partition, arg_max(end_offset, batch_id) AS saved_offset
        FROM committed_ranges
        GROUP BY ALL
    ) USING (stream_name, topic, msg_partition)
)
GROUP BY ALL
