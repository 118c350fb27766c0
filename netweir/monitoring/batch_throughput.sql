SELECT
    stream_name,
    batch_id,
    sum(covered)::BIGINT AS messages,
    sum(covered_bytes)::BIGINT AS value_bytes,
    max(covered) AS largest_range,
    CASE WHEN count(committed_at) = count(*)
        THEN (epoch_us(max(committed_at)) - epoch_us(min(planned_at))) / 1e6 END AS duration_seconds,
    CASE WHEN duration_seconds > 0 THEN messages / duration_seconds END AS records_per_second
FROM (
    SELECT r.*, count(msg_offset) AS covered, coalesce(sum(octet_length(msg_value)), 0) AS covered_bytes
    FROM stream_offsets r
    LEFT JOIN topic_messages m
        ON m.topic = r.topic AND m.msg_partition = r.msg_partition
        AND msg_offset >= start_offset AND msg_offset < end_offset
    GROUP BY ALL
)
GROUP BY stream_name, batch_id
