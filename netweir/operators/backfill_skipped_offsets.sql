SELECT stream_name, topic, msg_partition, msg_offset, $record
FROM decoded_topics
JOIN (
    SELECT stream_name, topic, msg_partition, msg_offset
    FROM topic_messages
    JOIN committed_ranges USING (topic, msg_partition)
    GROUP BY ALL
    HAVING msg_offset >= min(start_offset)
        AND msg_offset < max(end_offset)
        AND NOT bool_or(msg_offset >= start_offset AND msg_offset < end_offset)
) USING (topic, msg_partition, msg_offset)
