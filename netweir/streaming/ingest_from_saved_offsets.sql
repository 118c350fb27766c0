SELECT msg_partition, msg_offset, $record
FROM flow_topic
LEFT JOIN (
    SELECT topic, msg_partition, arg_max(end_offset, batch_id) AS saved_offset
    FROM committed_ranges
    WHERE stream_name = 'lake'
    GROUP BY ALL
) USING (topic, msg_partition)
WHERE saved_offset IS NULL OR msg_offset >= saved_offset
