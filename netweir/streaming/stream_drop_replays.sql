SELECT msg_partition, msg_offset, msg_timestamp, $record
FROM flow_topic
WHERE msg_value IS NOT NULL
WINDOW copies AS (PARTITION BY msg_value ORDER BY msg_timestamp, msg_partition, msg_offset)
QUALIFY coalesce(msg_timestamp > lag(msg_timestamp) OVER copies + INTERVAL 10 MINUTE, true)
