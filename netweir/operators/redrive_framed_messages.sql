SELECT topic, msg_partition, msg_offset, schema_id IS NOT NULL AS recovered, schema_id, $record
FROM (SELECT topic, msg_partition, msg_offset FROM decoded_edge WHERE damaged)
LEFT JOIN (FROM decoded_frames WHERE NOT damaged) USING (topic, msg_partition, msg_offset)
