SELECT $record FROM flow_records
UNION ALL
SELECT $record FROM flow_topic
