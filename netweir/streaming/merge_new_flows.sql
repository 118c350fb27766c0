SELECT $record, false AS inserted FROM flow_records
UNION ALL
SELECT *, true FROM (SELECT $record FROM flow_topic EXCEPT SELECT $record FROM flow_records)
