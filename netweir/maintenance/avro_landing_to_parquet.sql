SELECT $record, flow_day, if(flow_day < DATE '2025-03-10', 'parquet', 'avro') AS file_format FROM flow_topic
