SELECT $record FROM flow_records
