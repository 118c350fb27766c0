SELECT $record, flow_day FROM typed_flows WHERE flow_day IS NULL OR flow_day >= DATE '2025-03-05'
