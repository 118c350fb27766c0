SELECT $record, flow_day, hour(ended_at)::INTEGER AS flow_hour FROM flow_topic
