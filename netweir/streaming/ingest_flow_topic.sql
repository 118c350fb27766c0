SELECT $record FROM flow_topic
