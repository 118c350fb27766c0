SELECT $record, NULL::VARCHAR AS interface_name, NULL::BIGINT AS vlan_id FROM flow_records
UNION ALL
SELECT $record, interface_name, vlan_id
FROM decoded_edge
JOIN (SELECT topic, msg_partition, msg_offset, interface_name, vlan_id FROM extended_edge)
    USING (topic, msg_partition, msg_offset)
WHERE NOT damaged
