SELECT peer_ip_src, if(failed = '', 'ok', failed) AS problems, count(*) AS row_count
FROM (
    SELECT peer_ip_src, concat_ws(
        ',',
        CASE WHEN list_contains(json_extract_string(json_array($record), '$[*]').apply(lambda v: v IS NULL), true)
            THEN 'null_field' END,
        CASE WHEN peer_ip_src IS NOT NULL AND peer_number IS NULL
            OR ip_src IS NOT NULL AND src_number IS NULL
            OR ip_dst IS NOT NULL AND dst_number IS NULL THEN 'address' END,
        CASE WHEN timestamp_start IS NOT NULL AND started_at IS NULL
            OR timestamp_end IS NOT NULL AND ended_at IS NULL
            OR timestamp_arrival IS NOT NULL AND arrived_at IS NULL THEN 'time' END,
        CASE WHEN started_at > ended_at THEN 'time_order' END,
        CASE WHEN least(port_src, port_dst, tcp_flags) < 0
            OR greatest(port_src, port_dst) > 65535
            OR tcp_flags > 255
            OR least(packets, bytes) < 1 THEN 'range' END,
        CASE WHEN ip_proto NOT IN ('tcp', 'udp', 'icmp') THEN 'protocol' END
    ) AS failed
    FROM typed_flows
)
GROUP BY ALL
