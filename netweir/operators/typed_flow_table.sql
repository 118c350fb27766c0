SELECT
    peer_ip_src, ip_src, ip_dst, port_src, port_dst, ip_proto, packets, bytes,
    src_number, dst_number, started_at, ended_at, arrived_at,
    epoch_us(ended_at) - epoch_us(started_at) AS duration_us,
    CASE WHEN ip_proto = 'tcp' AND tcp_flags BETWEEN 0 AND 255 THEN coalesce(array_to_string([
        ['FIN', 'SYN', 'RST', 'PSH', 'ACK', 'URG', 'ECE', 'CWR'][place + 1]
        FOR place IN range(8) IF (tcp_flags >> place) & 1 = 1
    ], ','), '') END AS flag_names
FROM typed_flows
