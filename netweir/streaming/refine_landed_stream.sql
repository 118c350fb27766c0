SELECT date_trunc('hour', ended_at)::TIMESTAMP AS end_hour, peer_ip_src,
    sum(copies)::BIGINT AS raw_rows,
    sum(if(sound, 0, copies))::BIGINT AS rejected_rows,
    sum(if(sound, copies - 1, 0))::BIGINT AS duplicate_rows,
    count(*) FILTER (sound) AS clean_rows,
    sum(if(sound, bytes, 0))::BIGINT AS clean_bytes
FROM (
    SELECT $record, ended_at, count(*) AS copies,
        peer_number + src_number + dst_number IS NOT NULL AND arrived_at IS NOT NULL AND started_at <= ended_at
            AND least(port_src, port_dst, tcp_flags) >= 0 AND greatest(port_src, port_dst) <= 65535
            AND tcp_flags <= 255 AND least(packets, bytes) >= 1 AND ip_proto IN ('tcp', 'udp', 'icmp') AS sound
    FROM flow_topic
    GROUP BY ALL
)
GROUP BY ALL
