SELECT
    draft_id,
    coalesce(event_type, 'purge') AS event_type,
    coalesce(peer_ip_src, '192.168.0.1') AS peer_ip_src,
    coalesce(ip_src, '127.0.0.1') AS ip_src,
    coalesce(ip_dst, '10.124.7.1') AS ip_dst,
    coalesce(port_src, 80) AS port_src,
    coalesce(port_dst, 8080) AS port_dst,
    coalesce(tcp_flags, 1) AS tcp_flags,
    coalesce(ip_proto, 'udp') AS ip_proto,
    replace(strftime(observed_at - INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS timestamp_start,
    replace(strftime(observed_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS timestamp_end,
    replace(strftime(observed_at + INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS timestamp_arrival,
    coalesce(export_proto_seqno, 3616409109) AS export_proto_seqno,
    10::BIGINT AS export_proto_version,
    coalesce(packets, 1) AS packets,
    1::BIGINT AS flows,
    coalesce(bytes, 80) AS bytes,
    'writer-000001' AS writer_id
FROM flow_drafts
