SELECT
    q.msg_partition, q.msg_offset, q.ip_src, q.ip_dst, q.port_dst,
    count(a.msg_offset) AS replies,
    min(epoch_us(a.started_at) - epoch_us(q.started_at)) AS first_reply_us
FROM flow_topic q
LEFT JOIN flow_topic a
    ON a.ip_proto = q.ip_proto
    AND a.ip_src = q.ip_dst AND a.port_src = q.port_dst
    AND a.ip_dst = q.ip_src AND a.port_dst = q.port_src
    AND a.started_at BETWEEN q.started_at AND q.started_at + INTERVAL 30 SECOND
WHERE q.started_at IS NOT NULL AND q.port_dst < q.port_src
GROUP BY ALL
