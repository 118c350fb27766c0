SELECT
    ip_src,
    date_trunc('hour', started_at) AS start_hour,
    count(*) AS probes,
    count(DISTINCT ip_dst) AS target_hosts,
    count(DISTINCT port_dst) AS target_ports,
    CASE WHEN least(target_hosts, target_ports) >= 15 THEN 'both' WHEN target_hosts >= 15 THEN 'hosts' ELSE 'ports' END
        AS scan_kind
FROM typed_flows
WHERE ip_proto = 'tcp' AND tcp_flags BETWEEN 0 AND 255 AND tcp_flags & 18 = 2
    AND ip_src IS NOT NULL AND ip_dst IS NOT NULL AND port_dst IS NOT NULL AND started_at IS NOT NULL
GROUP BY ip_src, start_hour
HAVING greatest(target_hosts, target_ports) >= 15
