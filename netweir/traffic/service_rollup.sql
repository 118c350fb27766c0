SELECT
    (3 - grouping(flow_day) - grouping(ip_proto) - grouping(service_port))::INTEGER AS detail_level,
    flow_day, ip_proto, service_port,
    count(*) AS record_count,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    count(DISTINCT ip_src) AS sources
FROM (
    SELECT *, CASE WHEN port_src <= port_dst THEN port_src WHEN port_dst < port_src THEN port_dst END AS service_port
    FROM typed_flows
)
GROUP BY ROLLUP (flow_day, ip_proto, service_port)
HAVING count(*) > 0
