WITH model AS (
    SELECT
        ip_proto, service_port,
        avg(x) AS mean_x, avg(y) AS mean_y,
        var_pop(x) + 0.01 AS var_x, var_pop(y) + 0.01 AS var_y, covar_pop(x, y) AS cov
    FROM (
        SELECT ip_proto, least(port_src, port_dst) AS service_port, ln(packets) AS x, ln(bytes / packets) AS y
        FROM flow_records
        WHERE port_src IS NOT NULL AND port_dst IS NOT NULL AND packets > 0 AND bytes > 0
    )
    GROUP BY ALL
    HAVING count(*) >= 30
),
offsets AS (
    SELECT
        *,
        CASE WHEN packets > 0 AND bytes > 0 THEN ln(packets) - mean_x END AS dx,
        CASE WHEN packets > 0 AND bytes > 0 THEN ln(bytes / packets) - mean_y END AS dy
    FROM (SELECT *, least(port_src, port_dst) AS service_port FROM flow_topic)
    LEFT JOIN model USING (ip_proto, service_port)
)
SELECT
    msg_partition, msg_offset, ip_proto, service_port,
    1 + dx * dx / var_x + (dy - cov / var_x * dx) ** 2 / (var_y - cov * cov / var_x) AS score
FROM offsets
