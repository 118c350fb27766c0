WITH RECURSIVE logins AS (
    SELECT DISTINCT ip_src, ip_dst, started_at
    FROM typed_flows
    WHERE ip_proto = 'tcp' AND port_dst IN (22, 23) AND ip_dst IS NOT NULL
),
chains(host, arrival, hops) USING KEY (host, arrival) AS (
    SELECT host, TIMESTAMP '-infinity', 0 FROM host_verdicts WHERE malicious
    UNION ALL
    SELECT DISTINCT ip_dst, started_at, hops + 1
    FROM chains
    JOIN logins ON ip_src = host AND started_at >= arrival
    WHERE NOT EXISTS (FROM recurring.chains known WHERE known.host = ip_dst AND known.arrival = started_at)
)
SELECT host, min(hops) AS hops, CASE WHEN min(hops) > 0 THEN min(arrival) END AS reached_at
FROM chains
GROUP BY host
