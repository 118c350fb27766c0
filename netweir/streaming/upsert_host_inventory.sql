WITH records AS (
    SELECT ip_src, peer_ip_src, bytes, ended_at, true AS landed FROM typed_flows
    UNION ALL
    SELECT ip_src, peer_ip_src, bytes, ended_at, false FROM flow_topic
)
SELECT
    ip_src,
    count(*) AS record_count,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    min(ended_at) AS first_seen,
    max(ended_at) AS last_seen,
    max(peer_ip_src) FILTER (ended_at = latest) AS last_exporter,
    CASE WHEN bool_and(landed) THEN 'kept' WHEN bool_or(landed) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM (SELECT *, max(ended_at) OVER (PARTITION BY ip_src) AS latest FROM records)
WHERE ip_src IS NOT NULL
GROUP BY ip_src
