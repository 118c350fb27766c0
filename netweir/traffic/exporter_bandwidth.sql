WITH parts AS (
    SELECT
        peer_ip_src, bytes, started_at, ended_at,
        unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, started_at), ended_at, INTERVAL 5 MINUTE)) AS slot_start
    FROM typed_flows
    WHERE peer_ip_src IS NOT NULL AND bytes > 0 AND ended_at BETWEEN started_at AND started_at + INTERVAL 24 HOUR
)
SELECT
    peer_ip_src,
    slot_start,
    count(*) AS active_flows,
    sum(if(duration = 0, bytes, bytes::DOUBLE * overlap / duration)) AS slot_bytes,
    slot_bytes * 8 / 300 AS bits_per_second
FROM (
    SELECT
        *,
        epoch_us(ended_at) - epoch_us(started_at) AS duration,
        epoch_us(least(ended_at, slot_start + INTERVAL 5 MINUTE)) - epoch_us(greatest(started_at, slot_start)) AS overlap
    FROM parts
)
WHERE duration = 0 OR overlap > 0
GROUP BY peer_ip_src, slot_start
