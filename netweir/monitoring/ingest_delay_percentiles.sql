SELECT
    peer_ip_src,
    len(delays) AS record_count,
    delays[(50 * record_count + 99) // 100] AS p50_us,
    delays[(95 * record_count + 99) // 100] AS p95_us,
    delays[(99 * record_count + 99) // 100] AS p99_us,
    delays[record_count] AS max_us,
    len([delay FOR delay IN delays IF delay < 0]) AS negative_count
FROM (
    SELECT peer_ip_src, list_sort(list(epoch_us(msg_timestamp) - epoch_us(ended_at))) AS delays
    FROM flow_topic
    WHERE ended_at IS NOT NULL
    GROUP BY peer_ip_src
)
