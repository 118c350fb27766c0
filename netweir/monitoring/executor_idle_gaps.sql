SELECT stream_name,
    count(*) AS batches,
    sum(greatest(ended - began, 0)) / 1e6 AS busy_seconds,
    sum(pause) / 1e6 AS idle_seconds,
    max(pause) / 1e6 AS longest_pause_seconds,
    count(*) FILTER (pause > 60e6) AS executor_releases
FROM (
    SELECT *, greatest(began - max(ended) OVER earlier, 0) AS pause
    FROM (
        SELECT stream_name, batch_id, epoch_us(min(planned_at)) AS began, epoch_us(max(committed_at)) AS ended
        FROM committed_ranges
        GROUP BY ALL
    )
    WINDOW earlier AS (PARTITION BY stream_name ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY ALL
