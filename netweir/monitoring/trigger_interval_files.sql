WITH queued AS (
    SELECT *, epoch_us(msg_timestamp) // (interval_seconds::BIGINT * 1000000) AS arrival,
        row_number() OVER in_turn - 1 AS place
    FROM typed_topics, (VALUES (10), (60), (300), (900), (3600)) intervals(interval_seconds)
    WINDOW in_turn AS (PARTITION BY topic, interval_seconds ORDER BY msg_timestamp, msg_partition, msg_offset)
), served AS (
    SELECT *,
        (place + max(arrival * 5000000 - place) OVER (PARTITION BY topic, interval_seconds ORDER BY place))
            // 5000000 AS batch
    FROM queued
), dealt AS (
    SELECT *,
        (row_number() OVER (PARTITION BY topic, interval_seconds, batch, msg_partition ORDER BY place) - 1)
            // 250000 AS task
    FROM served
)
SELECT topic, interval_seconds,
    count(DISTINCT batch) AS batches,
    count(DISTINCT (batch, msg_partition, task)) AS unpartitioned_files,
    count(DISTINCT (batch, msg_partition, task, flow_day)) AS daily_files,
    count(DISTINCT (batch, msg_partition, task, flow_day, hour(ended_at))) AS hourly_files,
    count(*) AS messages
FROM dealt
GROUP BY ALL
