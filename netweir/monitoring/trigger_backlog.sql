WITH RECURSIVE minutes AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY topic ORDER BY minute_start) AS place,
        date_diff('minute', min(minute_start) OVER whole, max(minute_start) OVER whole) + 1 AS span,
        least(ceil(sum(arrivals) OVER whole / span), 5000000)::BIGINT AS batch_limit
    FROM (
        SELECT topic, date_trunc('minute', msg_timestamp) AS minute_start, count(*) AS arrivals
        FROM topic_messages
        GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY topic)
),
queue AS (
    SELECT *, greatest(arrivals - batch_limit, 0) AS backlog FROM minutes WHERE place = 1
    UNION ALL
    SELECT m.*, greatest(
        greatest(q.backlog - m.batch_limit * (date_diff('minute', q.minute_start, m.minute_start) - 1), 0)
            + m.arrivals - m.batch_limit,
        0
    )
    FROM queue q
    JOIN minutes m ON m.topic = q.topic AND m.place = q.place + 1
)
SELECT topic, minute_start, arrivals, batch_limit, backlog FROM queue
