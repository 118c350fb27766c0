SELECT
    topic,
    date_trunc('minute', msg_timestamp) AS minute_start,
    count(*) AS messages,
    sum(size)::BIGINT AS value_bytes,
    max(size) AS largest_value,
    max(messages_in_second) AS peak_messages,
    max(bytes_in_second)::BIGINT AS peak_bytes
FROM (
    SELECT
        topic, msg_timestamp,
        coalesce(octet_length(msg_value), 0) AS size,
        count(*) OVER same_second AS messages_in_second,
        sum(size) OVER same_second AS bytes_in_second
    FROM topic_messages
    WINDOW same_second AS (PARTITION BY topic, date_trunc('second', msg_timestamp))
)
GROUP BY ALL
