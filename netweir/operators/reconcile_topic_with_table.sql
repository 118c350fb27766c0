WITH sent AS (SELECT $record, ended_at FROM flow_topic),
landed AS (SELECT $record, ended_at FROM typed_flows),
sides AS (
    SELECT ended_at, 'topic' AS side FROM sent
    UNION ALL SELECT ended_at, 'table' FROM landed
    UNION ALL SELECT ended_at, 'both' FROM (FROM sent INTERSECT ALL FROM landed)
)
SELECT
    date_trunc('hour', ended_at) AS end_hour,
    count(*) FILTER (side = 'topic') AS topic_rows,
    count(*) FILTER (side = 'table') AS table_rows,
    count(*) FILTER (side = 'both') AS matched_rows,
    topic_rows - matched_rows AS topic_only,
    table_rows - matched_rows AS table_only
FROM sides
GROUP BY end_hour
