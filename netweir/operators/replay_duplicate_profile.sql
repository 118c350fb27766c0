SELECT
    flow_day,
    copies,
    count(*) AS record_count,
    sum(copies - 1)::BIGINT AS surplus_rows,
    sum(coalesce(bytes, 0) * (copies - 1))::BIGINT AS surplus_bytes
FROM (SELECT $record, flow_day, count(*) AS copies FROM typed_flows GROUP BY ALL)
GROUP BY flow_day, copies
