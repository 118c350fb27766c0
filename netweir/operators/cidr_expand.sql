SELECT
    block_id,
    zone,
    concat_ws('.', number >> 24, (number >> 16) & 255, (number >> 8) & 255, number & 255) AS host,
    row_number() OVER (ORDER BY block_id, number) - 1 AS pool_index
FROM (SELECT block_id, zone, unnest(range(first_host, first_host + host_count)) AS number FROM valid_blocks)
