SELECT
    table_name,
    flow_day,
    count(*) AS file_count,
    count(*) FILTER (size_bytes < 100663296) AS small_files,
    sum(size_bytes)::BIGINT AS total_bytes,
    coalesce(sum(record_count), 0)::BIGINT AS known_records,
    list(size_bytes ORDER BY size_bytes)[(file_count + 1) // 2] AS median_bytes,
    greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS target_files,
    greatest(file_count - target_files, 0) AS surplus_files
FROM data_files
GROUP BY table_name, flow_day
