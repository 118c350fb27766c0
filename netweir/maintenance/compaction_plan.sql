SELECT
    file_path, table_name, flow_day, file_format, group_no,
    count(*) OVER same_group AS group_files,
    (sum(size_bytes) OVER same_group)::BIGINT AS group_bytes,
    group_files >= 2 AS needs_rewrite
FROM (
    SELECT *, ((sum(size_bytes) OVER oldest_first - size_bytes) // 134217728)::BIGINT AS group_no
    FROM data_files
    WHERE size_bytes >= 0 AND size_bytes < 100663296
    WINDOW oldest_first AS (PARTITION BY table_name, flow_day, file_format ORDER BY written_at, file_path)
)
WINDOW same_group AS (PARTITION BY table_name, flow_day, file_format, group_no)
