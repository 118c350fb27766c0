SELECT used.table_name, file_path, flow_day, added_by,
    (row_number() OVER (PARTITION BY used.table_name ORDER BY flow_day NULLS FIRST, file_path) - 1) // 100
        AS manifest_no
FROM used_files used LEFT JOIN data_files USING (file_path)
WHERE is_current
