SELECT file_path, if(written_at < '2025-03-07', 'orphan', 'recent') AS finding, table_name, size_bytes, written_at
FROM data_files ANTI JOIN used_files USING (file_path)
UNION ALL
SELECT file_path, 'missing', min(table_name), NULL, NULL
FROM used_files ANTI JOIN data_files USING (file_path)
WHERE is_current
GROUP BY file_path
