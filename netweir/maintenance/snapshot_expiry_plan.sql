WITH expired AS (
    FROM ordered_snapshots WHERE committed_at < '2025-03-05' AND NOT is_current
), freed AS (
    SELECT snapshot_id, file_path
    FROM used_files
    WHERE file_path NOT IN (SELECT file_path FROM used_files ANTI JOIN expired USING (snapshot_id))
    QUALIFY place = max(place) OVER (PARTITION BY table_name, file_path)
)
SELECT expired.table_name, snapshot_id, committed_at, file_path, size_bytes
FROM expired LEFT JOIN freed USING (snapshot_id) LEFT JOIN data_files USING (file_path)
