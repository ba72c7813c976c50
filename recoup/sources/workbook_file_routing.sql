WITH files AS (
    SELECT file_path, octet_length(content) AS size_bytes,
           nullif(min(file_path) OVER (PARTITION BY content), file_path) AS copy_of,
           regexp_extract(file_path, '[^/]*$') AS name,
           regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder
    FROM workbook_files
), daily AS (
    FROM files WHERE folder = 'daily' AND NOT starts_with(name, '~$')
), roles AS (
    SELECT file_path, 'lock' AS role FROM files WHERE starts_with(name, '~$')
    UNION ALL
    SELECT file_path, folder
    FROM files
    WHERE folder IN ('deals', 'roster', 'supplement') AND NOT starts_with(name, '~$')
    UNION ALL SELECT file_path, 'dispatch' FROM daily WHERE contains(name, '派单')
    UNION ALL SELECT file_path, 'novel' FROM daily WHERE contains(name, '回本')
    UNION ALL
    SELECT file_path, if(file_path = min(file_path) OVER (), 'history', 'unused_history')
    FROM daily
    WHERE contains(name, '流量')
)
SELECT file_path, coalesce(role, 'ignored') AS role, size_bytes, copy_of
FROM files LEFT JOIN roles USING (file_path)
