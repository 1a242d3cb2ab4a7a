WITH on_server AS (
    SELECT *, completion_time < TIMESTAMP '2024-01-31' - to_days(retention_days + 15) AS is_overdue
    FROM $pieces JOIN (SELECT dbid, retention_days FROM db_catalog) USING (dbid)
    WHERE media_kind = 'API'
)
SELECT record_id, dbid, string_split(piece_path, '/')[-1] AS piece_name, completion_time,
       count(*) FILTER (is_overdue) OVER (PARTITION BY dbid) AS overdue_count,
       max(completion_time) FILTER (contains(piece_path, 'BDB_IL0')) OVER (PARTITION BY dbid) AS last_level0_time
FROM on_server
QUALIFY is_overdue
