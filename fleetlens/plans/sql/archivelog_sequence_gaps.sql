SELECT dbid, log_thread,
       lag(log_sequence) OVER (PARTITION BY dbid, log_thread ORDER BY log_sequence) + 1 AS first_missing,
       log_sequence - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM backup_files JOIN db_catalog USING (dbid, resetlogs_time)
WHERE file_kind = 'archived_log' AND log_thread IS NOT NULL AND log_sequence IS NOT NULL
QUALIFY missing_count > 0
