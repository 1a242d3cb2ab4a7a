SELECT dbid, log_thread, max(log_sequence) AS last_applied, max(log_sequence) - 50 AS until_sequence
FROM backup_files JOIN db_catalog USING (dbid, resetlogs_time)
WHERE file_kind = 'archived_log' AND applied = 'YES' AND log_thread IS NOT NULL AND log_sequence IS NOT NULL
GROUP BY ALL
