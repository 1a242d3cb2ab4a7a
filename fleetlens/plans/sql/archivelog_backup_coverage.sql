WITH logs AS (
    SELECT DISTINCT record_id, dbid, resetlogs_time, log_thread, log_sequence
    FROM backup_files JOIN db_catalog USING (dbid, resetlogs_time)
    WHERE file_kind = 'archived_log' AND log_thread IS NOT NULL AND log_sequence IS NOT NULL
), held AS (
    SELECT DISTINCT record_id, dbid, completion_time, l.resetlogs_time, l.log_thread, first_sequence, last_sequence
    FROM backup_files JOIN backup_piece_logs l USING (record_id)
    WHERE file_kind = 'piece' AND completion_time IS NOT NULL
), covered AS (
    SELECT logs.record_id, logs.dbid, logs.log_thread, log_sequence,
           count(held.record_id) AS copy_count, min(completion_time) AS first_saved_at
    FROM logs LEFT JOIN held ON logs.dbid = held.dbid AND logs.resetlogs_time = held.resetlogs_time
        AND logs.log_thread = held.log_thread AND log_sequence BETWEEN first_sequence AND last_sequence
    GROUP BY ALL
)
SELECT covered.*, coalesce(copy_count = 0 AND log_sequence <= until_sequence, false) AS lost_if_purged
FROM covered LEFT JOIN $archivelog_purge_bounds USING (dbid, log_thread)
