WITH bases AS (
    SELECT * FROM $full_backups
    WHERE ended <= TIMESTAMP '2024-01-31'
    QUALIFY row_number() OVER (PARTITION BY dbid ORDER BY started DESC, session_recid, session_stamp) = 1
), later_pieces AS (
    SELECT piece.*, started FROM $pieces AS piece JOIN bases USING (dbid)
    WHERE (backup_type = 'D' OR incremental_level = 0) IS NOT TRUE
)
SELECT record_id, dbid, 'base' AS piece_role, piece_path, completion_time, output_bytes
FROM $pieces JOIN bases USING (dbid, session_recid, session_stamp)
WHERE backup_type = 'D' OR incremental_level = 0
UNION ALL
SELECT record_id, dbid, 'logs', piece_path, completion_time, output_bytes
FROM later_pieces
WHERE backup_type = 'L' AND completion_time BETWEEN started AND TIMESTAMP '2024-01-31'
UNION ALL
SELECT record_id, dbid, 'incremental', piece_path, completion_time, output_bytes
FROM later_pieces
WHERE backup_type IS DISTINCT FROM 'L' AND (backup_type = 'I' OR incremental_level > 0)
  AND session_recid IS NOT NULL AND session_stamp IS NOT NULL
WINDOW in_session AS (PARTITION BY dbid, session_recid, session_stamp)
QUALIFY bool_and(start_time IS NOT NULL AND completion_time IS NOT NULL) OVER in_session
    AND max(completion_time) OVER in_session BETWEEN started AND TIMESTAMP '2024-01-31'
