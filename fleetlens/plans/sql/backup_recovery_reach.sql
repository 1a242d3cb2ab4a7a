WITH backups AS (
    SELECT dbid, session_recid, session_stamp, min(start_time) AS start_time
    FROM $pieces AS piece ANTI JOIN backup_piece_logs USING (record_id)
    WHERE backup_type IS DISTINCT FROM 'L' AND session_recid IS NOT NULL AND session_stamp IS NOT NULL
    GROUP BY dbid, session_recid, session_stamp
    HAVING count(piece.start_time) = count(*) AND count(completion_time) = count(*)
), ranges AS (
    SELECT DISTINCT piece.dbid, logs.log_thread, first_sequence, last_sequence, first_time, next_time
    FROM backup_piece_logs AS logs
    JOIN $pieces AS piece USING (record_id)
    JOIN db_catalog ON db_catalog.dbid = piece.dbid AND db_catalog.resetlogs_time = logs.resetlogs_time
    WHERE first_sequence <= last_sequence AND first_time IS NOT NULL AND next_time IS NOT NULL
      AND completion_time IS NOT NULL
), openings AS (
    SELECT DISTINCT dbid, log_thread, first_sequence FROM ranges AS later
    WHERE NOT EXISTS (
        SELECT 1 FROM ranges
        WHERE dbid = later.dbid AND log_thread = later.log_thread
          AND first_sequence < later.first_sequence AND last_sequence + 1 >= later.first_sequence
    )
), chains AS (
    SELECT dbid, log_thread, max(last_sequence) AS last_sequence, min(first_time) AS opened, max(next_time) AS closed
    FROM ranges ASOF JOIN openings USING (dbid, log_thread, first_sequence)
    GROUP BY dbid, log_thread, openings.first_sequence
), by_thread AS (
    SELECT backups.*, threads.log_thread, last_sequence, closed
    FROM backups
    LEFT JOIN (SELECT DISTINCT dbid, log_thread FROM chains) AS threads ON threads.dbid = backups.dbid
    LEFT JOIN chains ON chains.dbid = backups.dbid AND chains.log_thread = threads.log_thread
                    AND opened <= start_time AND start_time < closed
    QUALIFY row_number() OVER (
        PARTITION BY backups.dbid, session_recid, session_stamp, threads.log_thread ORDER BY last_sequence DESC) = 1
)
SELECT dbid, session_recid, session_stamp, start_time, closed AS recoverable_until,
       if(closed IS NULL, NULL, log_thread) AS stop_thread, last_sequence + 1 AS missing_sequence
FROM by_thread
QUALIFY row_number() OVER (
    PARTITION BY dbid, session_recid, session_stamp ORDER BY closed NULLS FIRST, log_thread) = 1
