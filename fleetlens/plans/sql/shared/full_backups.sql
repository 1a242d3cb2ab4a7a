-- The finished full backups.
SELECT dbid, session_recid, session_stamp, min(start_time) AS started, max(completion_time) AS ended
FROM $pieces
WHERE (backup_type = 'D' OR incremental_level = 0) AND session_recid IS NOT NULL AND session_stamp IS NOT NULL
GROUP BY dbid, session_recid, session_stamp
HAVING count(start_time) = count(*) AND count(completion_time) = count(*)
