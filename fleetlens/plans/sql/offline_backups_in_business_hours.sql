SELECT dbid, session_recid, session_stamp, min(start_time) AS started_at, count(*) AS piece_count
FROM $pieces
WHERE backup_mode = 'OFFLINE' AND session_recid IS NOT NULL AND session_stamp IS NOT NULL
GROUP BY ALL
HAVING strftime(started_at, '%H:%M') BETWEEN '07:01' AND '21:00'
