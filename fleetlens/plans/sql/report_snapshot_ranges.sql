WITH requests AS (
    SELECT dbid, session_recid, session_stamp, min(start_time) AS start_time, max(completion_time) AS stop_time
    FROM $pieces
    WHERE session_recid IS NOT NULL AND session_stamp IS NOT NULL
    GROUP BY ALL
)
SELECT requests.*, min(snap_id) AS begin_snap, max(snap_id) AS end_snap
FROM requests LEFT JOIN db_snapshots
    ON db_snapshots.dbid = requests.dbid
   AND date_trunc('hour', begin_interval_time) >= date_trunc('hour', start_time - INTERVAL 1 HOUR)
   AND date_trunc('hour', end_interval_time) <= date_trunc('hour', stop_time)
GROUP BY ALL
