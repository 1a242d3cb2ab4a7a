SELECT table_name, dbid, instance_number, min(snap_id) AS first_snap, max(snap_id) AS last_snap, count(*) AS row_count
FROM (
    SELECT 'counters' AS table_name, dbid, instance_number, snap_id FROM counters
    UNION ALL SELECT 'io_counters', dbid, instance_number, snap_id FROM io_counters
    UNION ALL SELECT 'sql_stats', dbid, instance_number, snap_id FROM sql_stats
)
GROUP BY ALL
