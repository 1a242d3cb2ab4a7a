-- The snapshot key of every row of the snapshot and fact tables.
SELECT 'db_snapshots' AS table_name, dbid, instance_number, snap_id FROM db_snapshots
UNION ALL SELECT 'counters', dbid, instance_number, snap_id FROM counters
UNION ALL SELECT 'io_counters', dbid, instance_number, snap_id FROM io_counters
UNION ALL SELECT 'sql_stats', dbid, instance_number, snap_id FROM sql_stats
