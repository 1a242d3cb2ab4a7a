WITH exports AS (
    SELECT export_id, count(DISTINCT dbid) AS dbid_count FROM db_snapshots GROUP BY ALL
), all_rows AS (
    SELECT DISTINCT 'snapshot' AS source, dbid, instance_number, snap_id FROM db_snapshots
    UNION ALL SELECT 'counter', dbid, instance_number, snap_id FROM (SELECT DISTINCT * FROM counters)
    UNION ALL SELECT 'io', dbid, instance_number, snap_id FROM (SELECT DISTINCT * FROM io_counters)
    UNION ALL SELECT 'sql', dbid, instance_number, snap_id FROM (SELECT DISTINCT * FROM sql_stats)
)
SELECT export_id, dbid_count, if(dbid_count = 1, 'loaded', 'rejected') AS outcome,
       count(*) FILTER (dbid_count = 1 AND source = 'snapshot') AS snapshot_rows,
       count(*) FILTER (dbid_count = 1 AND source = 'counter') AS counter_rows,
       count(*) FILTER (dbid_count = 1 AND source = 'io') AS io_rows,
       count(*) FILTER (dbid_count = 1 AND source = 'sql') AS sql_rows
FROM all_rows JOIN $snapshots USING (dbid, instance_number, snap_id) JOIN exports USING (export_id)
GROUP BY ALL
