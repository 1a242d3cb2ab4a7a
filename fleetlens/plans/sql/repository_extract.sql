WITH marked AS (
    SELECT *, begin_interval_time >= '2024-01-24' AND begin_interval_time < '2024-01-31' AS inside
    FROM (SELECT DISTINCT * FROM db_snapshots)
), chosen AS (
    SELECT dbid, instance_number, snap_id, inside
    FROM marked
    QUALIFY inside OR lead(snap_id) OVER (PARTITION BY dbid, instance_number, startup_time ORDER BY snap_id)
                      = min(snap_id) FILTER (inside) OVER (PARTITION BY dbid, instance_number, startup_time)
), facts AS (
    SELECT dbid, instance_number, snap_id, 'snapshot' AS kind FROM chosen
    UNION ALL SELECT dbid, instance_number, snap_id, 'counter' FROM (SELECT DISTINCT * FROM counters)
    UNION ALL SELECT dbid, instance_number, snap_id, 'io' FROM (SELECT DISTINCT * FROM io_counters)
    UNION ALL SELECT dbid, instance_number, snap_id, 'sql' FROM (SELECT DISTINCT * FROM sql_stats)
)
SELECT dbid, instance_number, min(snap_id) AS first_snap, max(snap_id) AS last_snap,
       count(*) FILTER (kind = 'snapshot' AND NOT inside) AS baseline_rows,
       count(*) FILTER (kind = 'snapshot') AS snapshot_rows, count(*) FILTER (kind = 'counter') AS counter_rows,
       count(*) FILTER (kind = 'io') AS io_rows, count(*) FILTER (kind = 'sql') AS sql_rows
FROM facts JOIN chosen USING (dbid, instance_number, snap_id)
GROUP BY dbid, instance_number
